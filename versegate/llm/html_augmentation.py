"""Synthetic training pages with varied layouts and known ground-truth main text.

A model trained on pages that explicitly mark up their article learns to rely on that markup alone.
Re-rendering a page's words in layouts with and without semantic markup also teaches it the
structure of menus, notices and comments, which it must rely on for the rest of the web.
"""

import html
import random
from collections.abc import Sequence

# Maps each page section to its HTML5 tag and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "masthead", "site-header", "topbar"]),
    "menu": ("nav", ["nav", "menu", "navbar", "breadcrumbs"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "disclaimer"]),
    "advert": ("div", ["ad", "advert", "sponsored", "promo"]),
    "sidebar": ("aside", ["sidebar", "related", "widget", "trending"]),
    "share": ("div", ["share", "social", "tags"]),
    "comments": ("section", ["comments", "discussion", "responses"]),
    "footer": ("footer", ["footer", "site-footer", "colophon"]),
    "main": ("main", ["main", "content", "container", "page"]),
    "article": ("article", ["article", "post", "entry-content", "story"]),
}
_MARKUP_STYLES = (*["semantic", "named", "anonymous"] * 3, "tabular")
_PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 6,
    "<div>{}</div>",
    "{}<br>",
    "<div><p>{}</p></div>",
)


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a random page from ``words`` and return its HTML and main text."""
    writer = _PageWriter(words, random.Random(seed))
    return writer.page(), "\n".join(writer.main_text)


class _PageWriter:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words = [word.strip(".!?") or word for word in words]
        self._chance = rng
        self._style = rng.choice(_MARKUP_STYLES)
        self._paragraph = rng.choice(_PARAGRAPH_TEMPLATES)
        self.main_text: list[str] = []

    def page(self) -> str:
        """Render boilerplate around an article, a short note or, occasionally, no main content."""
        if self._maybe(0.2):
            return self._note()
        top = self._some(self._notice, self._header, self._menu, self._advert)
        left = self._sidebar() if self._maybe(0.25) else ""
        middle = (
            "" if self._style == "semantic" and self._maybe(0.1) else self._article()
        )
        middle += self._some(self._share, self._comments, self._form)
        right = self._some(self._sidebar)
        bottom = self._some(self._advert, self._footer, self._notice)
        if self._style == "tabular":
            return f"<table><tr><td>{top}<tr><td>{left}<td>{middle}<td>{right}<tr><td>{bottom}"
        if self._maybe(0.5):
            middle = self._part("main", middle)
        return self._perhaps_boxed(
            top + self._perhaps_boxed(left + middle + right) + bottom
        )

    def _note(self) -> str:
        self.main_text = [self._phrase(1, 6) for _ in self._times(1, 2)]
        template = self._chance.choice(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>", "<h1>{}</h1>"]
        )
        note = "".join(template.format(html.escape(line)) for line in self.main_text)
        if self._maybe(0.5):
            note = self._part(self._chance.choice(["main", "article"]), note)
        return self._some(self._menu) + note + self._some(self._footer)

    def _article(self) -> str:
        """Render a headline and sections interleaved with boilerplate, in an optional container."""
        headline = self._headline() if self._maybe(0.9) else ""
        wrapper = self._chance.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        widgets = [self._advert, self._share, self._form]
        if self._style in ("semantic", "named"):
            widgets += [
                self._sidebar,
                self._sidebar,
                self._notice,
                self._comments,
                self._footer,
            ]
        sections = [self._section() for _ in range(self._chance.choice([1, 1, 2, 3]))]
        if self._maybe(0.3):
            headline, sections[0] = "", headline + sections[0]
        body = "".join(
            wrapper.format(s) + self._some(self._chance.choice(widgets))
            for s in sections
        )
        body = self._perhaps_boxed(body) + (
            self._comments() if self._maybe(0.15) else ""
        )
        if self._maybe(0.25):
            return headline + (
                body if self._maybe(0.7) else self._part("article", body)
            )
        return self._part("article", headline + body)

    def _headline(self) -> str:
        tag = self._chance.choice(["h1"] * 8 + ["h2", "b"])
        headline = self._content(tag, self._phrase(2, 10)) + "<br>"
        if self._style == "semantic" and tag != "b" and self._maybe(0.3):
            byline = self._some(lambda: _wrap_in_tag("p", self._phrase(2, 5)))
            return f'<header class="entry-header">{headline}{byline}</header>'
        return self._perhaps_boxed(headline)

    def _section(self) -> str:
        has_heading = len(self.main_text) > 1 and self._maybe(0.5)
        heading = self._content("h2", self._phrase(1, 7)) if has_heading else ""
        return heading + "".join(
            self._passage() for _ in range(self._chance.randint(1, 6))
        )

    def _passage(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return "".join(
                self._content(tag, self._phrase(1, max_words))
                for _ in self._times(2, 4)
            )

        kind = self._chance.randrange(24)
        if kind == 0:
            return f"<ul>{render_items('li', 14)}</ul>"
        if kind == 1:
            return f"<table><tr>{render_items('th', 2)}</tr><tr>{render_items('td', 4)}</tr></table>"
        if kind == 2:
            return (
                f"<blockquote>{self._content('p', self._sentence(5, 40))}</blockquote>"
            )
        if kind == 3:
            return f"<ol>{render_items('li', 20)}</ol>"
        if kind == 4:
            tag = self._chance.choice(["pre", "blockquote", "h3", "dd"])
            return self._content(tag, self._phrase(2, 20))
        if kind < 8:
            link_text = self._phrase(1, 6)
            tail_text = self._sentence(1, 40)
            self.main_text.append(f"{link_text} {tail_text}")
            return self._paragraph.format(
                f"{_wrap_in_tag('a', link_text)} {html.escape(tail_text)}"
            )
        text = self._sentence(1, self._chance.choice([8, 40, 120]))
        self.main_text.append(text if self._maybe(0.9) else self._phrase(1, 60))
        return self._paragraph.format(html.escape(self.main_text[-1]))

    def _header(self) -> str:
        tag = self._chance.choice(["div", "p", "h1"])
        site_name = (
            self._link(1, 3) if self._maybe(0.6) else html.escape(self._phrase(1, 3))
        )
        subheader = self._some(
            lambda: _wrap_in_tag("p", self._phrase(3, 12)), self._menu
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{subheader}")

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        text = f"{html.escape(self._sentence(6, 50))} {self._some(lambda: self._link(1, 3))}"
        return self._part("notice", f"<p>{text}</p>" if self._maybe(0.5) else text)

    def _advert(self) -> str:
        text = (
            self._link(3, 14)
            if self._maybe(0.5)
            else html.escape(self._sentence(3, 20))
        )
        return self._part("advert", text)

    def _sidebar(self) -> str:
        if self._maybe(0.3):
            return self._part("sidebar", html.escape(self._sentence(5, 50)))
        teaser = self._some(lambda: _wrap_in_tag("p", self._sentence(8, 70)))
        if self._maybe(0.15):
            teaser = f"<article><h3>{self._link(2, 8)}</h3>{teaser}</article>"
        return self._part(
            "sidebar", _wrap_in_tag("h3", self._phrase(1, 3)) + teaser + self._links(9)
        )

    def _share(self) -> str:
        return self._part("share", self._links(2))

    def _form(self) -> str:
        tag = self._chance.choice(["p", "label"])
        return f"<form>{_wrap_in_tag(tag, self._sentence(2, 25))}<input></form>"

    def _comments(self) -> str:
        list_tag, item_tag = self._chance.choice(
            [("div", "div"), ("ol", "li"), ("ul", "li")]
        )
        author_tag = self._chance.choice(["b", "a", "div", "h4"])
        has_author = self._maybe(0.8)

        def render_comment() -> str:
            author = _wrap_in_tag(author_tag, self._phrase(1, 4)) if has_author else ""
            return f"<{item_tag}>{author}{_wrap_in_tag('p', self._sentence(3, 90))}</{item_tag}>"

        title = self._some(
            lambda: _wrap_in_tag(self._chance.choice(["h2", "h3"]), self._phrase(1, 3))
        )
        thread = "".join(render_comment() for _ in self._times(1, 6))
        if list_tag != item_tag:
            thread = f"<{list_tag}>{thread}</{list_tag}>"
        return self._part("comments", title + thread)

    def _footer(self) -> str:
        text = html.escape("© " * self._maybe(0.6) + self._sentence(3, 40))
        legal_notice = f"<p>{text}</p>" if self._maybe(0.6) else text
        return self._part("footer", self._some(lambda: self._links(2)) + legal_notice)

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        if self._style == "tabular" and section in ("sidebar", "article", "footer"):
            return f"{inner_html}<br>"
        tag = tag if self._style == "semantic" else "div"
        if self._style in ("anonymous", "tabular") or self._maybe(0.15):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<{tag} class="{self._chance.choice(class_names)}">{inner_html}</{tag}>'

    def _perhaps_boxed(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._maybe(0.3) else inner_html

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in self._times(2, 6)]
        if self._maybe(0.4):
            return self._chance.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return _wrap_in_tag("a", self._phrase(min_words, max_words))

    def _content(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return _wrap_in_tag(tag, text)

    def _sentence(self, min_words: int, max_words: int) -> str:
        return f"{self._phrase(min_words, max_words)}."

    def _phrase(self, min_words: int, max_words: int) -> str:
        n_words = self._chance.randint(min_words, max_words)
        return " ".join(self._chance.choices(self._words, k=n_words))

    def _some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._maybe(0.55))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._chance.randint(min_count, max_count))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability


def _wrap_in_tag(tag: str, text: str) -> str:
    return f"<{tag}>{html.escape(text)}</{tag}>"
