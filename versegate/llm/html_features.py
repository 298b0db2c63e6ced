"""Features for HTML blocks, derived from their ancestors, text and position on the page."""

import re
from bisect import bisect_right
from collections.abc import Iterator

from versegate.llm.html_blocks import BLOCK_TAGS, HEADINGS, Block, Element, Page

N_STEPS = 5

# Tags, and tokens in class, id and role attributes, that sites use to mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer foot contentinfo copyright colophon legal
    sidebar side aside rail widget complementary related recommended popular trending teaser
    notice cookie cookies consent gdpr alert modal popup dialog disclaimer paywall
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    form search login signup subscribe newsletter share sharing social tags byline
    comment comments reply replies respond responses discussion disqus""".split()
)
CONTENT_NAMES = frozenset(
    "article body content entry main post prose story text".split()
)

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LENGTH_BIN_EDGES = (12, 30, 70, 150, 400)
_LINK_DENSITY_BIN_EDGES = (0.01, 0.4, 0.8)
_SENTENCE_ENDS = tuple('.!?…。"”')
_WRAPPER_RATIO_THRESHOLD = 0.6


class Layout:
    """A page's text blocks and the DOM regions that contain them.

    Each element is assigned a *zone*: ``furniture`` for boilerplate markup, ``lead`` for an article
    header, otherwise ``article``, ``main``, ``named`` (matches ``CONTENT_NAMES``) or ``plain``.
    """

    def __init__(self, html: str):
        page = Page(html)
        self.blocks = page.blocks
        self._elements = page.elements
        self._zones, self._ancestors = self._describe_elements()
        self._n_blocks = self._totals((block.element, 1) for block in self.blocks)
        self._candidates = [
            block for block in self.blocks if self._zone(block) != "furniture"
        ]
        zones = {self._zone(block) for block in self._candidates}
        self._best_zone = next(
            (z for z in ("article", "main", "named") if z in zones), "plain"
        )
        self._densest_container = self._densest()
        self._in_densest = self._inside(self._densest_container)
        self._headline, self._opening = self._headline_and_opening()
        self._in_story = self._inside(self._story())

    def features(self) -> Iterator[list[str]]:
        """Yield the feature names for each block."""
        headline_position = "before" if self._headline else "none"
        path_ids = self._tag_paths()
        opening = self._opening.element if self._opening else self._elements[0]
        n_non_link_blocks = min(
            sum(not _is_link(block) for block in self._candidates), 3
        )
        for index, block in enumerate(self.blocks):
            headline_position = (
                "at"
                if block is self._headline
                else "after" if headline_position == "at" else headline_position
            )
            element = block.element
            text = block.text
            zone = self._zone(block)
            tag = "heading" if element.tag in HEADINGS else element.tag
            link_feature = (
                f"links={bisect_right(_LINK_DENSITY_BIN_EDGES, block.link_share)}"
            )
            length_bin = bisect_right(_LENGTH_BIN_EDGES, len(text))
            story_feature = f"story={self._in_story[element.place]}"
            region_feature = (
                f"{story_feature},densest={self._in_densest[element.place]}"
            )
            relative_depth = max(-1, min(element.depth - opening.depth, 2))
            level = (
                "same"
                if path_ids[element.place] == path_ids[opening.place]
                else relative_depth
            )
            yield [
                *self._ancestors[element.place],
                f"zone={zone},alone={len(self.blocks) == 1}",
                f"zone={zone},best={zone == self._best_zone}",
                f"zone={zone},tag={tag}",
                f"zone={zone},{link_feature}",
                f"furniture={zone == 'furniture'},{link_feature},rivals={n_non_link_blocks}",
                f"zone={zone},{region_feature}",
                f"headline={headline_position},{region_feature}",
                f"level={level},{story_feature}",
                f"level={level},tag={tag}",
                f"blocks={min(self._n_blocks[self._container(block).place], 4.0)},level={level}",
                link_feature,
                f"length={length_bin},sentence={text.endswith(_SENTENCE_ENDS)}",
                f"copyright={'©' in text}",
                f"fifth={5 * index // len(self.blocks)}",
            ]

    def steps(self) -> list[int]:
        """Return each block's clipped distance from the previous, in closed elements (first is 0)."""
        distances = (
            min(max(block.n_closed, 1), N_STEPS - 1) for block in self.blocks[1:]
        )
        return [0, *distances][: len(self.blocks)]

    def declared_text(self) -> str | None:
        """Return the main text if the markup identifies it unambiguously, otherwise ``None``.

        Requires exactly one ``<article>``, with only boilerplate and links outside it.
        """
        articles = (element for element in self._elements if element.tag == "article")
        if sum(self._zones[element.place] == "article" for element in articles) != 1:
            return None
        lines = []
        for block in self._candidates:
            zone = self._zone(block)
            if zone == "article" or zone == "lead" and block.element.tag in HEADINGS:
                lines.append(block.text)
            elif zone != "lead" and not _is_link(block):
                return None
        return "\n".join(lines)

    def _zone(self, block: Block) -> str:
        return self._zones[block.holder.place]

    def _describe_elements(self) -> tuple[list[str], list[tuple[str, ...]]]:
        """Return each element's zone and ancestor tags. Page wrappers do not count as boilerplate."""
        text_lengths = self._totals(
            (block.element, _non_link_length(block)) for block in self.blocks
        )
        landmark_counts = self._totals(
            (e, 1) for e in self._elements if e.tag in ("h1", "main")
        )
        zones, ancestors = ["plain"], [()]
        for element in self._elements[1:]:
            index = element.place
            parent_index = element.parent.place
            is_wrapper = (
                landmark_counts[index] > 0
                and text_lengths[index] > _WRAPPER_RATIO_THRESHOLD * text_lengths[0]
            )
            zones.append(_classify_zone(element, zones[parent_index], is_wrapper))
            parent_features = ancestors[parent_index]
            tag_feature = f"in={element.tag}"
            is_new = element.tag in BLOCK_TAGS and tag_feature not in parent_features
            ancestors.append(
                (*parent_features, tag_feature) if is_new else parent_features
            )
        return zones, ancestors

    def _tag_paths(self) -> list[int]:
        """Return an ID per element, shared by elements with the same tag path from the root."""
        path_ids, id_by_path = [0], {}
        for element in self._elements[1:]:
            key = path_ids[element.parent.place], element.tag
            path_ids.append(id_by_path.setdefault(key, len(id_by_path) + 1))
        return path_ids

    def _container(self, block: Block) -> Element:
        """Return the block's element if it holds multiple blocks or is the root, else its parent."""
        element = block.element
        return (
            element if self._n_blocks[element.place] > 1 else element.parent or element
        )

    def _densest(self) -> Element:
        """Return the container with the most non-link text, giving child containers half weight."""
        scores = [0.0] * len(self._elements)
        for block in self._candidates:
            container = self._container(block)
            scores[container.place] += _non_link_length(block)
            if container.parent:
                scores[container.parent.place] += _non_link_length(block) / 2
        return self._elements[scores.index(max(scores))]

    def _headline_and_opening(self) -> tuple[Block | None, Block | None]:
        """Return the most likely headline (h1, else h2) and the first prose block after it."""
        blocks = [block for block in self._candidates if not _is_link(block)]
        tags = [block.element.tag for block in blocks]
        h1_indices, h2_indices = (
            [i for i, tag in enumerate(tags) if tag == heading]
            for heading in ("h1", "h2")
        )
        densest_h1_indices = [
            i
            for i in h1_indices
            if self._container(blocks[i]) is self._densest_container
        ]
        if indices := densest_h1_indices[:1] or h1_indices[-1:] or h2_indices[:1]:
            headline = blocks[indices[0]]
            following = blocks[indices[0] + 1 :]
        else:
            headline = None
            following = [b for b in blocks if self._in_densest[b.element.place]]
        return headline, max(following, key=_is_prose, default=None)

    def _story(self) -> Element | None:
        """Return the lowest common ancestor of the headline and the opening block's container."""
        if not self._opening:
            return self._headline and self._container(self._headline)
        left = self._container(self._opening)
        right = self._headline.element if self._headline else left
        while left is not right:
            left, right = (
                (left.parent, right)
                if left.depth >= right.depth
                else (left, right.parent)
            )
        return left

    def _totals(self, values: Iterator[tuple[Element, float]]) -> list[float]:
        """Sum the values over each element's subtree, including the element itself."""
        totals = [0.0] * len(self._elements)
        for element, value in values:
            totals[element.place] += value
        for element in self._elements[:0:-1]:
            totals[element.parent.place] += totals[element.place]
        return totals

    def _inside(self, subtree_root: Element | None) -> list[bool]:
        in_subtree = [subtree_root is self._elements[0]]
        for element in self._elements[1:]:
            in_subtree.append(
                element is subtree_root or in_subtree[element.parent.place]
            )
        return in_subtree


def _classify_zone(element: Element, parent_zone: str, is_wrapper: bool) -> str:
    tag = element.tag
    if parent_zone == "furniture" or not element.names and tag not in BLOCK_TAGS:
        return parent_zone
    names = {name.lower() for name in _NAME_TOKEN_PATTERN.findall(element.names)}
    boilerplate_matches = names & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS
    is_in_content = parent_zone in (
        "article",
        "main",
        "lead",
    ) or names & CONTENT_NAMES - {"main"}
    if boilerplate_matches == {"header"} and is_in_content:
        return "lead"
    if boilerplate_matches and not (
        is_wrapper and tag not in BOILERPLATE_TAGS - {"form"}
    ):
        return "furniture"
    if tag == "article":
        return "furniture" if parent_zone == "article" and not is_wrapper else "article"
    if parent_zone in ("plain", "named") and tag == "main":
        return "main"
    return "named" if parent_zone == "plain" and names & CONTENT_NAMES else parent_zone


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_link(block: Block) -> bool:
    return block.link_share >= _LINK_DENSITY_BIN_EDGES[-1]


def _is_prose(block: Block) -> bool:
    is_sentence = (
        block.text.endswith(_SENTENCE_ENDS) or len(block.text) > _LENGTH_BIN_EDGES[2]
    )
    return is_sentence and block.element.tag not in HEADINGS
