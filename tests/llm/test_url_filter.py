import random

from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns
from tests.support.comparing import table, collect_sorted_rows
from versegate.llm import url_filter
from versegate.llm.queries import SITE_RULES
from versegate.llm.url_filter import ALLOW, BLOCK, GlobAutomaton, UrlRule
from versegate.llm.urls import as_written


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages = with_conflicting_columns(
        table(spark, "page_id bigint, url string", enumerate(urls))
    )
    result = url_filter.apply_url_rules(pages, rules, **options)
    return [
        row[1:]
        for row in collect_sorted_rows(
            result.select("page_id", "host", "path", "rule", "verdict")
        )
    ]


def test_glob_automaton_matches_regex_reference_for_large_rule_set():
    rng = random.Random(0)

    def random_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    patterns = [
        f"{random_string('aabbé.*?', 5)}/{random_string('aab/*?', 6)}{'$' * (n % 2)}"
        for n in range(300)
    ]
    hosts = [random_string("aabbé.😀", 7) for _ in range(1500)]
    paths = [f"/{random_string('aab/*z', 8)}" if n % 20 else "" for n in range(1500)]
    expected = [
        next(
            (
                n
                for n, glob in enumerate(patterns)
                if brute_force.glob_matches(glob, *url)
            ),
            300,
        )
        for url in zip(hosts, paths)
    ]
    assert len(set(expected)) > 20
    assert GlobAutomaton(patterns).first_fit(hosts, paths).tolist() == expected


def test_longest_site_rule_takes_precedence_with_blocklist_as_fallback(spark):
    expected = {
        "https://Blog.EXAMPLE.org/en/12?x#y": ("example.org/en/1", BLOCK),
        "https://example.org/EN/12": ("org/", ALLOW),
        "https://notexample.org/es/": ("org/", ALLOW),
        "https://casino.example.org/en/2": ("org/", ALLOW),
        "https://casino.example.net/en/2": ("*casino*/", BLOCK),
        "https://example.net/casino/a.org/": (None, ALLOW),
        "https://example.net/setup.exe?now": ("*/*.exe$", BLOCK),
        "https://example.net/setup.exe.html": (None, ALLOW),
        "x://com/de/a://com/fr/": ("com/de/", BLOCK),
        "https://example.com:80/de/": (None, ALLOW),
        "https://example.org?/es/": (None, ALLOW),
    }
    actual = run_url_filter(
        spark, expected, (*url_filter.DEFAULT_BLOCKLIST, *SITE_RULES), split=as_written
    )
    assert actual == [
        (*brute_force.parse_host_and_path(url), *outcome)
        for url, outcome in expected.items()
    ]


def test_handles_edge_case_urls_and_tied_rules(spark):
    rules = [UrlRule("é.a/", BLOCK), UrlRule("?.a/", ALLOW)]
    long_path = "/" + "x\n" * 20_000
    urls = [
        None,
        "",
        "é.a/",
        "://",
        "://É.A/",
        "://é.a/",
        "://é.a/",
        f"://é.a{long_path}",
    ]
    assert run_url_filter(spark, urls, rules, default="unknown", split=as_written) == [
        *[("", "", None, "unknown")] * 4,
        ("É.a", "/", "?.a/", ALLOW),
        *[("é.a", "/", "é.a/", BLOCK)] * 2,
        ("é.a", long_path, "é.a/", BLOCK),
    ]


def test_non_canonical_urls_do_not_bypass_rules(spark):
    url_variants = [
        "https://me@Example.COM.:80/de/",
        "http://example.com//fr/../%64e/.",
    ]
    url_variants.append("http://example.com" + "/x/.." * 20_000 + "/de/")
    actual = run_url_filter(
        spark, [*url_variants, None, "", "example.com/de/"], SITE_RULES
    )
    assert (
        actual
        == [("example.com", "/de/", "com/de/", BLOCK)] * 3 + [("", "", None, ALLOW)] * 3
    )


def test_handles_empty_rules_and_empty_input(spark):
    assert run_url_filter(spark, ["a://b/c"], []) == [("b", "/c", None, ALLOW)]
    assert run_url_filter(spark, [], SITE_RULES) == []
