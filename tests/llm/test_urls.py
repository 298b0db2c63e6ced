"""Tests for URL parsing and canonicalization. All addresses and credentials are made up."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from versegate.llm import urls

URL_FRAGMENTS = [
    *"aÉ./\\?#@:%\t／＃。",
    "..",
    "://",
    "%2f",
    "%23",
    "%2E",
    "%C3%A9",
    "%ff",
    "xn--",
    "ib9b",
]
URLS = st.lists(st.sampled_from(URL_FRAGMENTS), max_size=14).map(
    lambda parts: "x://" + "".join(parts)
)


@pytest.mark.parametrize(
    ("url", "host", "path"),
    [
        ("https://example.org", "example.org", "/"),
        (
            " HTTP://user:pw@WWW.Exam\tple.org.:8080/A/b?c#d\n",
            "www.example.org",
            "/A/b",
        ),
        ("http://bad.example\\@good.example/", "bad.example", "/@good.example/"),
        ("http://ｅｘａｍｐｌｅ。%6Frg/caf%C3%A9", "example.org", "/café"),
        ("http://XN--bcher-kva.example/a//b/./c/../", "bücher.example", "/a/b/"),
        ("http://xn--good-.xn--99999/../../a/%2e%2E/b", "xn--good-.xn--99999", "/b"),
        (
            "http://good.example／.bad.example/a%2fb%23",
            "good.example%2F.bad.example",
            "/a%2Fb%23",
        ),
        ("http://[2001:db8::1]:80/%2541%zz", "[2001:db8::1]", "/%2541%zz"),
        ("file:///a/b", "", ""),
        ("example.org/a", "", ""),
    ],
)
def test_canonical_form(url, host, path):
    assert urls.canonical(url) == (host, path)


@given(URLS)
def test_decoding_introduces_no_delimiters_or_invalid_unicode(url):
    host, path = (part.encode() for part in urls.canonical(url))
    assert not {*host} & {*b"/?#"} and not {*path} & {*b"?#"}
    assert not {b".", b".."} & {*path.split(b"/")} and b"//" not in path


@given(URLS)
def test_raw_host_and_path_match_reference_parser(url):
    assert urls.as_written(url) == brute_force.parse_host_and_path(url)
