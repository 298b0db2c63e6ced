"""Extract the host and path from a URL, either as written or in canonical form."""

import re
import string
import unicodedata
from urllib.parse import quote, unquote

_HOST_AND_PATH = re.compile("://([^/?#]*)([^?#]*)")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BROWSER_TRANSLATION = str.maketrans("\\", "/", "\t\r\n")
_PORT = re.compile(r":[0-9]*\Z")
_ESCAPES = re.compile("(?:%[0-9A-Fa-f]{2})+")
_DELIMITER = re.compile(r"[/\\?#%]")
_PUNYCODE_LABEL = re.compile(r"(?<![^.])xn--([a-z0-9-]{1,59})(?![^.])")


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return text.translate(_LOWER_CASE)


def as_written(url: str) -> tuple[str, str]:
    """Return the ASCII-lowercased host and the raw path. Both are empty if the URL has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, so it includes any user
    name or port. The path runs from there to ``?`` or ``#``.
    """
    match = _HOST_AND_PATH.search(url)
    return (lower_ascii(match[1]), match[2]) if match else ("", "")


def canonical(url: str) -> tuple[str, str]:
    """Return the canonical host and path, so that equivalent URLs cannot bypass a filter.

    Backslashes become slashes; tabs, line breaks and surrounding whitespace are removed. The host
    is stripped of its user name, port and leading or trailing dots, lowercased, and decoded from
    Punycode. The path has empty segments removed and ``.`` and ``..`` resolved, and is at least
    ``/``. Percent-encoding is decoded, except for delimiters. Both parts are empty if the URL has
    no host.
    """
    host, path = as_written(url.strip().translate(_BROWSER_TRANSLATION))
    host = _normalise_host(host)
    return (host, _normalise_path(path)) if host else ("", "")


def _normalise_host(authority: str) -> str:
    host = unquote(_PORT.sub("", authority.rpartition("@")[2]))
    host = (
        unicodedata.normalize("NFKC", host)
        .lower()
        .replace("\N{IDEOGRAPHIC FULL STOP}", ".")
    )
    return _escape_delimiters(
        _PUNYCODE_LABEL.sub(_decode_punycode_label, host).strip(".")
    )


def _decode_punycode_label(label: re.Match) -> str:
    """Decode a Punycode label unless it is malformed or decodes to ASCII or unprintable text."""
    try:
        decoded = label[1].encode().decode("punycode")
    except UnicodeError:
        return label[0]
    return decoded if decoded.isprintable() and not decoded.isascii() else label[0]


def _normalise_path(path: str) -> str:
    decoded = _ESCAPES.sub(lambda match: _escape_delimiters(unquote(match[0])), path)
    segments, resolved = decoded.split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)


def _escape_delimiters(text: str) -> str:
    return _DELIMITER.sub(lambda match: quote(match[0], safe=""), text)
