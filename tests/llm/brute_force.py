"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations

import xxhash

_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_statistics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(count - 1 for count in Counter(lines).values()),
        "n_repeat_words": len(repeated),
    }


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").translate(_LOWER_CASE))
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    shingles = (" ".join(tokens[start : start + shingle_size]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(
    hashes: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(hashes, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    )
    return connected_components(hashes, edges)


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        weighted = (n * (1 + i % 2) for i, n in enumerate(reversed(digits)))
        return sum(n - 9 if n > 9 else n for n in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def parse_host_and_path(url: str | None) -> tuple[str, str]:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    return (match[1].translate(_LOWER_CASE), match[2]) if match else ("", "")


def glob_matches(pattern: str, host: str, path: str) -> bool:
    def glob_to_regex(glob: str) -> str:
        return "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in glob
        )

    host_glob, _, path_glob = pattern.partition("/")
    path_glob = path_glob[:-1] if path_glob.endswith("$") else f"{path_glob}*"
    host_match = re.fullmatch(
        rf"(.*\.)?{glob_to_regex(host_glob.lower())}", host, re.DOTALL
    )
    return bool(
        host_match and re.fullmatch(f"/{glob_to_regex(path_glob)}", path, re.DOTALL)
    )


def find_best_matching_rule(rules, url: str | None):
    matches = [
        rule for rule in rules if glob_matches(rule.pattern, *parse_host_and_path(url))
    ]
    return max(
        matches, key=lambda rule: (rule.priority, len(rule.pattern)), default=None
    )


def compute_target_sizes(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        over_cap = {
            s: max_copies * sizes[s]
            for s in uncapped
            if targets[s] > max_copies * sizes[s]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: max(
                min(sum(a * b for a, b in zip(vectors[query_id], vector)), 2**63 - 1),
                -(2**63),
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(hits)
