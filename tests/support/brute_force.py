"""Naive pure-Python reference implementations of the library's logic, used as test oracles."""

import math
import re
from collections import Counter

import numpy as np

N_BUCKETS = 20_000


def cleaned(text: str | None) -> str:
    result = (text or "").lower()
    for pattern in (r"\[[^\n]*?\]", r"(http|www)\S+", r"[^a-z0-9'\xc0-\xff]"):
        result = re.sub(pattern, " ", result)
    return " ".join(result.split())


def tokens(text: str) -> list[str]:
    return re.findall(r"\S+", text.lower(), re.ASCII)


def terms(text: str, stop_words) -> list[str]:
    return [token for token in tokens(text) if token not in stop_words]


def bucket(term: str) -> int:
    """Return the term's signed 32-bit MurmurHash3 (seed 42), modulo the number of buckets."""
    data, state, mask = term.encode(), 42, 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        value = int.from_bytes(block, "little")
        state ^= rotate_left(value * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return (state - (state >> 31 << 32)) % N_BUCKETS


def fit_tfidf(train_docs: list[list]):
    """Fit IDF and return a function mapping terms or buckets to their non-zero TF-IDF weights."""
    doc_freqs = Counter(term for doc in train_docs for term in set(doc))
    idf = {
        term: math.log((len(train_docs) + 1) / (freq + 1))
        for term, freq in doc_freqs.items()
    }

    def transform(doc: list) -> dict:
        counts = Counter(doc).items()
        return {
            term: n * idf[term]
            for term, n in counts
            if doc_freqs[term] >= 5 and idf[term]
        }

    return transform


def mean_vector(
    song_tokens: list[str], vectors: dict, weight=lambda token: 1
) -> np.ndarray | None:
    weighted = [
        weight(token) * vectors[token] for token in song_tokens if token in vectors
    ]
    return np.mean(weighted, axis=0) if weighted else None


def rarity(training_texts: list[str]):
    """Return a function mapping a token to its smooth inverse frequency (SIF) weight."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    return lambda token: 0.001 / (0.001 + counts[token] / total)


def auc(rows: list[dict]) -> float | None:
    """Compute ROC AUC as the fraction of correctly ranked pairs, counting ties as half."""
    scored = [
        row for row in rows if row["score"] is not None and math.isfinite(row["score"])
    ]
    clean, explicit = (
        [row["score"] for row in scored if row["label"] == label] for label in (0, 1)
    )
    if not clean or not explicit:
        return None
    return float(np.sign(np.subtract.outer(explicit, clean)).mean() + 1) / 2


def per_class_f1(counts: dict) -> tuple[float, float]:
    """Compute F1 for the clean and explicit classes from ``tp``, ``fp``, ``fn`` and ``tn``."""
    errors = counts["fp"] + counts["fn"]
    return tuple(
        2 * counts[key] / (2 * counts[key] + errors or 1) for key in ("tn", "tp")
    )


def weighted_f1(counts: dict) -> float:
    supports = (counts["tn"] + counts["fp"], counts["tp"] + counts["fn"])
    return float(np.average(per_class_f1(counts), weights=supports))


def max_loss_gradient(songs: list[tuple[set, int]], weights: dict[str, float]) -> float:
    """Return the max absolute gradient of the L2-regularised log loss on (terms, label) pairs."""
    gradient = {term: 0.01 * weight for term, weight in weights.items()} | {
        "(intercept)": 0.0
    }
    for song_terms, label in songs:
        active_terms = (song_terms & weights.keys()) | {"(intercept)"}
        error = 1 / (1 + math.exp(-sum(weights[term] for term in active_terms))) - label
        for term in active_terms:
            gradient[term] += error / len(songs)
    return max(map(abs, gradient.values()))


def is_plausible_sample_size(size: int, n: int, fraction: float) -> bool:
    """Check that a Bernoulli sample's size is within five standard deviations of its mean."""
    return abs(size - n * fraction) <= 5 * math.sqrt(n * fraction * (1 - fraction)) + (
        fraction < 1
    )
