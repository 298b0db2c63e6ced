"""Byte-level BPE vocabulary with vectorized batch encoding and decoding.

Encoding has two steps. ``symbols`` normalizes texts, pre-tokenizes them into *pieces* (words,
numbers, runs of punctuation) and maps each byte to a token. ``merge`` then merges adjacent tokens
within a piece. Between the steps a token is stored as ``2 * id + ends_piece``, so that a sequence
can be split anywhere, even inside a character, without losing its piece boundaries.
"""

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from versegate.llm.batches import (
    MemoizedBatchFunction,
    lists_from_offsets,
    get_offsets_and_bytes,
    concat_lists,
    cut,
    merge_by_mask,
    list_offsets,
)

MAX_FILE_BYTES = 64 * 1024 * 1024

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}
_BYTE_TO_CODE_POINT = np.array(
    [*map(ord, sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get))]
)
# Within pieces, each special token is a single placeholder character outside that alphabet.
_FIRST_SPECIAL = 0x200
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_NO_MERGE = np.iinfo(np.uint32).max
_PLAIN_WORD_PATTERN = "^ [a-zß-öø-ÿ]+$"
_PROBE_TEXT = " It's  1984:\n\nCafés, \xa0 (naïve) 東京!\n x déjà.vu "
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """The tokens and merges of a ``tokenizer.json``; small enough to travel with every task.

    The file's normaliser and piece pattern are run by the tokenizers library, since its Unicode
    tables define them. A file with features that are not supported is refused.
    """

    def __init__(self, path: str | Path):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes.")
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        model = config["model"]
        token_to_id = tokenizer.get_vocab()
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._dropped = (
            " " if self._pre_tokenizer.pre_tokenize_str(" a")[0][0] == "a" else ""
        )
        self._read_alphabet(
            token_to_id, model["end_of_word_suffix"] or "", special_tokens
        )
        self._read_merges(token_to_id, model["merges"])
        self._read_token_texts(token_to_id, as_bytes=config["decoder"] is not None)
        self._symbols_of_words = MemoizedBatchFunction(self._spell_words)

        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe_ids = (
            self.merge(self.symbols(pa.array([_PROBE_TEXT]))).flatten().to_numpy() >> 1
        )
        if (
            probe_ids.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} does not start a new piece with each word.")

    def symbols(self, texts: pa.Array) -> pa.ListArray:
        """Convert each text to single-byte tokens.

        Texts are first split at guaranteed piece boundaries: before a word's leading whitespace,
        and before a period or comma that follows a word. Only distinct words are then processed.
        """
        offsets, data = get_offsets_and_bytes(texts)
        is_word_start = np.zeros(len(data), bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_word_start[space_indices] = self._begins_word[data[space_indices + 1]]
        is_word_start[offsets[offsets > 0] - 1] = False
        punct_indices = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_word_start[punct_indices] = (data[punct_indices - 1] >= ord("a")) & (
            data[punct_indices - 1] <= ord("z")
        )
        word_offsets, words = cut(offsets, data, is_word_start)
        return concat_lists(word_offsets, self._symbols_of_words(words))

    def merge(self, sequences: pa.ListArray) -> pa.ListArray:
        """Apply BPE to all pieces at once, merging each piece's lowest-rank pair per iteration."""
        offsets = list_offsets(sequences)
        tokens = sequences.flatten().to_numpy().astype(np.int64)
        is_piece_end = tokens & 1 == 1
        is_piece_end[offsets[offsets > 0] - 1] = True
        positions = np.arange(len(tokens))
        result = np.full(len(tokens), -1, np.int32)
        while len(tokens):
            pairs = _pair_keys(tokens >> 1, np.roll(tokens, -1) >> 1)
            ranks = self._pairs.get_indexer(pairs).astype(np.uint32)
            ranks[is_piece_end] = _NO_MERGE
            ends = np.flatnonzero(is_piece_end) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != _NO_MERGE
            result[positions[~is_active]] = tokens[~is_active]
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            tokens[pair_starts + 1] = 2 * self._merged[ranks[pair_starts]] + (
                tokens[pair_starts + 1] & 1
            )
            is_active[pair_starts] = False
            active_indices = np.flatnonzero(is_active)
            tokens = tokens[active_indices]
            is_piece_end = is_piece_end[active_indices]
            positions = positions[active_indices]
        output_indices = np.flatnonzero(result >= 0)
        return lists_from_offsets(
            np.searchsorted(output_indices, offsets), result[output_indices]
        )

    def unmerge(self, sequences: pa.ListArray) -> pa.ListArray:
        """Expand each merged sequence back into single-byte tokens."""
        return concat_lists(
            list_offsets(sequences), self._spellings.take(sequences.flatten())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(self._texts)))
        offsets = np.searchsorted(valid_indices, list_offsets(id_lists))
        texts = pc.binary_join(
            lists_from_offsets(offsets, self._texts.take(ids[valid_indices])),
            self._separator,
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _read_alphabet(
        self, token_to_id: dict[str, int], suffix: str, special_tokens: list[str]
    ) -> None:
        self._specials = {
            token: chr(_FIRST_SPECIAL + index)
            for index, token in enumerate(special_tokens)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        non_word_lead_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        ]
        self._begins_word = ~np.isin(np.arange(0x100), non_word_lead_bytes)
        self._inner, self._final = np.zeros(
            (2, _FIRST_SPECIAL + len(special_tokens)), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner[ord(char)] = 2 * token_to_id[char]
            self._final[ord(char)] = 2 * token_to_id[char + suffix] + 1
        for token, char in self._specials.items():
            self._final[ord(char)] = 2 * token_to_id[token] + 1

    def _read_merges(
        self, token_to_id: dict[str, int], merges: list[list[str]]
    ) -> None:
        merge_rules = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merges
        ]
        expansions = [[2 * token_id] for token_id in range(len(token_to_id))]
        seen = set()
        for left, right, merged in merge_rules:
            if merged in seen:
                raise ValueError(
                    "Each merge must make a token that no earlier merge mentions."
                )
            seen.update((left, right, merged))
            expansions[merged] = expansions[left] + expansions[right]
        left_ids, right_ids, self._merged = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(_pair_keys(left_ids, right_ids))
        flagged_expansions = [
            [*prefix, last + end_flag]
            for *prefix, last in expansions
            for end_flag in (0, 1)
        ]
        self._spellings = pa.array(flagged_expansions, pa.list_(pa.int32()))

    def _read_token_texts(self, token_to_id: dict[str, int], as_bytes: bool) -> None:
        def token_to_bytes(token: str) -> bytes:
            is_byte_level = as_bytes and all(char in _CHAR_TO_BYTE for char in token)
            return (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )

        self._texts = pa.array(
            [
                token_to_bytes(token)
                for token in sorted(token_to_id, key=token_to_id.get)
            ]
        )
        self._separator = b"" if as_bytes else b" "

    def _spell_words(self, words: pa.Array) -> pa.ListArray:
        """Convert each word to single-byte tokens.

        As a fast path, a space followed by lowercase Latin letters is treated as one piece. All
        other words go through the pre-tokenizer.
        """
        texts = words.cast(pa.large_string()).to_pylist()
        normalized = self._normalised(texts)
        normalized_array = pa.array(normalized, pa.string())
        is_plain = pc.match_substring_regex(
            normalized_array, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        offsets, data = get_offsets_and_bytes(
            pc.utf8_ltrim(normalized_array.filter(is_plain), self._dropped)
        )
        plain_tokens = lists_from_offsets(
            offsets, self._tokens(_BYTE_TO_CODE_POINT[data], offsets)
        )

        pieces_by_word = [
            self._pieces(texts[row], normalized[row])
            for row in np.flatnonzero(~is_plain)
        ]
        pieces = list(chain.from_iterable(pieces_by_word))
        offsets = np.cumsum([0, *map(len, pieces)])
        tokens = self._tokens(
            np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32), offsets
        )
        fallback_tokens = lists_from_offsets(
            offsets[np.cumsum([0, *map(len, pieces_by_word)])], tokens
        )
        return merge_by_mask(is_plain, plain_tokens, fallback_tokens)

    def _tokens(self, code_points: np.ndarray, piece_offsets: np.ndarray) -> np.ndarray:
        tokens = self._inner[code_points]
        last_indices = piece_offsets[1:] - 1
        tokens[last_indices] = self._final[code_points[last_indices]]
        return tokens

    def _normalised(self, texts: list[str]) -> list[str]:
        """Normalize all texts in one call, which is several times faster than one call per text.

        Falls back to per-text calls if any text contains the NUL separator.
        """
        if self._normalizer is None:
            return texts
        normalize = self._normalizer.normalize_str
        normalized = normalize("\0".join(texts)).split("\0")
        return (
            normalized if len(normalized) == len(texts) else list(map(normalize, texts))
        )

    def _pieces(self, word: str, normalized: str) -> list[str]:
        if not self._special.search(word):
            return [
                piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            ]
        if word in self._specials:
            return [self._specials[word]]
        parts = self._special.split(word)
        return list(
            chain.from_iterable(map(self._pieces, parts, self._normalised(parts)))
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, as in ``aaaa``, starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys():
        raise ValueError("Only byte-level BPE vocabularies are supported.")
    unsupported = {name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)}
    for special_token in config["added_tokens"]:
        unsupported |= {
            name for name in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS if special_token[name]
        }
        if re.search(r"[\s.,]", special_token["content"]):
            unsupported.add("white space, a stop or a comma in a special token")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.add(decoder["type"])
    if unsupported:
        raise ValueError(
            f"The tokenizer uses features that are not supported: {sorted(unsupported)}"
        )
