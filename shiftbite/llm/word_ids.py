"""Tokenization for the language model. Words and n-grams are hashed, so no vocabulary is stored."""

from __future__ import annotations

import re

import numpy as np

from shiftbite.llm.arrays import positions_within_runs, run_starts, hash_integers

_BLANK_LINES = re.compile(r"\n\s+")
_CODE_POINT_BITS = 21
_OTHER, _WORD, _SPACE, _BREAK = range(4)

# Token ids are negative and higher-order n-gram ids are not, which leaves 63 hash bits for each.
_SIGN_BIT = -(1 << 63)
LINE_START, LINE_END = -1, -2


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as a line break, whitespace, word character or other symbol."""
    chars = code_points.view("<U1")
    is_word = np.strings.isalnum(chars) | (code_points == ord("_"))
    conditions = [code_points == ord("\n"), np.strings.isspace(chars), is_word]
    return np.select(conditions, [_BREAK, _SPACE, _WORD], _OTHER).astype(np.uint8)


_CHAR_CLASS_TABLE = _classify_code_points(np.arange(0x3000, dtype="<u4"))


def word_ids(text: str) -> np.ndarray:
    """Hash each run of word characters or symbols, ending each non-blank line with ``LINE_END``."""
    text = text.strip()
    if not text:
        return np.zeros(0, np.int64)
    code_points = np.frombuffer(
        (_BLANK_LINES.sub("\n", text) + "\n").encode("utf-32-le"), "<u4"
    )
    char_classes = _CHAR_CLASS_TABLE.take(code_points, mode="clip")
    outside_table = code_points >= len(_CHAR_CLASS_TABLE)
    if outside_table.any():
        char_classes[outside_table] = _classify_code_points(code_points[outside_table])
    starts = run_starts(char_classes)
    packed = (
        positions_within_runs(np.diff(starts, append=len(code_points)))
        << _CODE_POINT_BITS
        | code_points
    )
    # Hash twice: after a single round, the sums for anagrams would share half of their bits.
    hashes = np.add.reduceat(hash_integers(hash_integers(packed + 1)), starts).view(
        np.int64
    )
    char_classes = char_classes[starts]
    return np.where(char_classes == _BREAK, LINE_END, hashes | _SIGN_BIT)[
        char_classes != _SPACE
    ]


def encode(text: str) -> np.ndarray:
    """Encode the text as token ids, ending each non-blank line with ``LINE_END``.

    The n-th consecutive repeat of a word gets a distinct token for that (word, n) pair. Otherwise,
    a run of repeats would be scored as being as likely as the words it contains.
    """
    return _expand_repeats(word_ids(text))


def ngram_windows(words: np.ndarray, order: int) -> list[np.ndarray]:
    """Return ``order`` equal-length arrays, where array k holds the tokens lagged by k positions.

    ``words`` holds the :func:`word_ids` of one text or of several concatenated texts. Contexts do
    not cross line boundaries and are padded with ``LINE_START``.
    """
    tokens = [_expand_repeats(words)]
    prev_indices = np.arange(-1, len(tokens[0]) - 1)
    is_line_start = tokens[0][prev_indices] == LINE_END
    for _ in range(1, order):
        tokens.append(np.where(is_line_start, LINE_START, tokens[-1][prev_indices]))
    return tokens


def extended(grams: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Return the n-gram ids formed by prepending the ``earlier`` tokens to ``grams``."""
    return (hash_integers(hash_integers(grams) + earlier.astype(np.uint64)) >> 1).view(
        np.int64
    )


def _expand_repeats(words: np.ndarray) -> np.ndarray:
    run_offsets = positions_within_runs(np.diff(run_starts(words), append=len(words)))
    tokens = words.copy()
    repeat_indices = np.flatnonzero(run_offsets)
    tokens[repeat_indices] = (
        extended(words[repeat_indices], run_offsets[repeat_indices]) | _SIGN_BIT
    )
    return tokens
