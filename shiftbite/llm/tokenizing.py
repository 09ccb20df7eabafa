"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import struct
import unicodedata
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4
# Just below the size at which a dict doubles its hash table.
_MOST_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_TRAILING_PUNCTUATION = ".,:;!?"
# Synthetic text covering case, digits, a contraction, an accent, punctuation and whitespace types.
_PROBE_TEXT = " It's  42 Cafés,\tSAID\n\n(one) of\x0b\x0c\rthem?! "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes text as packed token ids, without adding special tokens.

    If the tokenizer discards whitespace and tokenizes each run of letters independently, each word
    is encoded once and stored in ``cache``, and alphabetic words are passed directly to the
    tokenizer's model. This fast path saves most of the encoding time. Tokenizers that fail a probe
    for this behavior fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._letters = self._tokenizer.model, _CharNormalizer(
            self._tokenizer
        )
        self._known = cache
        if len(cache) >= _MOST_CACHED_WORDS:
            # Evict the newest entries to free space for this task; frequent words are cached early.
            oldest_entries = zip(
                list(cache)[: _MOST_CACHED_WORDS * 3 // 4], list(cache.values())
            )
            cache.clear()
            cache.update(oldest_entries)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = self._join_words(_PROBE_TEXT) == self._encode(
            _PROBE_TEXT
        ) and all(
            token.startswith(("<", "[")) and len(token.split()) == 1
            for token in added_tokens
        )

    def __call__(self, text: str) -> bytes:
        return self._join_words(text) if self._by_word else self._encode(text)

    def _join_words(self, text: str) -> bytes:
        get_cached = self._known.get
        encode_and_cache = self._learn
        return b"".join(
            [
                get_cached(word) or encode_and_cache(word)
                for word in text.encode().split()
            ]
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        stripped = text.rstrip(_TRAILING_PUNCTUATION)
        is_nfc_alpha = stripped.isalpha() and unicodedata.is_normalized("NFC", stripped)
        normalized = (
            stripped.translate(self._letters) if is_nfc_alpha else _CharNormalizer.APART
        )
        if _CharNormalizer.APART in normalized:
            ids = self._encode(text)
        elif stripped == text:
            ids = pack_token_ids(
                [token.id for token in self._model.tokenize(normalized)]
            )
        else:
            ids = self._join_words(f"{stripped} {text[len(stripped) :]}")

        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._known) < _MOST_CACHED_WORDS
        ):
            self._known[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


class _CharNormalizer(dict):
    """Maps a code point to its normalized form, or to ``APART`` if the tokenizer splits on it."""

    APART = " "

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        probe = f"q{chr(code)}q"
        if self._normalizer is not None:
            probe = self._normalizer.normalize_str(probe)
        pre_tokens = (
            [] if self._splitter is None else self._splitter.pre_tokenize_str(probe)
        )
        self[code] = pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else self.APART
        return self[code]
