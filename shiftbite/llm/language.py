"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from shiftbite.llm.arrays import sorted_join_indices, sum_by_key
from shiftbite.llm.corpus import map_texts, sanitized_text

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_WORD_CHAR = regex.compile(r"[\p{L}\p{M}]")
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHARS_PER_BATCH = 262_144
_COUNTS_PER_FLUSH = 1_000_000


class NgramCounter:
    """Counts the character 1- to 3-grams of a text's lowercased, space-padded words."""

    def __init__(self):
        # Lazily populated lookup table: word characters map to themselves, all others to a space.
        self._folded = np.zeros(0, np.int32)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted n-grams, as code points packed into integers, and their counts."""
        padded = f" {text.lower()}  "
        grams, counts = self._count(padded[: _CHARS_PER_BATCH + 2])
        for start in range(_CHARS_PER_BATCH, len(padded) - 2, _CHARS_PER_BATCH):
            chunk_grams, chunk_counts = self._count(
                padded[start : start + _CHARS_PER_BATCH + 2]
            )
            grams, counts = sum_by_key(
                np.append(grams, chunk_grams), np.append(counts, chunk_counts)
            )
        return grams, counts

    def _count(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that start before the last two characters."""
        codes = self._fold(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
        first = codes[:-2]
        second = codes[1:-1]
        third = codes[2:]
        bigrams = first << _CODE_POINT_BITS | second
        trigrams = bigrams << _CODE_POINT_BITS | third
        in_word = first != _SPACE
        next_in_word = second != _SPACE
        grams = np.concatenate(
            [first[in_word], bigrams[in_word | next_in_word], trigrams[next_in_word]]
        )
        return np.unique(grams, return_counts=True)

    def _fold(self, codes: np.ndarray) -> np.ndarray:
        if (num_missing := int(codes.max()) + 1 - len(self._folded)) > 0:
            self._folded = np.pad(self._folded, (0, num_missing))
        normalized = self._folded[codes]
        if not normalized.all():
            for code in np.unique(codes[normalized == 0]):
                self._folded[code] = code if _WORD_CHAR.match(chr(code)) else _SPACE
            normalized = self._folded[codes]
        return normalized.astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, as parallel arrays sorted by n-gram."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    language_of: np.ndarray
    ranks: np.ndarray

    def distances(self, ranked_grams: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language. A missing n-gram costs ``size``."""
        doc_ranks, profile_idx = sorted_join_indices(ranked_grams, self.grams)
        match_scores = self.size - np.abs(self.ranks[profile_idx] - doc_ranks)
        language_scores = np.bincount(
            self.language_of[profile_idx], match_scores, len(self.languages)
        )
        return self.size * len(ranked_grams) - language_scores


def train_language_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 1000
) -> LanguageProfiles:
    """Rank each ``lang`` value's n-grams by frequency in its full texts, breaking ties by n-gram.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew. The
    profiles are sent to every task, so more than ``max_languages`` languages raise ``ValueError``.
    """
    labeled_df = docs.filter(col("lang").isNotNull())
    texts = labeled_df.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    counts_df = (
        texts.mapInArrow(_partial_counts, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("times"), "gram"))
    top_grams_df = counts_df.select("lang", "gram", rank.alias("place")).filter(
        col("place") <= size
    )
    table = top_grams_df.limit(size * max_languages + 1).toArrow().sort_by("gram")
    languages, language_idx = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"lang holds more than {max_languages} languages")
    ranks = table["place"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), size, table["gram"].to_numpy(), language_idx, ranks
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    Picks the language with the smallest out-of-place distance, breaking ties by name. The score is
    1 minus the ratio of that distance to the maximum possible. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if ``profiles`` is empty. Ids are passed
    through unchanged, so they may be null or duplicated. Empty input gives an empty result.
    """
    count_ngrams = NgramCounter()

    def predict_language(text: str) -> tuple[str, float]:
        if not profiles.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        grams, counts = count_ngrams(text)
        ranked_grams = grams[np.argsort(-counts, kind="stable")[: profiles.size]]
        distances = profiles.distances(ranked_grams)
        best = distances.argmin()
        return profiles.languages[best], 1 - distances[best] / (
            profiles.size * len(ranked_grams)
        )

    prediction = map_texts(
        predict_language, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, flushing whenever the buffer fills."""
    count_ngrams = NgramCounter()
    buffer = defaultdict(list)
    num_buffered = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, parts = buffer.popitem()
            grams, counts = sum_by_key(*map(np.concatenate, zip(*parts)))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "times": counts}
            )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            grams, counts = count_ngrams(text.as_py())
            buffer[lang].append((grams, counts))
            num_buffered += len(grams) + 16
            if num_buffered >= _COUNTS_PER_FLUSH:
                yield from flush()
                num_buffered = 0
    yield from flush()
