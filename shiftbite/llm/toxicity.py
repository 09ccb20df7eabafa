"""Toxicity scoring with a subsequence-kernel support vector machine.

A sentence's margin is the maximum of its word margins, making this a multiple-instance SVM (Andrews
et al., 2002). A document's score is a logistic calibration of its highest sentence margins.
Adjacent words are also concatenated, and the result is used if it is toxic, so inserting spaces
does not evade detection.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shiftbite.llm.corpus import sanitized_text
from shiftbite.llm.string_kernel import KernelSVM, SpanPrefixSums

SENTENCE_MARKER = "."
CLEAN_MARGIN = -1.0
_MAX_WORD_LENGTH = 32
_SENTENCE_END = re.compile(r"[.!?]\s")
# Both patterns are written to fail fast on ordinary text, before any Unicode lookup or repetition.
_SYMBOLS = re.compile(r"[^a-z \w\s]")
_SPELLED_OUT = re.compile(r" \w \w(?: \w\b)+")
_TOP_SENTENCE_SHARE = 0.08
_MOST_CACHED_WORDS = 600_000
_WORDS_PER_BATCH = 100_000
_RUN_STARTS_PER_STEP = 8192


def tokenize_sentences(text: str) -> list[str]:
    """Split text into lowercase words, with ``SENTENCE_MARKER`` before each sentence.

    Symbols inside words are removed and spelled-out words are joined: "f.o.o.l" and "f o o l" both
    normalize to "fool", whereas "f.o-o l" is left for the kernel to detect.
    """
    cleaned = _SYMBOLS.sub("", _SENTENCE_END.sub("\n", text.lower())).replace("_", "")
    delimited = f"\n{cleaned}".replace("\n", f" {SENTENCE_MARKER} ")
    words = _SPELLED_OUT.sub(
        lambda match: " " + match.group().replace(" ", ""), delimited
    ).split()
    if max(map(len, words)) <= _MAX_WORD_LENGTH:
        return words
    stride = _MAX_WORD_LENGTH // 2
    return [
        w[i : i + 2 * stride]
        for w in words
        for i in range(0, max(len(w) - stride, 1), stride)
    ]


def top_sentence_count(num_sentences: int) -> int:
    """Return how many of a text's highest-scoring sentences to pool."""
    return math.ceil(_TOP_SENTENCE_SHARE * num_sentences)


def pool_margin_features(sentence_margins: np.ndarray) -> np.ndarray:
    """Return the max margin, the top-3 mean, the top-fraction mean and an intercept term."""
    sorted_margins = np.sort(np.clip(sentence_margins, CLEAN_MARGIN, -CLEAN_MARGIN))[
        ::-1
    ]
    k = top_sentence_count(len(sorted_margins))
    return np.array(
        [
            sorted_margins[0],
            sorted_margins[: min(k, 3)].mean(),
            sorted_margins[:k].mean(),
            1.0,
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic coefficients applied to :func:`pool_margin_features`."""

    machine: KernelSVM
    calibration: np.ndarray


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``toxic_sentences`` for each input row.

    The score covers every word of the text and depends on no other column. Null and empty texts get
    the lowest possible score. Ids are passed through, and empty input produces an empty result. No
    shuffle is required, and the model size is bounded by the number of landmarks.
    """

    def score_document(sentence_margins: np.ndarray) -> tuple[float, int]:
        log_odds = pool_margin_features(sentence_margins) @ model.calibration
        return (1 + math.tanh(log_odds / 2)) / 2, np.count_nonzero(sentence_margins > 0)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(model.machine)
        for batch in batches:
            margins = scorer(tokenize_sentences(text.as_py()) for text in batch["text"])
            scores, toxic_counts = (
                np.array([*map(score_document, margins)]).reshape(-1, 2).T
            )
            columns = [
                batch["doc_id"],
                pa.array(scores),
                pa.array(toxic_counts.astype(np.int64)),
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "toxic_sentences"])

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, toxic_sentences long"
    )


class SentenceScorer:
    """Computes sentence margins for texts in batches.

    A single pass over the characters gives an upper bound on the margin of every word and word
    span. The kernel is then evaluated only for those that could determine a sentence's margin and
    are not already cached.
    """

    def __init__(self, svm: KernelSVM):
        self._machine, self._weights = svm, svm.weights()
        self._margins: dict[str, float] = {}

    def __call__(self, texts: Iterable[list[str]]) -> Iterator[np.ndarray]:
        """Yield the sentence margins of each text, given its :func:`tokenize_sentences` output."""
        batch, num_words = [], 0
        for words in texts:
            batch.append(words)
            num_words += len(words)
            if num_words >= _WORDS_PER_BATCH:
                yield from self._score(batch)
                batch, num_words = [], 0
        if batch:
            yield from self._score(batch)

    def _score(self, texts: list[list[str]]) -> list[np.ndarray]:
        words = list(chain.from_iterable(texts))
        word_array = np.array(words, object)
        sentence_starts = np.flatnonzero(word_array == SENTENCE_MARKER)
        lengths = np.diff(sentence_starts, append=len(words))
        max_span_words = np.repeat(sentence_starts + lengths, lengths) - np.arange(
            len(words)
        )
        max_span_words[sentence_starts] = 0
        margins, upper_bounds = np.full((2, len(words)), -math.inf)
        for start in range(0, len(words), _RUN_STARTS_PER_STEP):
            chunk = slice(start, start + _RUN_STARTS_PER_STEP + _MAX_WORD_LENGTH)
            chunk_words = words[chunk]
            prefix_sums = self._machine.run_sums(chunk_words, self._weights)
            upper_bounds[chunk] = self._machine.ceilings(prefix_sums)
            self._rejoin(
                chunk_words, max_span_words[chunk], prefix_sums, margins[chunk]
            )
        upper_bounds[sentence_starts] = -math.inf

        def sentence_max(values: np.ndarray) -> np.ndarray:
            return np.repeat(np.maximum.reduceat(values, sentence_starts), lengths)

        def evaluate(mask: np.ndarray) -> None:
            idx = np.flatnonzero(mask & (upper_bounds > sentence_max(margins)))
            margins[idx] = np.maximum(
                margins[idx], self._word_margins(word_array[idx].tolist())
            )
            upper_bounds[idx] = -math.inf

        evaluate(upper_bounds == math.inf)
        evaluate(upper_bounds == sentence_max(upper_bounds))
        evaluate(upper_bounds > -math.inf)
        text_starts = np.searchsorted(
            sentence_starts, np.cumsum([*map(len, texts)])[:-1]
        )
        return np.split(np.maximum.reduceat(margins, sentence_starts), text_starts)

    def _rejoin(
        self,
        words: list[str],
        max_span_words: np.ndarray,
        prefix_sums: SpanPrefixSums,
        margins: np.ndarray,
    ) -> None:
        """Increase, in place, the margin of each word starting a span whose concatenation is toxic."""
        spans = [
            *self._machine.suspect_runs(
                words, max_span_words, self._weights, _MAX_WORD_LENGTH, prefix_sums
            )
        ]
        span_margins = self._word_margins(
            ["".join(words[start:stop]) for start, stop in spans]
        )
        starts = np.array([start for start, _ in spans], np.int64)
        np.maximum.at(margins, starts[span_margins > 0], span_margins[span_margins > 0])

    def _word_margins(self, words: list[str]) -> np.ndarray:
        cache = self._margins
        if len(cache) > _MOST_CACHED_WORDS:
            cache.clear()
        margins = np.fromiter(
            map(cache.get, words, repeat(math.nan)), np.float64, len(words)
        )
        miss_idx = np.flatnonzero(np.isnan(margins))
        misses = [words[i] for i in miss_idx.tolist()]
        unique_misses = list(dict.fromkeys(misses))
        cache.update(
            zip(
                unique_misses,
                self._machine.margins(unique_misses, self._weights).tolist(),
            )
        )
        margins[miss_idx] = [cache[word] for word in misses]
        return margins
