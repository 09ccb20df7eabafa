"""Train the toxicity model on a bounded sample of labelled sentences or longer texts.

Every sentence in a clean text is treated as clean. In a toxic text, a sentence is labelled toxic if
its words or their substrings occur mostly in toxic texts. The SVM's positive examples are the most
toxic word of each toxic sentence. Its negative examples come from clean sentences, selected over
several passes of hard negative mining.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from shiftbite.llm.corpus import sanitized_text
from shiftbite.llm.string_kernel import KernelSVM, SubsequenceKernel, fit_kernel_svm
from shiftbite.llm.toxicity import (
    CLEAN_MARGIN,
    SENTENCE_MARKER,
    SentenceScorer,
    ToxicityModel,
    pool_margin_features,
    tokenize_sentences,
)

# Each substring's toxic rate is smoothed with _PRIOR_COUNT pseudo-counts at the base rate.
_SUBSTRING_KERNEL = SubsequenceKernel(lengths=(3, 4, 5, 6), max_gaps=0)
_PRIOR_COUNT = 10
# A word's toxic log odds start from a low prior. They increase with its substrings' toxic rate and
# with each occurrence in a toxic text, assuming _TOXIC_USES of a toxic word's occurrences are there.
_PRIOR_ODDS = -7.0
_ODDS_PER_SHARE = 10.0
_TOXIC_USES = 0.9
# Maximum fraction of a toxic text's sentences that are labelled toxic.
_TOXIC_SENTENCE_SHARE = 0.2
# Data augmentation: copies of each toxic word with a random letter inserted, and their relative cost.
_DISGUISES, _DISGUISE_COST = 3, 1 / 12
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for toxicity training.

    Per class, the sample has at most ``max_texts`` distinct texts and ``max_chars`` characters.

    For each of the ``folds``, an SVM is trained with that fold held out, over ``passes`` passes of
    at most ``examples`` words per class. The final model is the average of these SVMs, calibrated
    on their out-of-fold predictions.
    """

    max_texts: int = 20_000
    max_chars: int = 4_000_000
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    examples: int = 3000
    cost: float = 10.0
    passes: int = 3
    folds: int = 3
    seed: int = 0


class _LabelledText(NamedTuple):
    """A labelled text encoded as word ids. Id 0 marks the start of each sentence."""

    words: np.ndarray
    toxic: bool

    def sentence_maxima(self, word_scores: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(
            word_scores[self.words], np.flatnonzero(self.words == 0)
        )


def train_toxicity_model(
    labelled: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train on rows of ``text`` (sentences or whole documents) and ``label`` (1 toxic, 0 clean).

    Rows with any other label, including null, are ignored, and texts are deduplicated. If either
    class is missing, the model gives every text the same score. Training is deterministic.
    """
    word_to_id = defaultdict(count(1).__next__, {SENTENCE_MARKER: 0})
    texts = [
        _LabelledText(
            np.array([word_to_id[word] for word in tokenize_sentences(text)], np.int32),
            label == 1,
        )
        for label, _, text in _sample_texts(labelled, config)
    ]
    vocab = list(word_to_id)

    svms = []
    holdout_features = np.zeros((len(texts), len(pool_margin_features(np.zeros(1)))))
    for fold in range(config.folds):
        train_texts = [text for i, text in enumerate(texts) if i % config.folds != fold]
        svms.append(_fit_sentence_svm(train_texts, vocab, config))
        holdout_idx = range(fold, len(texts), config.folds)
        holdout_texts = (
            [vocab[word_id] for word_id in texts[i].words.tolist()] for i in holdout_idx
        )
        for i, margins in zip(holdout_idx, SentenceScorer(svms[-1])(holdout_texts)):
            holdout_features[i] = pool_margin_features(margins)

    ensemble = KernelSVM(
        config.kernel,
        tuple(landmark for svm in svms for landmark in svm.landmarks),
        np.concatenate([svm.coefficients for svm in svms]) / len(svms),
        CLEAN_MARGIN,
    )
    return ToxicityModel(
        ensemble,
        _fit_platt_scaling(
            holdout_features, np.array([text.toxic for text in texts], bool)
        ),
    )


def _sample_texts(
    labelled: DataFrame, config: ToxicityTrainingConfig
) -> list[tuple[int, int, str]]:
    """Sample whole texts by hash, within the configured limits. Only sampled texts are shuffled."""
    texts = labelled.select(col("label").cast("int"), sanitized_text().alias("text"))
    texts = texts.withColumn("lot", xxhash64(lit(config.seed), "text"))
    sizes = texts.select("label", "lot", length("text").alias("chars"))
    clean, toxic = (
        sizes.filter((col("label") == label) & (col("chars") <= config.max_chars))
        .distinct()
        .orderBy("lot")
        .limit(config.max_texts)
        for label in (0, 1)
    )
    cumulative_chars = F.sum("chars").over(Window.partitionBy("label").orderBy("lot"))
    candidates = clean.union(toxic).withColumn("so_far", cumulative_chars)
    sampled_keys = broadcast(candidates.filter(col("so_far") <= config.max_chars))
    sample = texts.join(sampled_keys, ["label", "lot"], "left_semi").select(
        "label", "lot", "text"
    )
    return sorted(sample.distinct().collect())


def _fit_sentence_svm(
    texts: Sequence[_LabelledText], vocab: Sequence[str], config: ToxicityTrainingConfig
) -> KernelSVM:
    """Fit an SVM to ``texts`` using hard negative mining."""
    toxic_texts = [text for text in texts if text.toxic]
    toxic_counts = _document_frequencies(toxic_texts, len(vocab))
    clean_counts = _document_frequencies(
        [text for text in texts if not text.toxic], len(vocab)
    )
    svm = KernelSVM(config.kernel, (), np.zeros(0), CLEAN_MARGIN)
    if not toxic_counts.any() or not clean_counts.any():
        return svm

    # There is no fitted SVM on the first pass, so rank hard negatives by substring toxic rate.
    margins = _enrichment(vocab, toxic_counts, clean_counts)
    votes = _count_witness_votes(
        toxic_texts, _toxic_log_odds(margins, toxic_counts, clean_counts)
    )
    positives = _top_k_words(
        np.flatnonzero(votes), votes, config.examples // (1 + _DISGUISES)
    )
    base_words = [vocab[word_id] for word_id in positives]
    rng = np.random.default_rng(config.seed)
    toxic_words = [
        *base_words,
        *(_insert_random_letter(word, rng) for word in base_words * _DISGUISES),
    ]
    base_costs = np.sqrt(votes[positives])
    toxic_costs = np.concatenate(
        [base_costs, np.tile(base_costs * _DISGUISE_COST, _DISGUISES)]
    )

    clean_word_ids = np.flatnonzero(clean_counts)
    negatives = clean_word_ids[:0]
    for pass_idx in range(config.passes):
        if pass_idx:
            margins = svm.margins(vocab, svm.weights())
            margins[0] = -np.inf
        hard_negatives = _top_k_words(
            clean_word_ids, margins, config.examples // config.passes
        )
        negatives = np.union1d(negatives, hard_negatives)
        landmark_ids = positives[: config.landmarks // 2]
        landmark_ids = np.union1d(
            landmark_ids,
            _top_k_words(negatives, margins, config.landmarks - len(landmark_ids)),
        )
        svm = fit_kernel_svm(
            config.kernel,
            landmarks=[vocab[word_id] for word_id in landmark_ids],
            words=[*toxic_words, *(vocab[word_id] for word_id in negatives)],
            signs=np.repeat([1.0, -1.0], [len(toxic_words), len(negatives)]),
            costs=config.cost
            * np.concatenate([toxic_costs, np.sqrt(clean_counts[negatives])]),
        )
    return svm


def _document_frequencies(
    texts: Sequence[_LabelledText], vocab_size: int
) -> np.ndarray:
    counts = np.zeros(vocab_size)
    for text in texts:
        counts[text.words] += 1
    counts[0] = 0
    return counts


def _enrichment(
    vocab: Sequence[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's highest substring toxic rate (fraction of occurrences in toxic texts)."""
    offsets = range(0, len(vocab), 8192)
    batches = (
        _SUBSTRING_KERNEL.features(vocab[start : start + offsets.step])
        for start in offsets
    )
    coords = [
        np.int32([batch.word + start, batch.subsequence])
        for start, batch in zip(offsets, batches)
    ]
    word_ids, substring_ids = np.concatenate(coords, axis=1)
    prior = (
        _PRIOR_COUNT * toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    )
    smoothed_toxic = (
        np.bincount(substring_ids, toxic_counts[word_ids])[substring_ids] + prior
    )
    smoothed_total = (
        np.bincount(substring_ids, (toxic_counts + clean_counts)[word_ids])[
            substring_ids
        ]
        + _PRIOR_COUNT
    )
    max_rates = np.zeros(len(vocab))
    np.maximum.at(max_rates, word_ids, smoothed_toxic / smoothed_total)
    return max_rates


def _toxic_log_odds(
    enrichment: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's toxic log odds, or ``-inf`` if its own counts do not indicate toxicity."""
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    toxic_rate = max(_TOXIC_USES, (1 + base_rate) / 2)
    log_likelihood_ratio = toxic_counts * math.log(
        toxic_rate / base_rate
    ) + clean_counts * math.log((1 - toxic_rate) / (1 - base_rate))
    substring_score = _ODDS_PER_SHARE * (enrichment - base_rate) / (1 - base_rate)
    return np.where(
        log_likelihood_ratio > 0,
        _PRIOR_ODDS + substring_score + log_likelihood_ratio,
        -np.inf,
    )


def _count_witness_votes(
    toxic_texts: Sequence[_LabelledText], log_odds: np.ndarray
) -> np.ndarray:
    """Count the toxic texts in which each word is the witness (top word) of a toxic sentence.

    A text's highest-ranked sentence is always labelled toxic. The next highest are labelled toxic
    only if their log odds are positive.
    """
    sorted_ids = np.argsort(log_odds, kind="stable")
    ranks = np.argsort(sorted_ids)
    votes = np.zeros(len(log_odds))
    for text in toxic_texts:
        sentence_ranks = text.sentence_maxima(ranks)
        witnesses = sorted_ids[
            np.unique(sentence_ranks)[
                -math.ceil(_TOXIC_SENTENCE_SHARE * len(sentence_ranks)) :
            ]
        ]
        votes[witnesses[(log_odds[witnesses] > 0) | (witnesses == witnesses[-1])]] += 1
    return np.where(log_odds > -np.inf, votes, 0)


def _top_k_words(word_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")[:k]]


def _insert_random_letter(word: str, rng: np.random.Generator) -> str:
    """Insert a random letter into ``word``, so the model learns to detect obfuscated spellings."""
    pos = rng.integers(1, max(len(word), 2))
    return word[:pos] + chr(ord("a") + rng.integers(26)) + word[pos:]


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with a small ridge penalty.

    Feature coefficients are kept non-negative so that a higher margin never lowers the score.
    """
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    active = np.ones(features.shape[1], bool)
    while True:
        active_features = features * active
        coefficients = np.zeros(len(active))
        for _ in range(50):
            probs = (1 + np.tanh(active_features @ coefficients / 2)) / 2
            hessian = (
                active_features.T * probs * (1 - probs)
            ) @ active_features + _RIDGE_PENALTY * np.eye(len(active))
            gradient = (
                active_features.T @ (probs - targets) + _RIDGE_PENALTY * coefficients
            )
            coefficients -= np.linalg.solve(hessian, gradient)
        if coefficients[:-1].min() >= 0:
            return coefficients
        active[coefficients[:-1].argmin()] = False
