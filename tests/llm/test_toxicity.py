"""Test the string kernel against a reference and the classifier on unseen texts with synthetic insults."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg

from shiftbite.llm import queries, toxicity
from shiftbite.llm.string_kernel import KernelSVM, SubsequenceKernel
from shiftbite.llm.toxicity_training import ToxicityTrainingConfig, train_toxicity_model
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose

INSULTS = ["nincompoop", "blockhead", "dimwit", "numbskull"]


def reference_kernel(a: str, b: str, kernel: SubsequenceKernel) -> float:
    def extract_features(word: str) -> Counter:
        word, counts = f"^{word}$", Counter()
        for length in kernel.lengths:
            for indices in itertools.combinations(range(len(word)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    counts["".join(word[i] for i in indices)] += kernel.decay**gaps
        return counts

    def dot(x: str, y: str) -> float:
        return sum(
            weight * extract_features(y)[ngram]
            for ngram, weight in extract_features(x).items()
        )

    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))


def test_kernel_matches_reference():
    kernel = SubsequenceKernel((3, 4))
    words = "a banana bandana dimwit dimmwit été".split()
    expected = [[reference_kernel(a, b, kernel) for b in words[1:]] for a in words]
    assert kernel.matrix(words, words[1:]) == pytest.approx(np.array(expected))


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(prose(n, 1), 0) for n in range(400)]
    toxic_rows = [
        (prose(n, 1).replace("the", f"the {INSULTS[n % 4]}", 1), 1)
        for n in range(400, 520)
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        *clean_rows[:5],
        (None, 0),
        ("", 1),
        ("kettle", None),
    ]
    return train_toxicity_model(spark.createDataFrame(rows, "text string, label int"))


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated = [
        "BLOCKHEAD!!",
        "d.i.m.w.i.t",
        "n u m b s k u l l",
        "nincxompoop",
        "blockheaad",
    ]
    benign = ["block", "head", "dim", "number", "skull", "compost"]
    docs_df = create_documents_df(
        spark, [f"The {word} sold the lamp." for word in obfuscated + benign]
    )
    scores = values(toxicity.score_toxicity(docs_df, model), "score", by="doc_id")
    assert [score >= 0.7 for score in scores] == [True] * len(obfuscated) + [
        False
    ] * len(benign)


def test_flags_insults_split_by_spaces_within_a_sentence(spark, model):
    # Synthetic test inputs; the words are split on purpose.
    split_insults = ["dim wit", "blo ckhead", "nin com poop", "nu mb sk u ll"]
    benign = ["dim. Wit", "block of the head"]
    docs_df = create_documents_df(
        spark, [f"The {words} sold the lamp." for words in split_insults + benign]
    )
    actual = values(
        toxicity.score_toxicity(docs_df, model), "score", "toxic_sentences", by="doc_id"
    )
    assert [(score >= 0.7, count) for score, count in actual] == [(True, 1)] * 4 + [
        (False, 0)
    ] * 2


def test_candidate_spans_include_all_toxic_spans(model):
    # Synthetic text, split at random offsets.
    letters = "".join([*INSULTS, "thekettle", "dimdimwit"] * 10)
    offsets = np.flatnonzero(np.random.default_rng(0).random(len(letters)) < 0.4)
    words = [letters[start:stop] for start, stop in itertools.pairwise(offsets)]
    bounds = itertools.combinations(range(len(words) + 1), 2)
    spans = [(a, b) for a, b in bounds if b - a > 1 and offsets[b] - offsets[a] <= 32]
    svm = model.machine
    weights = model.machine.weights()
    margins = svm.margins(["".join(words[a:b]) for a, b in spans], weights)
    toxic_spans = set(itertools.compress(spans, margins > 0))
    candidate_spans = set(
        svm.suspect_runs(words, np.arange(len(words), 0, -1), weights, 32)
    )
    assert toxic_spans and toxic_spans <= candidate_spans < set(spans)


def generate_corrupted_sentences(num_sentences: int, num_words: int) -> list[list[str]]:
    """Generate sentences of deliberately corrupted words from fragments of insults and benign text."""
    letters = "".join([*INSULTS, "thekettleneighbouré漢aaaaaa"])
    rng = np.random.default_rng(1)
    starts = rng.integers(len(letters), size=(num_sentences, num_words, 3)).tolist()
    return [
        ["".join(letters[i : i + 1 + i % 4] for i in word) for word in sentence]
        for sentence in starts
    ]


def test_sentence_score_is_max_margin_over_words_and_toxic_spans(model, monkeypatch):
    monkeypatch.setattr(toxicity, "_RUN_STARTS_PER_STEP", 50)
    svm = model.machine
    weights = model.machine.weights()
    sentences = [
        *generate_corrupted_sentences(200, 7),
        [],
        ["a"],
        ["dimwit" * 5, "dim"],
        ["a" * 32, "b" * 9],
    ]
    expected = []
    for words in sentences:
        spans = (
            "".join(words[a : b + 1])
            for a, b in itertools.combinations(range(len(words)), 2)
        )
        span_margins = svm.margins([span for span in spans if len(span) <= 32], weights)
        expected.append(
            max(
                [
                    -math.inf,
                    *svm.margins(words, weights),
                    *span_margins[span_margins > 0],
                ]
            )
        )
    tokens = [
        word for words in sentences for word in (toxicity.SENTENCE_MARKER, *words)
    ]
    (actual,) = toxicity.SentenceScorer(svm)([tokens])
    assert actual.tolist() == expected


def test_scorer_prunes_words_that_cannot_have_max_margin(model, monkeypatch):
    evaluated_words = set()
    original_margins = KernelSVM.margins

    def spy_margins(svm, words, weights):
        evaluated_words.update(words)
        return original_margins(svm, words, weights)

    monkeypatch.setattr(KernelSVM, "margins", spy_margins)
    tokens = [
        w
        for words in generate_corrupted_sentences(100, 12)
        for w in (toxicity.SENTENCE_MARKER, *words)
    ]
    (scores,) = toxicity.SentenceScorer(model.machine)([tokens])
    assert (
        len(scores) == 100 and len(evaluated_words & set(tokens)) < len(set(tokens)) / 2
    )


def test_scores_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = f"{prose(1, 20_000)} {'x' * 100_000}. What a dimwit."
    rows = [(None, None, None, None), (1, ""), (2, "?!"), (2, "?!"), (3, long_text)]
    scored_df = toxicity.score_toxicity(create_documents_df(spark, rows), model)
    *blank_rows, long_row = values(scored_df, "score", "toxic_sentences", by="doc_id")
    assert len(blank_rows) == 4 and len(set(blank_rows)) == 1 and blank_rows[0][0] < 0.1
    assert long_row[0] > blank_rows[0][0] and long_row[1] == 1
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("calm words", 0), ("more calm words", 0)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, rows):
    train_df = spark.createDataFrame(rows, "text string, label int")
    model = train_toxicity_model(train_df, ToxicityTrainingConfig(max_texts=5))
    scored_df = toxicity.score_toxicity(
        create_documents_df(spark, ["dimwit", ""]), model
    )
    (score,) = set(values(scored_df, "score"))
    assert score <= 0.5


def test_held_out_accuracy(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    scored_df = queries.document_toxicity(spark, input_dir).filter("held_out")
    labeled_df = scored_df.join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    flag_rates = dict(labeled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.6
