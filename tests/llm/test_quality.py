"""Test the Kneser-Ney model against a recursive reference and the quality filter on held-out labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from shiftbite.llm import kneser_ney, quality, queries
from shiftbite.llm.corpus import IdSet, row_key
from shiftbite.llm.word_ids import LINE_END, LINE_START, encode
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose


def padded_ngrams(ids: list[int], order: int):
    history = (LINE_START,) * (order - 1)
    for token in ids:
        yield (*history, token)
        history = (
            (LINE_START,) * (order - 1) if token == LINE_END else (*history, token)[1:]
        )


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int):
        encoded = (encode(text).tolist() for text in texts)
        counts = Counter(
            ngram for ids in encoded for ngram in padded_ngrams(ids, order)
        )
        self.tokens = {ngram[-1] for ngram in counts}
        self.outcomes = len(self.tokens) + 1
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[n] = (
                0,
                *kneser_ney.discounts(*(count_of_counts[k] for k in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == (LINE_START,) else 1
                )
            counts = lower_order_counts

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.outcomes
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in counts.values())
        discounted_count = count - discount[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            counts.values()
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.discounts(3, 0, 0, 0) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_distributed_perplexity_matches_reference_model(spark, data_dir, order):
    sample_df = queries.read_table(spark, f"{data_dir}/sf0.001", "documents")
    train_texts = values(sample_df.filter("doc_id < 40"), "text")
    model = kneser_ney.train_language_model(
        create_documents_df(spark, [*train_texts, None, ""]), order
    )
    reference = ReferenceNgramModel(train_texts, order)
    history = next(padded_ngrams([0], order))[:-1]
    vocabulary = [*reference.tokens, "unseen"]
    assert model.outcomes == len(vocabulary)
    assert sum(
        reference.probability((*history, token)) for token in vocabulary
    ) == pytest.approx(1)

    texts = [
        train_texts[0],
        prose(1),
        "x",
        "so so so so\n\n \n#### 12 ÉÉ 漢字",
        prose(2, 2000),
    ]
    docs_df = create_documents_df(spark, texts)
    scores_df = kneser_ney.compute_log_perplexities(docs_df, model)
    scored_df = docs_df.select("doc_id", row_key().alias("key")).join(scores_df, "key")
    for text, score in zip(
        texts, values(scored_df, "log_perplexity", by="doc_id"), strict=True
    ):
        ngram_counts = Counter(padded_ngrams(encode(text).tolist(), order))
        total_nll = sum(
            -math.log(reference.probability(ngram)) * n
            for ngram, n in ngram_counts.items()
        )
        assert score == pytest.approx(total_nll / ngram_counts.total(), abs=1e-3)


def test_rare_words_get_distinct_vocabulary_entries(spark):
    # Synthetic words with the same shape, each making up 1/12,000 of the training text.
    words = [f"w{i:05d}" for i in range(12_020)]
    model = kneser_ney.train_language_model(
        create_documents_df(spark, [" ".join(words[:12_000])])
    )
    docs_df = create_documents_df(
        spark, [" ".join(part) for part in (words[:20], words[20:0:-1], words[-20:])]
    )
    scores_df = kneser_ney.compute_log_perplexities(docs_df, model)
    scored_df = docs_df.select("doc_id", row_key().alias("key")).join(scores_df, "key")
    forward_score, reversed_score, unseen_score = values(
        scored_df, "log_perplexity", by="doc_id"
    )
    assert forward_score < 1 and min(reversed_score, unseen_score) > math.log(12_000)
    assert model.outcomes == 12_002


def test_repeated_words_are_encoded_by_word_and_repeat_count():
    assert len(set(encode("lamp " * 40 + "clock " * 40))) == 81


def test_drops_junk_and_blank_rows_and_keeps_clean_edge_cases(spark):
    clean_rows = [(doc_id, prose(doc_id)) for doc_id in range(200)]
    edge_case_rows = [
        (300, prose(300), None, None),
        (None, prose(301)),
        *[(302, prose(302, 20_000))] * 2,
    ]
    junk_texts = [None, "", " \n ", prose(1).upper().replace(" ", "!! "), "lamp " * 300]
    docs_df = create_documents_df(
        spark, [*clean_rows, *edge_case_rows, *enumerate(junk_texts, start=400)]
    )
    trusted_df = spark.createDataFrame(
        [(None,), (0,), *((n,) for n in range(150))], "doc_id long"
    )
    filtered_df = quality.drop_low_quality(docs_df, trusted_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [None, *range(200), 300, 302, 302]


def test_low_resource_language_uses_its_own_threshold(spark):
    # A synthetic language in which every word is unique.
    rare_lang_rows = [
        (1000 + n, " ".join(f"w{n}x{i}" for i in range(30)), "xx") for n in range(16)
    ]
    docs_df = create_documents_df(
        spark,
        [*((n, prose(n)) for n in range(1000)), *rare_lang_rows, (2000, "lamp " * 300)],
    )
    scored_df = quality.score_quality(
        docs_df, docs_df.filter("doc_id < 2000").select("doc_id")
    )
    assert values(scored_df.filter("NOT keep"), "doc_id") == [2000]


def test_keeps_all_non_blank_documents_when_trusted_set_is_empty(spark):
    docs_df = create_documents_df(spark, ["!!! ???", None, prose(1)])
    scored_df = quality.score_quality(docs_df, docs_df.select("doc_id").limit(0))
    assert values(scored_df, "threshold", "keep", by="doc_id") == [
        (None, True),
        (None, False),
        (None, True),
    ]


def test_predictions_match_held_out_labels(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    docs_df, labels_df = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    scored_df = quality.score_quality(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = scored_df.join(
        labels_df.filter("quality = 0 OR doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(keep))")).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


@pytest.mark.parametrize("most_words", [0, 1000])
def test_id_set_selects_same_rows_with_broadcast_and_shuffle(
    spark_at_scale, monkeypatch, most_words
):
    monkeypatch.setattr("shiftbite.llm.corpus._MOST_BROADCAST_WORDS", most_words)
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    docs_df = create_documents_df(
        spark_at_scale, [(doc_id, "") for doc_id in [*ids, None, -2, 1, 62, 65, 127]]
    )
    id_set = IdSet(
        spark_at_scale.createDataFrame([(n,) for n in [*ids, 0, None]], "doc_id long")
    )
    assert values(id_set.members(docs_df), "doc_id") == ids
