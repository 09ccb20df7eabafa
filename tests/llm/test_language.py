"""Test n-gram language identification against a pure-Python reference and on held-out data."""

from __future__ import annotations

from collections import Counter

import pytest
import regex
from pyspark.sql.functions import expr

from shiftbite.llm import language, queries
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose

TRAINING_TEXTS = {
    "de": "Der Bäcker trug die Lampe über den Hof, und die Nachbarin strich das Fenster.",
    "en": prose(1),
    "ru": "Пекарь нёс лампу через двор, а соседка красила окно.",
}


def reference_ngram_profile(text: str, profile_size: int) -> dict[str, int]:
    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    ranked = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def reference_detect_language(text: str, size: int) -> tuple[str, float]:
    doc_profile = reference_ngram_profile(text, size)

    def distance(lang: str) -> int:
        lang_profile = reference_ngram_profile(TRAINING_TEXTS[lang], size)
        return sum(
            abs(lang_profile[gram] - rank) if gram in lang_profile else size
            for gram, rank in doc_profile.items()
        )

    best_lang = min(sorted(TRAINING_TEXTS), key=distance)
    return best_lang, pytest.approx(1 - distance(best_lang) / (size * len(doc_profile)))


def test_predictions_match_reference_out_of_place_distance(spark):
    training_rows = [(0, text, lang) for lang, text in TRAINING_TEXTS.items()]
    invalid_rows = [(1, "zzz zzz", None), (2, None, "en"), (3, "123", "xx")]
    profiles = language.train_language_profiles(
        create_documents_df(spark, training_rows + invalid_rows), size=80
    )
    assert profiles.languages == ("de", "en", "ru")

    mixed_language_text = prose(2, 5000) + " Die Lampe über dem Fenster" * 30_000
    texts = ["die Lampe", prose(3), "ОКНО и двор", "漢字", mixed_language_text]
    docs = create_documents_df(
        spark, [*texts, None, "", "12 ... 3", (7, "12 ... 3"), (None, None)]
    )
    predictions = values(
        language.identify_languages(docs, profiles), "lang_pred", "score", by="doc_id"
    )
    assert predictions == [
        ("und", 0),
        *(reference_detect_language(text, 80) for text in texts),
        *[("und", 0)] * 4,
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    profiles = language.train_language_profiles(create_documents_df(spark, []))
    predictions = language.identify_languages(
        create_documents_df(spark, ["a"]), profiles
    )
    assert values(predictions, "lang_pred") == ["und"]
    assert language.identify_languages(
        create_documents_df(spark, []), profiles
    ).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train_language_profiles(
            create_documents_df(spark, [(1, "a", lang) for lang in "xyz"]), 10, 2
        )


def test_held_out_accuracy(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    predictions = queries.document_languages(spark, input_dir).filter("held_out")
    labelled_predictions = predictions.join(
        queries.read_table(spark, input_dir, "documents"), "doc_id"
    )
    assert (
        labelled_predictions.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98
    )
