"""Test the language model's disk usage and that its scores do not depend on sharding or batching."""

from __future__ import annotations

import random
import re
import sys
from contextlib import suppress
from pathlib import Path

import numpy as np

from shiftbite.llm import count_join, kneser_ney
from shiftbite.llm.arrays import argsort_hashes
from shiftbite.llm.word_ids import word_ids
from shiftbite.scratch import new_scratch_path
from tests.llm.corpora import create_documents_df


def generate_random_texts(
    num_texts: int, words_per_text: int, vocab_size: int
) -> list[str]:
    randrange = random.Random(7).randrange
    return [
        " ".join(f"w{randrange(vocab_size)}" for _ in range(words_per_text))
        for _ in range(num_texts)
    ]


def get_temp_file_sizes(spark) -> dict[Path, int]:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    shared_dirs = [
        new_scratch_path(spark).rpartition("/")[0],
        spark.sparkContext.getCheckpointDir(),
    ]
    sizes = {}
    for directory in [*shared_dirs, *map(str, disk_block_manager.localDirs())]:
        for path in filter(
            Path.is_file, Path(directory.removeprefix("file:")).rglob("*")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_only_packed_model_and_scores_remain_on_disk(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    docs = create_documents_df(spark, generate_random_texts(200, 1000, 5000))
    files_before = get_temp_file_sizes(spark)
    model = kneser_ney.train_language_model(docs)
    assert len(kneser_ney.compute_log_perplexities(docs, model).collect()) == 200
    bytes_added = sum(
        size
        for path, size in get_temp_file_sizes(spark).items()
        if path not in files_before
    )
    # Nearly every token adds a new bigram and a new trigram.
    assert bytes_added < 8 * 2 * 200 * 1000


def test_scores_are_independent_of_shard_batch_and_wave_sizes(spark, monkeypatch):
    texts = generate_random_texts(60, 80, 40)
    docs = create_documents_df(
        spark, [*enumerate([*texts, None, " "]), *[(3, texts[3])] * 9]
    )

    def train_and_score() -> list:
        model = kneser_ney.train_language_model(docs.filter("doc_id < 30"))
        return sorted(kneser_ney.compute_log_perplexities(docs, model).collect())

    baseline_scores = train_and_score()
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_SHARD", 900)
    monkeypatch.setattr(kneser_ney, "_TOKENS_PER_BATCH", 50)
    monkeypatch.setattr(count_join, "_TOKENS_PER_BATCH", 150)
    monkeypatch.setattr(count_join, "_TEXT_BYTES_PER_WAVE", 8000)
    assert len(baseline_scores) == 60 and train_and_score() == baseline_scores


def test_word_and_punctuation_tokens_have_unique_ids():
    code_points = (
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    text = (
        " ".join(f"a{chr(code)}." for code in code_points) + " stop pots tops spot stop"
    )
    tokens = re.findall(r"\w+|[^\w\s]+|\n", text + "\n")
    ids = word_ids(text).tolist()
    assert len(set(tokens)) == len(set(ids)) == len(set(zip(tokens, ids, strict=True)))


def test_argsort_orders_hashes_that_differ_only_in_low_bits():
    hashes = np.array([5, 4, -1, 2**63 - 1, 5, -(2**63), 0, 4, -2])
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
