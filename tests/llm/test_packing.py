"""Test sequence packing against a linear-scan first fit and verify that every token round-trips."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftbite.llm import mixing, packing, queries
from shiftbite.llm.tokenizing import TextEncoder, pack_token_ids, resolve_tokenizer_path
from tests.comparison import values
from tests.llm.corpora import create_documents_df, prose

# Synthetic text fragments that exercise edge cases in word splitting.
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85 ́.,!'eEΣİ1漢😀",
    "'s",
    "It",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str(), {})


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_cached_encoder_matches_tokenizer(encoders, text):
    tokenizer, encode = encoders
    assert encode(text) == pack_token_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_full_word_cache_stays_bounded_and_correct(monkeypatch):
    monkeypatch.setattr("shiftbite.llm.tokenizing._MOST_CACHED_WORDS", 24)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    cache = {}
    for text in map(prose, range(3)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert TextEncoder(tokenizer.to_str(), cache)(text) == pack_token_ids(ids)
        assert len(cache) == 24


def test_tournament_tree_first_fit_matches_linear_scan():
    lengths = sorted(
        (random.Random(n).randint(1, 100) for n in range(333)), reverse=True
    )
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        first_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 100
        )
        expected.append((first_bin, bin_loads[first_bin]))
        bin_loads[first_bin] += length
    assert list(zip(*packing.first_fit(lengths, 100))) == expected


def test_all_tokens_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path(queries.TOKENIZER)
    rows = [(n, prose(n, n % 9)) for n in range(60)]
    rows += [
        (70, None),
        (None, prose(71)),
        (72, prose(72, 3000)),
        *[(73, prose(73))] * 3,
    ]
    chunks_df = packing.pack_documents(
        create_documents_df(spark, rows), path, 2, 96, group_bytes=30_000
    )
    sequences_df = packing.assemble_sequences(chunks_df, pad_id=9, capacity=96)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        indexed_ids = enumerate(ids, chunk.start)
        actual.update((chunk.doc_id, chunk.doc_tokens, *pair) for pair in indexed_ids)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *pair) for pair in enumerate(ids))
    assert actual == expected

    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 96 - row.tokens
        assert row.tokens == sequence_lengths[row.sequence_id] <= 96
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [9] * padding


def test_job_packs_efficiently_and_checksums_chunks(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    chunks = queries.packed_sequences(spark, input_dir).collect()
    sequence_ids = {chunk.sequence_id for chunk in chunks}
    assert sum(chunk.length for chunk in chunks) / (4096 * len(sequence_ids)) > 0.99

    text = (
        queries.read_table(spark, input_dir, "documents")
        .filter("doc_id = 1")
        .first()
        .text
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2][:4096]
    (first_chunk,) = [
        chunk for chunk in chunks if (chunk.doc_id, chunk.start) == (1, 0)
    ]
    assert first_chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_empty_table(spark):
    path = resolve_tokenizer_path(queries.TOKENIZER)
    assert packing.pack_documents(create_documents_df(spark, []), path, 2).isEmpty()


def test_few_duplicates_get_separate_sequences_and_hot_keys_are_spread_across_groups(
    spark,
):
    docs_df = create_documents_df(
        spark, [(1, "thrice")] * 3 + [(2, "very often")] * 3000
    )
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER), 2, group_bytes=8000
    )
    rare_seq_ids, hot_seq_ids = (
        values(chunks_df.filter(chunks_df.doc_id == n), "sequence_id") for n in (1, 2)
    )
    assert len(set(rare_seq_ids)) == 3
    assert len(hot_seq_ids) == 3000 and max(Counter(hot_seq_ids).values()) < 150


@pytest.mark.parametrize("most_keys", [0, 1000])
def test_hot_keys_with_few_rows_per_partition_are_spread_across_groups(
    spark_at_scale, monkeypatch, most_keys
):
    monkeypatch.setattr(packing, "_MOST_BROADCAST_KEYS", most_keys)
    range_df = spark_at_scale.range(64, numPartitions=16)
    docs_df = range_df.selectExpr(
        "1L AS doc_id", "'four times in every task' AS text", "id AS crowded"
    )
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER), 2, group_bytes=160
    )
    chunks_per_sequence = Counter(values(chunks_df, "sequence_id"))
    assert chunks_per_sequence.total() == 64 and max(chunks_per_sequence.values()) <= 4


def test_sequences_follow_curriculum_order(spark):
    rows = [(n, prose(n, 2), "en", "early" if n % 2 else "late") for n in range(80)]
    schedules = mixing.schedule_by_name({"early": (1, 0, 0), "late": (0, 0, 1)})
    mixed_df = mixing.mix_sources(
        create_documents_df(spark, rows), mixing.Curriculum(schedules), "time"
    )
    path = resolve_tokenizer_path(queries.TOKENIZER)
    chunks_df = packing.pack_documents(
        mixed_df, path, 2, 96, 1000, position="time", stretches=4
    )
    ordered_doc_ids = values(chunks_df, "doc_id", by="sequence_id")
    assert sorted(ordered_doc_ids) == sorted(values(mixed_df, "doc_id"))
    is_late = [doc_id % 2 == 0 for doc_id in ordered_doc_ids]
    assert is_late == sorted(is_late) and 30 < sum(is_late) < 50


def test_invalid_positions_are_clamped_to_first_or_last_bucket(spark):
    positions = [None, math.nan, -math.inf, 0.0, 0.5, 1.0, 7.0, math.inf]
    rows = [(n, "one line", position) for n, position in enumerate(positions)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, stretch double")
    path = resolve_tokenizer_path(queries.TOKENIZER)
    chunks_df = packing.pack_documents(docs_df, path, 2, position="stretch")
    sequence_ids = values(chunks_df, "sequence_id", by="doc_id")
    first, middle, last = sorted(set(sequence_ids))
    assert sequence_ids == [first] * 4 + [middle] + [last] * 3
    with pytest.raises(ValueError, match="stretches"):
        packing.pack_documents(docs_df, path, 2, position="stretch", stretches=0)


def test_sequences_are_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [prose(n, 3) for n in range(40)] + [(50, "twice")] * 2
    )
    path = resolve_tokenizer_path(queries.TOKENIZER)
    single_partition_rows, multi_partition_rows = (
        sorted(
            packing.pack_documents(docs_df.repartition(n), path, 2, 96, 1000).collect()
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
