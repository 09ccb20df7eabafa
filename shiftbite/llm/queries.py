"""Corpus processing jobs. Each applies one operator to a whole table with production settings.

The input directory holds ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shiftbite.llm import (
    exact_search,
    language,
    licenses,
    mixing,
    one_bit_search,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
)
from shiftbite.llm.corpus import IdSet
from shiftbite.llm.tokenizing import resolve_tokenizer_path
from shiftbite.llm.toxicity_training import train_toxicity_model

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.7
# Overall weights of 5, 2 and 1: high-weight sources ramp down while low-weight sources ramp up.
CURRICULUM = mixing.Curriculum(
    mixing.schedule_round_robin((6, 5, 4), (2,), (0.5, 1, 1.5)), max_epochs=3
)
# PII types included in the counts and the SHA-256 digest, listed in digest order.
CORE_PII_KINDS = ("email", "ip", "card", "phone")

# Brute-force DuckDB reference query for exact_neighbours, assuming vectors of equal dimension.
EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS integers
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.integers, c.integers)::BIGINT AS score
    FROM vectors q
    JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table from any storage system that Spark supports."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return read_table(spark, input_dir, "labels").filter("quality = 1").select("doc_id")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    docs = read_table(spark, input_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether to keep it."""
    docs = read_table(spark, input_dir, "documents")
    return quality.score_quality(docs, read_trusted_ids(spark, input_dir))


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the core PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return pii.detect_pii(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*CORE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    docs = read_table(spark, input_dir, "documents")
    profiles = language.train_language_profiles(docs.filter(~is_held_out()))
    return language.identify_languages(docs, profiles).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first training position."""
    plan = mixing.build_mix_plan(read_table(spark, input_dir, "documents"), CURRICULUM)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        get("positions", 0).alias("first_position"),
    ).orderBy(col("first_position").asc_nulls_last(), "doc_id")


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the labelled training split."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    clean_docs, toxic_docs = (
        IdSet(labels.filter(col("toxic") == label))
        .members(docs)
        .withColumn("label", lit(label))
        for label in (0, 1)
    )
    return toxicity.score_toxicity(
        docs, train_toxicity_model(clean_docs.union(toxic_docs))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, input_dir, "embeddings")
    index = one_bit_search.build_index(vectors)
    return one_bit_search.find_nearest_neighbours(
        index, vectors.filter("vec_id % 20 = 0"), k=20
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document piece's location in the training sequences, with its checksum."""
    docs = read_table(spark, input_dir, "documents")
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each piece's token ids so that a data loader can verify what it reads."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours by fixed-point inner product for every 100th vector."""
    vectors = exact_search.to_fixed_point(
        read_table(spark, input_dir, "embeddings"), scale=1024
    )
    return exact_search.exact_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences each document declares and the ids of the matching sentences."""
    license_matches = licenses.scan_licenses(read_table(spark, input_dir, "documents"))
    array_cols = ("licenses", "sentence_ids")
    return license_matches.withColumns(
        {name: array_join(name, ",") for name in array_cols}
    )
