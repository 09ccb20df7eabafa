"""Match menu item names to dishes and propagate food labels between similar dishes.

Item names and tags are segmented into phrases (collocations). Each phrase gets a co-occurrence
vector computed over all menus. Dishes occur in distinctive contexts, while modifiers such as
"smoky" or "for two" occur anywhere, so a name's most distinctive phrase is taken as its dish.
Labels propagate between dishes with similar vectors: with high confidence if they also share a
word, as "lo mein" and "chow mein" do, and otherwise as a likely label whose precision is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shiftbite.functions.cells import words
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.menus import (
    DISH_KEY,
    keyword_flags,
    filter_named_items,
    search_text,
    match_synonyms,
)
from shiftbite.operators.schema import union_all
from shiftbite.scratch import stage_as_parquet

# Thresholds for a bigram to be a collocation: its listing count, its share of the second word's
# listings, its lift over the expected count, and its standard deviations above that count.
MIN_LISTINGS = 3
MIN_SHARE = 0.1
MIN_LIFT = 4.0
MIN_SURPRISE = 6.0
# Minimum cosine similarity between co-occurrence vectors for two dishes to be related.
MIN_SIMILARITY = 0.5
# Number of feature hashing buckets. Hashing keeps the cost per menu linear in its length.
DIMENSIONS = 1024

_LISTING_KEYS = (*DISH_KEY, "tags")


def match_dishes(items: DataFrame, food_terms: DataFrame) -> DataFrame:
    """Return each restaurant's item names with their ``dish``, ``related_dish`` and food labels.

    ``keyword_labels`` come from the keyword rules applied to the name and tags. ``inferred_labels``
    are additional labels from the synonym list or from a related dish that shares a word.
    ``likely_label`` is the top-voted label of related dishes, with vote share ``likely_share``. It
    never uses the terms in the dish itself, so it can be validated against ``listed_labels``,
    which do.
    """
    listings = stage_as_parquet(
        filter_named_items(items).select(*_LISTING_KEYS).distinct()
    )
    phrases = stage_as_parquet(_extract_phrases(listings))
    phrase_vectors = stage_as_parquet(
        _cooccurrence_vectors(phrases.select("restaurant", "phrase").distinct())
    )
    phrase_norms = stage_as_parquet(
        phrase_vectors.select("phrase", "length").distinct()
    )

    best_phrase = F.max(struct("length", "place", "phrase"))["phrase"]
    name_phrases = lookup_join(
        phrases.filter("in_name"), phrase_norms, ["phrase"], spread_by=DISH_KEY
    )
    item_dishes = stage_as_parquet(
        name_phrases.groupBy(*DISH_KEY).agg(best_phrase.alias("dish"))
    )
    dishes = stage_as_parquet(
        item_dishes.groupBy("dish").agg(count_distinct("item_name").alias("wordings"))
    )
    labelled_items = lookup_join(
        item_dishes,
        stage_as_parquet(_with_labels(dishes, phrase_vectors, food_terms)),
        ["dish"],
        DISH_KEY,
    )

    flags = keyword_flags(search_text())
    matched_signals = array(*(when(flags[signal] == 1, signal) for signal in flags))
    keywords = listings.select(*DISH_KEY, explode(matched_signals).alias("keyword"))
    direct_labels = (
        union_all(
            [keywords, match_synonyms(listings, DISH_KEY, search_text(), food_terms)]
        )
        .groupBy(*DISH_KEY)
        .agg(
            collect_set("keyword").alias("keywords"),
            collect_set("food_label").alias("listed"),
        )
    )
    inferred_labels = array_except(
        array_union("listed", coalesce("passed_on", "listed")), "keywords"
    )
    return direct_labels.join(labelled_items, list(DISH_KEY), "left").select(
        *DISH_KEY,
        "dish",
        "wordings",
        "related_dish",
        "similarity",
        array_join(sort_array("keywords"), ",").alias("keyword_labels"),
        array_join(sort_array(inferred_labels), ",").alias("inferred_labels"),
        array_join(sort_array("listed_labels"), ",").alias("listed_labels"),
        "likely_label",
        "likely_share",
    )


def likely_label_precision(matches: DataFrame) -> DataFrame:
    """Compute the precision of ``likely_label`` on dishes labelled by the synonym list."""
    eval_df = (
        matches.select("dish", "listed_labels", "likely_label").dropna().distinct()
    )
    is_correct = array_contains(split("listed_labels", ","), col("likely_label"))
    return eval_df.agg(
        count("*").alias("dishes"), avg(is_correct.cast("int")).alias("precision")
    )


def _extract_phrases(listings: DataFrame) -> DataFrame:
    """Split each listing's name and tags into one row per ``phrase``, with position ``place``."""
    texts = listings.select(
        "*", posexplode(array("item_name", "tags")).alias("no", "text")
    )
    tokens = (
        texts.withColumn("words", words("text"))
        .select("*", posexplode("words").alias("place", "word"))
        .select(
            *DISH_KEY, "no", xxhash64("tags").alias("text"), "place", "word", "words"
        )
        .withColumn("before", get("words", col("place") - 1))
    )
    tokens = stage_as_parquet(tokens.drop("words"))
    word_counts = stage_as_parquet(
        tokens.groupBy("word").agg(count("*").alias("word_uses"))
    )
    bigrams = stage_as_parquet(
        tokens.dropna(subset="before").groupBy("before", "word").count()
    )
    bigrams = lookup_join(
        bigrams.filter(col("count") >= MIN_LISTINGS), word_counts, ["word"]
    )
    expected_count = col("word_uses") * (col("before_uses") / max(listings.count(), 1))
    min_count = greatest(
        MIN_SHARE * col("word_uses"),
        MIN_LIFT * expected_count,
        expected_count + MIN_SURPRISE * sqrt(expected_count),
    )
    collocations = (
        lookup_join(bigrams, word_counts.toDF("before", "before_uses"), ["before"])
        .filter(col("count") >= min_count)
        .select("before", "word", lit(True).alias("bonded"))
    )
    text_keys = [*DISH_KEY, "no", "text"]
    phrase_index = count_if(isnull("bonded")).over(
        Window.partitionBy(text_keys).orderBy("place")
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        lookup_join(
            tokens,
            stage_as_parquet(collocations),
            ["before", "word"],
            spread_by=DISH_KEY,
        )
        .withColumn("phrase_no", phrase_index)
        .groupBy(*text_keys, "phrase_no")
        .agg(array_join(ordered_words, " ").alias("phrase"))
        .selectExpr(*DISH_KEY, "no = 0 AS in_name", "phrase_no AS place", "phrase")
    )


def _cooccurrence_vectors(menu_phrases: DataFrame) -> DataFrame:
    """Build a unit vector for each phrase from its above-chance co-occurrences on menus.

    ``length`` is the norm before normalization and measures how distinctive the context is.
    """
    menu_phrases = stage_as_parquet(
        menu_phrases.withColumn("own", pmod(xxhash64("phrase"), lit(DIMENSIONS)))
    )
    bucket_counts = menu_phrases.groupBy(
        "restaurant", col("own").alias("dimension")
    ).count()
    cooccurrences = stage_as_parquet(
        lookup_join(
            menu_phrases,
            bucket_counts,
            ["restaurant"],
            spread_by=["phrase"],
            how="inner",
        )
        .filter(col("dimension") != col("own"))
        .groupBy("phrase", "dimension")
        .agg(F.sum("count").alias("together"))
    )
    total_count = cooccurrences.agg(F.sum("together")).first()[0] or 1
    base_rates = cooccurrences.groupBy("dimension").agg(
        (F.sum("together") / total_count).alias("rate")
    )
    # Each window partition and the broadcast table have at most one row per dimension.
    phrase_window = Window.partitionBy("phrase")
    expected_count = F.sum("together").over(phrase_window) * col("rate")
    return (
        cooccurrences.join(broadcast(base_rates), "dimension")
        .withColumn(
            "excess", (col("together") - expected_count) / sqrt(expected_count + 1)
        )
        .filter(col("excess") > 1e-6)
        .withColumn(
            "length", F.round(sqrt(F.sum(col("excess") ** 2).over(phrase_window)), 9)
        )
        .selectExpr("phrase", "length", "dimension", "excess / length AS weight")
    )


def _with_labels(
    dishes: DataFrame, phrase_vectors: DataFrame, food_terms: DataFrame
) -> DataFrame:
    """Label each dish by comparing it with the dishes of each synonym term and voting.

    A term that shares a word with the dish propagates its label if any one of its dishes is
    similar. Any other term votes if the centroid of its dishes' vectors is similar.
    """
    term_keys = ["term", "food_label"]
    synonym_matches = stage_as_parquet(
        match_synonyms(dishes, ["dish"], col("dish"), food_terms).distinct()
    )
    dish_vectors = phrase_vectors.selectExpr("phrase AS dish", "dimension", "weight")
    dish_vectors = stage_as_parquet(dish_vectors.join(dishes, "dish", "left_semi"))
    labelled_vectors = synonym_matches.join(dish_vectors, "dish")
    labelled_vectors = stage_as_parquet(
        labelled_vectors.withColumnsRenamed({"dish": "related_dish", "weight": "other"})
    )
    term_vectors = labelled_vectors.groupBy(*term_keys, "dimension").agg(
        F.sum("other").alias("other")
    )
    term_norms = stage_as_parquet(
        term_vectors.groupBy(term_keys).agg(
            sqrt(F.sum(col("other") ** 2)).alias("length")
        )
    )
    contains_term = expr("contains(' ' || dish || ' ', ' ' || term || ' ')")
    similarities = (
        lookup_join(dish_vectors, labelled_vectors, ["dimension"], ["dish"])
        .filter(~contains_term)
        .groupBy("dish", "related_dish", *term_keys)
        .agg(F.round(F.sum(col("weight") * col("other")), 6).alias("similarity"))
        .groupBy("dish", *term_keys)
        .agg(
            F.max(struct("similarity", "related_dish")).alias("best"),
            F.sum("similarity").alias("summed"),
        )
    )
    similarities = stage_as_parquet(
        lookup_join(similarities, term_norms, term_keys)
        .selectExpr(
            "dish", *term_keys, "best.*", "round(summed / length, 6) AS together"
        )
        .withColumn(
            "shares_word", arrays_overlap(split("dish", " "), split("term", " "))
        )
    )
    has_similar_dish = col("similarity") >= MIN_SIMILARITY
    neighbours = similarities.filter(has_similar_dish)
    best_matches = neighbours.groupBy("dish").agg(
        F.max(struct("shares_word", "similarity", "related_dish")).alias("closest"),
        collect_set(when(col("shares_word"), col("food_label"))).alias("passed_on"),
    )
    is_confident = has_similar_dish & col("shares_word")
    voting_terms = similarities.filter(
        is_confident | (col("together") >= MIN_SIMILARITY)
    )
    votes = voting_terms.groupBy("dish", "food_label").agg(
        F.max(is_confident).alias("sure"), count("*").alias("votes"), F.max("together")
    )
    top_label = F.max(struct(*votes.columns[2:], "food_label"))
    likely_labels = votes.groupBy("dish").agg(
        top_label["food_label"].alias("likely_label"),
        (top_label["votes"] / F.sum("votes")).alias("likely_share"),
    )
    listed_labels = synonym_matches.groupBy("dish").agg(
        collect_set("food_label").alias("listed_labels")
    )
    return (
        dishes.join(
            best_matches.select("dish", "closest.*", "passed_on"), "dish", "left"
        )
        .join(likely_labels, "dish", "left")
        .join(listed_labels, "dish", "left")
    )
