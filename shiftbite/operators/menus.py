"""Food features extracted from menu text: keyword flags, synonym labels and TF-IDF weights."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    lower,
    size,
    sort_array,
    split,
    transform,
    when,
)

from shiftbite.functions.cells import (
    block_filter_pushdown,
    flag,
    number,
    text_value,
    words,
)
from shiftbite.operators.joins import lookup_join
from shiftbite.operators.schema import require_columns, add_missing_columns
from shiftbite.operators.summaries import sum_or_zero
from shiftbite.scratch import stage_as_parquet

# Keywords for each of the six food signals. They match as substrings, not just whole words.
FOOD_KEYWORDS = {
    "spicy": ("spicy", "chilli", "chili", "hot"),
    "noodles": ("noodle", "ramen", "udon"),
    "rice": ("rice",),
    "fried": ("fried", "crispy", "tempura"),
    "soup": ("soup", "broth"),
    "vegan": ("vegan", "vegetarian", "tofu", "plant"),
}
RATIO_COLUMNS = tuple(f"{signal}_ratio" for signal in FOOD_KEYWORDS)

DISH_KEY = ("restaurant", "item_name")


def type_items(menu: DataFrame) -> DataFrame:
    """Parse raw menu rows into typed columns. The tags and price columns are optional."""
    require_columns(menu, DISH_KEY, "The menu")
    return (
        add_missing_columns(menu, {"tags": "string", "price": "string"})
        .withColumns(
            {
                name: block_filter_pushdown(text_value(name))
                for name in (*DISH_KEY, "tags")
            }
        )
        .withColumn("item_price", block_filter_pushdown(number("price")))
        .drop("price")
    )


def filter_named_items(items: DataFrame) -> DataFrame:
    """Keep the items with a non-null restaurant and item name."""
    return items.dropna(subset=DISH_KEY)


def search_text() -> Column:
    """Concatenate an item's name and tags into one lowercase string."""
    return lower(concat_ws(" ", "item_name", "tags"))


def keyword_flags(
    text: Column, keywords: Mapping[str, Sequence[str]] = FOOD_KEYWORDS
) -> dict[str, Column]:
    """Return a flag per signal: 1 if the lowercased text contains any of its keywords, else 0."""
    return {
        signal: flag(
            reduce(operator.or_, (text.contains(term.lower()) for term in terms))
        )
        for signal, terms in keywords.items()
    }


def menu_features(
    items: DataFrame, keywords: Mapping[str, Sequence[str]] = FOOD_KEYWORDS
) -> DataFrame:
    """Return each parsed menu item with its price and one flag per food signal."""
    flagged = items.withColumn("text", search_text()).withColumns(
        keyword_flags(col("text"), keywords)
    )
    return flagged.select(*DISH_KEY, "item_price", *keywords)


def restaurant_profile(
    features: DataFrame, signals: Sequence[str] = tuple(FOOD_KEYWORDS)
) -> DataFrame:
    """Compute the share of items with each signal and the average item price per restaurant."""
    return features.groupBy("restaurant").agg(
        *(avg(signal).alias(f"{signal}_ratio") for signal in signals),
        avg("item_price").alias("avg_item_price"),
    )


def normalize_synonym_terms(food_terms: DataFrame) -> DataFrame:
    """Normalize synonym terms to space-separated tokens, dropping incomplete and duplicate rows."""
    terms = food_terms.select(
        array_join(words(text_value("term")), " ").alias("term"),
        lower(text_value("food_label")).alias("food_label"),
    )
    return terms.filter((col("term") != "") & col("food_label").isNotNull()).distinct()


def match_synonyms(
    df: DataFrame, keys: Sequence[str], text: Column, food_terms: DataFrame
) -> DataFrame:
    """Return ``keys``, ``term`` and ``food_label`` for each whole-word synonym match in ``text``.

    N-grams are generated for each distinct term length and equi-joined to the terms, so the work
    does not grow with the size of the synonym list.
    """
    terms = normalize_synonym_terms(food_terms)
    term_lengths = terms.agg(collect_set(size(split("term", " ")))).first()[0]
    candidates = concat(
        "_words", *(_ngrams(length) for length in term_lengths if length > 1)
    )
    tokenized = df.select(*keys, words(text).alias("_words"))
    occurrences = tokenized.select(*keys, explode(candidates).alias("term"))
    return lookup_join(occurrences, terms, ["term"], spread_by=keys, how="inner")


def label_dishes_by_synonym(items: DataFrame, food_terms: DataFrame) -> DataFrame:
    """Return each dish's labels from the synonym list, with the terms that matched."""
    matches = match_synonyms(
        filter_named_items(items), DISH_KEY, search_text(), food_terms
    )
    matched_terms = array_join(sort_array(collect_set("term")), ",")
    return matches.groupBy(*DISH_KEY, "food_label").agg(
        matched_terms.alias("matched_terms")
    )


def find_vocabulary_gaps(
    items: DataFrame,
    food_terms: DataFrame,
    orders: DataFrame,
    max_ngram_length: int = 3,
) -> DataFrame:
    """Find the phrases in the names of unlabelled dishes, with coverage metrics for each.

    ``dishes`` counts all dishes with the phrase and ``uncovered_dishes`` the unlabelled ones.
    ``restaurants`` counts the restaurants that list those unlabelled dishes, and ``orders`` counts
    all orders placed at those restaurants.
    """
    listings = stage_as_parquet(
        filter_named_items(items).select(*DISH_KEY, "tags").distinct()
    )
    has_keyword = greatest(*keyword_flags(search_text()).values()) == 1
    synonym_matches = match_synonyms(listings, DISH_KEY, search_text(), food_terms)
    dishes = (
        listings.select(*DISH_KEY, has_keyword.alias("covered"))
        .union(synonym_matches.select(*DISH_KEY, lit(True)))
        .groupBy(*DISH_KEY)
        .agg(F.max("covered").alias("covered"))
        .withColumn("_words", words("item_name"))
    )
    ngrams = concat(*(_ngrams(length) for length in range(1, max_ngram_length + 1)))
    phrase_counts = (
        dishes.withColumn("phrase", explode(array_distinct(ngrams)))
        .groupBy("phrase", "restaurant")
        .agg(count("*").alias("dishes"), count_if(~col("covered")).alias("uncovered"))
    )
    has_gap = col("uncovered") > 0
    return (
        lookup_join(phrase_counts, orders.groupBy("restaurant").count(), ["restaurant"])
        .groupBy("phrase")
        .agg(
            F.sum("dishes").alias("dishes"),
            F.sum("uncovered").alias("uncovered_dishes"),
            (F.sum("uncovered") / F.sum("dishes")).alias("uncovered_share"),
            count_if(has_gap).alias("restaurants"),
            sum_or_zero(when(has_gap, col("count"))).alias("orders"),
        )
        .filter(col("uncovered_dishes") > 0)
    )


def count_terms(items: DataFrame) -> DataFrame:
    """Count the occurrences of each word in each restaurant's item names and tags."""
    menu_items = items.dropna(subset="restaurant")
    terms = menu_items.select("restaurant", explode(words(search_text())).alias("term"))
    return terms.groupBy("restaurant", "term").agg(count("*").alias("term_count"))


def compute_tf_idf(items: DataFrame) -> DataFrame:
    """Compute TF-IDF term weights, treating each restaurant's menu as one document."""
    term_counts = stage_as_parquet(count_terms(items))
    doc_lengths = term_counts.groupBy("restaurant").agg(
        F.sum("term_count").alias("menu_words")
    )
    doc_freqs = term_counts.groupBy("term").agg(
        count("*").alias("restaurants_with_term")
    )
    idf = 1 + log(doc_lengths.agg(count("*")).scalar() / col("restaurants_with_term"))
    joined = lookup_join(term_counts, doc_lengths, ["restaurant"], spread_by=["term"])
    return lookup_join(joined, doc_freqs, ["term"], spread_by=["restaurant"]).select(
        "restaurant",
        "term",
        "term_count",
        "restaurants_with_term",
        (col("term_count") / col("menu_words") * idf).alias("weight"),
    )


def _ngrams(length: int) -> Column:
    """Return the n-gram of up to ``length`` tokens starting at each position in ``_words``."""
    return transform(
        "_words", lambda _, index: array_join(F.slice("_words", index + 1, length), " ")
    )
