"""Rule-based license detection using built-in Spark expressions.

Each text is split into sentences, which are normalized and mapped to the ids of known license
sentences. Rules are then matched against the id sequence, most specific first, and each rule
consumes the ids it matches. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    flatten,
    forall,
    format_string,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from shiftbite.llm.license_rules import (
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

NO_LICENSE, UNKNOWN_LICENSE = "NONE", "UNKNOWN"
# Sentence ids for an unrecognized sentence that mentions licensing, and for any other prose.
_UNKNOWN, _PROSE = "unknown", "prose"
_LICENSE_MENTION = r"\blicen[cs](?:e|ed|es|ing)\b"
# Notices are hard-wrapped, so a single line break is not a boundary, but a line with no words is.
_SENTENCE_BOUNDARY = r"(?<!\bv)[.!?][\"')]?\s|\n[^\p{L}\p{N}\n]*\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the licenses declared anywhere in each text, returning one row per input row.

    ``licenses`` lists the matches in rule order, and ``license`` and ``category`` describe the
    first. If no rule matches, ``license`` is ``UNKNOWN`` when a sentence mentions licensing and
    ``NONE`` otherwise, including for null and empty texts. ``permissive`` is true if at least one
    license matched and none restricts use. ``sentence_ids`` lists the evidence in document order.

    ``sentence_patterns`` maps sentence ids to regexes over normalized sentences. A sentence can
    only match if it contains one of the keywords in ``cues``. Document ids are passed through
    unchanged, and empty input gives an empty result.
    """
    lowercased_df = docs.select("doc_id", lower("text").alias("text"))
    ids_per_sentence = transform(
        split("text", _SENTENCE_BOUNDARY),
        lambda sentence: _match_sentence_ids(sentence, sentence_patterns, cues),
    )
    empty_array = array().cast("array<string>")
    sentence_ids = when(
        _contains_keyword(col("text"), cues), flatten(ids_per_sentence)
    ).otherwise(empty_array)
    sequences_df = lowercased_df.select("doc_id", sentence_ids.alias("ids"))

    ids = col("ids")
    # Collapse consecutive prose sentences into a single id.
    collapsed_ids = F.filter(
        ids, lambda x, i: (x != _PROSE) | ~x.eqNullSafe(get(ids, i - 1))
    )
    matches_df = sequences_df.select(
        "doc_id",
        _matching_rules(collapsed_ids, rules).alias("rules"),
        array_remove(ids, _PROSE).alias("sentence_ids"),
    )
    first_rule = get("rules", 0)
    default_license = when(size("sentence_ids") > 0, UNKNOWN_LICENSE).otherwise(
        NO_LICENSE
    )
    all_permissive = forall(
        "rules.category", lambda category: category.isin("permissive", "public_domain")
    )
    return matches_df.select(
        "doc_id",
        coalesce(first_rule["license"], default_license).alias("license"),
        coalesce(first_rule["category"], lower(default_license)).alias("category"),
        array_distinct("rules.license").alias("licenses"),
        ((size("rules") > 0) & all_permissive).alias("permissive"),
        "sentence_ids",
    )


def _contains_keyword(lowercased_text: Column, cues: Sequence[str]) -> Column:
    return reduce(or_, (lowercased_text.contains(keyword) for keyword in cues))


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str], cues: Sequence[str]
) -> Column:
    """Return the ids matched in a sentence, in order. Several can match if periods are missing."""

    def match_patterns(normalized: Column) -> Column:
        matches = (
            struct(
                regexp_instr(normalized, lit(regex)).alias("at"), lit(name).alias("id")
            )
            for name, regex in sentence_patterns.items()
        )
        matched_ids = array_sort(
            F.filter(array(*matches), lambda match: match["at"] > 0)
        )["id"]
        default_id = when(normalized.rlike(_LICENSE_MENTION), _UNKNOWN).otherwise(
            _PROSE
        )
        return _bind_once(
            matched_ids,
            lambda ids: when(size(ids) > 0, ids).otherwise(array(default_id)),
        )

    words = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    normalized = replace(words, lit("licence"), lit("license"))
    sentence_ids = when(
        _contains_keyword(sentence, cues), _bind_once(normalized, match_patterns)
    )
    return sentence_ids.otherwise(array(lit(_PROSE)))


def _matching_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules in order. A fallback rule applies only if no earlier rule matched."""
    rule_array = array(
        *(
            struct(
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
                lit(rule.pattern()).alias("pattern"),
                lit(rule.fallback).alias("fallback"),
            )
            for rule in rules
        )
    )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, matched = acc["rest"], acc["matched"]
        is_applicable = remaining.contains("<") & (
            ~rule["fallback"] | (size(matched) == 0)
        )
        next_state = make_state(
            regexp_replace(remaining, rule["pattern"], "-"), array_append(matched, rule)
        )
        return when(
            is_applicable & rlike(remaining, rule["pattern"]), next_state
        ).otherwise(acc)

    sequence = array_join(transform(ids, lambda name: format_string("<%s>", name)), "")
    return aggregate(
        rule_array, make_state(sequence, F.slice(rule_array, 1, 0)), apply_rule
    )["matched"]


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
