"""Parse manually entered text cells into clean strings, numbers and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# The Unicode White_Space characters, as a literal string and as a regex character class.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = ("", "#N/A", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# Every job applies these two templates to about twenty columns. As SQL, each needs one JVM call,
# versus hundreds with the Column API. The first branch of each is a fast path for clean values.
_TEXT_VALUE_SQL = """
    CASE WHEN {cell} >= '!' AND {cell} < '~'
              AND substr(binary({cell}), -1) >= binary('!')
              AND substr(binary({cell}), -1) < binary('~')
              AND (octet_length({cell}) > {longest_marker}
                   OR NOT array_contains(array{markers}, {cell}))
         THEN {cell}
         WHEN NOT array_contains(array{markers}, btrim({cell}, '{white_space}'))
         THEN btrim({cell}, '{white_space}')
    END"""
# Adding zero normalizes -0.0 to 0.0, so equal amounts also print and hash identically.
_NUMBER_SQL = r"""
    CASE WHEN {cell} RLIKE r'\A\d{{1,15}}+(?:\.\d++)?+\z'
         THEN try_cast({cell} AS double)
         WHEN {cell} RLIKE r'\A{space}*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?{space}*+\z'
              AND abs(try_cast(btrim({cell}, '{white_space}') AS double)) < double('infinity')
         THEN try_cast(btrim({cell}, '{white_space}') AS double) + 0d
    END"""


def as_column(column: Column | str) -> Column:
    """Return a Column from either a Column or its name, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def block_filter_pushdown(parsed: Column) -> Column:
    """Return the same values, but prevent filter pushdown through the projection computing them.

    Spark pushes filters, including those inferred from joins, below a projection and inlines the
    parsing expression at every use, even though no scan can evaluate it. It does not push through
    a projection that calls ``spark_partition_id()``, so filter on raw columns before parsing.
    """
    return when(expr("spark_partition_id() >= 0"), parsed)


def trim_whitespace(cell: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(cell, lit(WHITE_SPACE))


def text_value(column: str) -> Column:
    """Return the trimmed value, or null if it is empty or a null marker."""
    return expr(_render_sql_template(_TEXT_VALUE_SQL, column))


def text_values(column: str) -> Column:
    """Apply :func:`text_value` to every cell in an array of records, each an array of cells."""
    cell_sql = _render_sql_template(_TEXT_VALUE_SQL, "cell")
    return expr(
        f"transform({quote_identifier(column)}, record -> transform(record, cell -> {cell_sql}))"
    )


def number(column: str) -> Column:
    """Parse the value as a finite double, or return null.

    Only ASCII digits with an optional sign, decimal point and exponent are accepted. A plain cast
    would also accept ``1d``, ``inf`` and ``NaN``, which would corrupt downstream averages.
    """
    return expr(_render_sql_template(_NUMBER_SQL, column))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (maximal runs of letters), in order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and collapse each run of whitespace to a single space."""
    return regexp_replace(lower(name), f"{SPACE}++", " ")


def _render_sql_template(template: str, column: str) -> str:
    return template.format(
        cell=quote_identifier(column),
        white_space=WHITE_SPACE,
        space=SPACE,
        markers=NULL_MARKERS,
        longest_marker=max(map(len, NULL_MARKERS)),
    )
