"""Parse CSV text stored in a column, where each file has its own header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from shiftbite.functions.cells import trim_whitespace

BLANK_HEADER = "unnamed"

# Only a leading quote starts a quoted cell. Possessive quantifiers prevent a stack overflow on
# long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte order mark. Return null for invalid UTF-8."""
    return regexp_replace(try_validate_utf8(data.cast("string")), "\\A\ufeff", "")


def split_records(text: Column | str) -> Column:
    """Split CSV text into records on unquoted LF or CRLF, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), "")


def cells(record: Column) -> Column:
    """Split a record into cells and strip their enclosing quotes."""
    raw_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_cells, _unquote_cell)).otherwise(
        split(record, ",")
    )


def plain_name(header: Column) -> Column:
    """Normalize a header cell: trim, lowercase, and replace spaces and dots with underscores."""
    name = translate(lower(trim_whitespace(header)), " .", "__")
    return when(name == "", BLANK_HEADER).otherwise(name)


def suffix_duplicate_names(names: Column | str) -> Column:
    """Append ``_1`` to the second occurrence of a name, ``_2`` to the third, and so on."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = index - size(array_remove(F.slice(names, 1, index), name))
        return concat_ws("_", name, when(prior_count > 0, prior_count.cast("string")))

    return transform(names, add_suffix)


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
