"""Date, timestamp and clock time parsing, and wall-clock arithmetic.

Timestamps have no time zone. ``date_trunc``, ``timestamp_diff`` and ``to_timestamp`` are avoided
because they use the session time zone and give wrong results around daylight saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    expr,
    lit,
    regexp_replace,
    regexp_substr,
    substring,
    trim,
    upper,
)

from shiftbite.functions.cells import SPACE, as_column, quote_identifier

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Supported date formats are d/M/yyyy, d-M-yyyy and yyyy-M-d, for the years 1678 to 2261.
_YEAR = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_DATE = rf"(?:(\d\d?)([/-])(\d\d?)\2{_YEAR}|{_YEAR}-(\d\d?)-(\d\d?))"
# Groups 1 to 4 capture a day-first date, 5 to 7 a year-first date, and 8 to 10 the time of day.
_ISO_DATE_TEMPLATE = "$4$5-$3$6-$1$7"
_ISO_TIMESTAMP_TEMPLATE = f"{_ISO_DATE_TEMPLATE} $8:$9:$10"

# Two kinds of typo are repaired: other characters in place of the colon, and a missing space.
_MISTYPED_COLON = rf"[^\d/\-{SPACE}]++"
_DATE_TIME_SEPARATOR = rf"(?:{SPACE}++|(?<=\d\d/\d\d/\d{{4}}))"

# The most common input format, whose fields are at fixed offsets.
_FAST_PATH_DATE = r"\d\d(?:/\d\d/|-\d\d-)20\d\d"
_FAST_PATH_TIMESTAMP = rf"{_FAST_PATH_DATE} \d\d:\d\d(?::\d\d)?"

_TWELVE_HOUR_CLOCK = r"(?:0?[1-9]|1[0-2])(?::[0-5]\d)?[apAP][mM]"
_TWENTY_FOUR_HOUR_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"


def calendar_date(column: str) -> Column:
    """Parse a date as day-first unless it starts with the year. Return null if invalid."""
    return _to_iso_string(column, _FAST_PATH_DATE, _DATE, _ISO_DATE_TEMPLATE).try_cast(
        "date"
    )


def parse_strict_timestamp(column: str) -> Column:
    """Parse a date, whitespace and ``H:m`` or ``H:m:s`` without repairs. Return null if invalid."""
    return _parse_timestamp(column, gap=f"{SPACE}++", colon=":")


def parse_stored_timestamp(column: str) -> Column:
    """Like :func:`parse_strict_timestamp`, but also accept an ISO ``T`` and fractional seconds."""
    iso_pattern = rf"\A{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?\z"
    iso_match = regexp_substr(trim(quote_identifier(column)), lit(iso_pattern))
    return coalesce(iso_match.try_cast("timestamp_ntz"), parse_strict_timestamp(column))


def repaired_time(column: str) -> Column:
    """Like :func:`strict_time`, but also reads ``18;30``, ``18..30`` and ``05/03/202418:30``."""
    return _parse_timestamp(column, gap=_DATE_TIME_SEPARATOR, colon=_MISTYPED_COLON)


def normalize_clock_time(column: str) -> Column:
    """Normalize a valid time to ``7AM``, ``07:30PM`` or ``15:00`` form, dropping dots and spaces."""
    stripped = regexp_replace(quote_identifier(column), f"[.{SPACE}]++", "")
    return upper(
        regexp_substr(
            stripped, lit(rf"\A(?:{_TWELVE_HOUR_CLOCK}|{_TWENTY_FOUR_HOUR_CLOCK})\z")
        )
    )


def seconds_since_midnight(column: str) -> Column:
    """Convert the output of :func:`normalize_clock_time` to seconds since midnight."""
    clock = quote_identifier(column)
    digits = f"replace(trim(TRAILING 'APM' FROM {clock}), ':')"
    scale = f"CASE (length({digits}) + 1) DIV 2 WHEN 1 THEN 10000 WHEN 2 THEN 100 ELSE 1 END"
    hhmmss = f"(int({digits}) * {scale})"
    hour_modulus = f"if(endswith({clock}, 'M'), 12, 24)"
    hour = f"({hhmmss} DIV 10000 % {hour_modulus} + if(endswith({clock}, 'PM'), 12, 0))"
    return expr(f"int({hour} * 3600 + {hhmmss} DIV 100 % 100 * 60 + {hhmmss} % 100)")


def timestamp_at_seconds(day: Column | str, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after midnight on ``day``."""
    return as_column(day).cast("timestamp_ntz") + seconds.cast("interval second")


def truncate_to_minute(column: str) -> Column:
    """Truncate a timestamp to the minute. The input must not have fractional seconds."""
    timestamp = quote_identifier(column)
    seconds = f"second({quote_identifier(column)})"
    return expr(
        f"if({seconds} = 0, {timestamp}, {timestamp} - cast({seconds} AS interval second))"
    )


def format_day_first(timestamp: Column | str) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm``."""
    timestamp = as_column(timestamp)
    day = date_format(timestamp.cast("date"), "dd/MM/yyyy")
    return concat(
        day, substring(timestamp.cast("string"), len("yyyy-MM-dd "), len(" HH:mm"))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of minutes from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_MINUTE


def _parse_timestamp(column: str, gap: str, colon: str) -> Column:
    pattern = rf"{_DATE}{gap}(\d\d?){colon}(\d\d?)(?:{colon}(\d\d?))?"
    return _to_iso_string(
        column, _FAST_PATH_TIMESTAMP, pattern, _ISO_TIMESTAMP_TEMPLATE
    ).try_cast("timestamp_ntz")


def _to_iso_string(
    column: str, fast_path_pattern: str, pattern: str, template: str
) -> Column:
    """Reformat values that match ``pattern`` using ``template``. Return null for other values.

    Values that match ``fast_path_pattern`` only need slicing, which is several times faster.
    """
    cell = quote_identifier(column)
    anchored_pattern = rf"\A{SPACE}*+{pattern}{SPACE}*+\z"
    return expr(rf"""
        CASE WHEN {cell} RLIKE r'\A{fast_path_pattern}\z'
             THEN concat(substr({cell}, 7, 4), '-', substr({cell}, 4, 2), '-', substr({cell}, 1, 2),
                         substr({cell}, 11))
             WHEN {cell} RLIKE r'{anchored_pattern}'
             THEN trim(TRAILING ':' FROM regexp_replace({cell}, r'{anchored_pattern}', '{template}'))
        END""")
