"""Detect and redact personally identifiable information (PII).

Regular expressions find candidate spans, checksums and range checks validate them, and context
words raise or lower the score. Every pattern runs in linear time. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shiftbite.llm.corpus import map_texts

MIN_SCORE = 0.5
_CONTEXT_CHARS = 48
_SUPPORT, _DOUBT = 0.3, 0.2
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
# Context words suggesting that a number is a technical or commercial identifier rather than PII.
_NEGATIVE_CONTEXT_WORDS = (
    "build checksum commit hash invoice isbn order serial sku version".split()
)
# Match the rest of a digit run with single separators, and the rest of a domain. Both match lazily
# up to where the run ends, because a repeated group would keep backtracking state per repetition.
_DIGITS_TAIL = r"[0-9 -]*?(?<=[0-9])(?![ -]?[0-9])"
_DOMAIN_TAIL = r"[A-Za-z0-9.-]*?(?<!\.)(?!\.?[A-Za-z0-9-])"


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Recognizer:
    """The candidate matcher, validator, base score and context words for one PII type."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield validated, scored spans. A rejected candidate is not retried as a shorter match."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
                context_end = end + _CONTEXT_CHARS
                context_words = set(
                    _CONTEXT_WORD.findall(
                        f"{left_context} {text[end:context_end]}".lower()
                    )
                )
                boost = _SUPPORT * (
                    not context_words.isdisjoint(self.supporting_words.split())
                )
                penalty = _DOUBT * (
                    not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost - penalty, 1.0), 6),
                )


def regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Return a matcher for the leftmost non-overlapping matches, or their first group if any."""
    compiled = re.compile(pattern, re.ASCII)
    group = min(compiled.groups, 1)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]" + _DOMAIN_TAIL)
_LOCAL_PART_CHAR = re.compile(r"[A-Za-z0-9._%+-]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning backwards from each ``@``; a forward search would be quadratic."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and _LOCAL_PART_CHAR.match(text, start - 1):
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and check digits of an IBAN (ISO 7064, MOD 97-10)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Find IBAN candidates, trimming trailing groups while the checksum fails.

    Trimming is needed because an uppercase word after an IBAN can match as an extra group.
    """
    for match in _IBAN_PATTERN.finditer(text):
        account = match.group()
        while " " in account and not passes_mod_97(account):
            account = account.rpartition(" ")[0]
        yield match.start(), match.start() + len(account)


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_card(value: str, shortest: int, longest: int) -> bool:
    digits = _extract_digits(value)
    return shortest <= len(digits) <= longest and passes_luhn(digits)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# A base score of at least 0.7 is reported in any context; one below 0.5 needs a supporting word.
RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.85, "contact courriel correo email mail"),
    Recognizer(
        "ip",
        regex_matcher(r"[0-9](?<![0-9].)[0-9]*(?:\.[0-9]+){3}"),
        _is_ip,
        0.7,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        regex_matcher(r"[0-9][ -]?[0-9]" + _DIGITS_TAIL),
        partial(_is_card, shortest=16, longest=19),
        0.8,
        "card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
        0.7,
        "call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.85,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "short_card",
        regex_matcher(r"[0-9](?:[ -]?[0-9]){12}" + _DIGITS_TAIL),
        partial(_is_card, shortest=13, longest=15),
        0.35,
        "amex card carte credit debit diners karte tarjeta visa",
    ),
    Recognizer(
        "local_phone",
        regex_matcher(r"[(0-9](?<![\w+].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b"),
        lambda value: len(_extract_digits(value)) in (10, 11),
        0.35,
        "call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        "ssn",
        regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "secret",
        regex_matcher(r"""[=:] ?["']?([\w+/-]{16,}=*)"""),
        lambda value: len(set(value)) >= 8
        and 0 < len(_extract_digits(value)) < len(value),
        0.4,
        "apikey bearer credential key passwd password secret token",
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the spans scoring at least ``min_score``, ordered by recognizer and then by start."""
    candidates = (span for recognizer in recognizers for span in recognizer.spans(text))
    return [span for span in candidates if span.score >= min_score]


def redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (kind, start, end, score), for each input row.

    Spans of different types may overlap. Null and empty texts have no spans. Ids are passed through
    unchanged, so they may be null or duplicated. Empty input returns an empty result.
    """
    detect_spans = partial(find_spans, recognizers=recognizers, min_score=min_score)
    return docs.select(
        "doc_id", map_texts(detect_spans, pa.list_(_SPAN_TYPE)).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders, preserving all rows and other columns.

    Null texts and texts without PII are unchanged. Redacting one span can expose another, such as a
    card number whose digits directly follow an address, so redacted texts get a second pass.
    """

    def redact_or_none(text: str) -> str | None:
        spans = find_spans(text, recognizers, min_score)
        if not spans:
            return None
        text = redact_spans(text, spans)
        return redact_spans(text, find_spans(text, recognizers, min_score))

    return docs.withColumn(
        "text", coalesce(map_texts(redact_or_none, pa.string()), "text")
    )
