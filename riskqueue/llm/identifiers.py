"""Column expressions for detecting well-formed identifiers and masking spans of text.

A span is (`kind`, `start`, `end`), with zero-based code point offsets and an exclusive end. The
regexes are possessive and anchored, so long runs of letters or digits match in linear time without
overflowing the stack.
"""

import codecs
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from riskqueue.llm.lists import let, exclusive_scan, total

SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"

_CODE_POINT_BYTES = 4


class IdentifierFormat(NamedTuple):
    """An identifier's substring prefilter (`clue`), regex (`expression`) and match validator."""

    clue: str
    expression: str
    is_valid: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(extract_digits(value)), ""), luhn_term))
    return when(length(extract_digits(value)).between(16, 19), checksum % 10 == 0)


FORMATS = {
    "email": IdentifierFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    "ip": IdentifierFormat(
        ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    "card": IdentifierFormat("", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    "phone": IdentifierFormat(
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
}


def may_contain_identifier(text: Column) -> Column:
    """Check for a digit or `@`, as a cheap prefilter that rules out most texts."""
    return text.rlike("[0-9@]")


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each regex match's `value`, `start`, `end`, and the gaps `before` and `after` it.

    Spark has no function that returns the offsets of all matches, so they are computed as a prefix
    sum over the lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(prev_end: Column, index: Column) -> Column:
            start = prev_end + length(gaps[index])
            return struct(
                values[index].alias("value"),
                start.alias("start"),
                (start + length(values[index])).alias("end"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(exclusive_scan(lengths, lambda acc, x: acc + x), build_match)

    def build_matches(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches)


def formatted_spans(text: Column) -> Column:
    """Return the valid spans for all `FORMATS`, ordered by kind and start; kinds may overlap."""

    def find_spans(kind: str, fmt: IdentifierFormat) -> Column:
        matches = find_matches_with_offsets(
            when(text.contains(fmt.clue), text), fmt.expression
        )
        valid_matches = F.filter(matches, lambda match: fmt.is_valid(match["value"]))
        spans = transform(
            valid_matches, lambda match: struct(lit(kind), match["start"], match["end"])
        )
        return spans.cast(SPANS_DDL)

    all_spans = concat(*(find_spans(kind, fmt) for kind, fmt in FORMATS.items()))
    return when(may_contain_identifier(text), all_spans).otherwise(
        array().cast(SPANS_DDL)
    )


def detect_format(value: Column) -> Column:
    """Return the first identifier kind with a valid match in a short string, or null."""

    def has_valid_match(fmt: IdentifierFormat) -> Column:
        return exists(regexp_extract_all(value, lit(fmt.expression), 0), fmt.is_valid)

    return coalesce(
        *(when(has_valid_match(fmt), lit(kind)) for kind, fmt in FORMATS.items())
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder like `[EMAIL]`; overlapping spans merge into the first."""

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        """Slice by byte offset; the fixed-width encoding avoids a scan from the start of the text."""
        chunk = encoded.substr(
            start * _CODE_POINT_BYTES + 1, (end - start) * _CODE_POINT_BYTES
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

    def replace_spans(encoded: Column, sorted_spans: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_utf32(encoded, prev_end, span["start"]), placeholder),
            )

        prev_ends = exclusive_scan(sorted_spans["end"], lambda acc, x: greatest(acc, x))
        suffix = slice_utf32(encoded, array_max(sorted_spans["end"]), length(text))
        return concat(
            array_join(zip_with(sorted_spans, prev_ends, build_segment), ""), suffix
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    def apply_mask(sorted_spans: Column) -> Column:
        masked = let(
            encode(text, "UTF-32"), lambda encoded: replace_spans(encoded, sorted_spans)
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return let(sort_array(transform(spans, to_sort_key)), apply_mask)
