"""Strict parsers for CSV fields. Spark's built-in casts also accept ``1d``, ``NaN`` or ``2024-3-9``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    split,
    when,
)

from clickcast.layouts import Layout

MISSING = "?"

_BYTE_ORDER_MARK = "\ufeff"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Limiting the number of integer and exponent digits guarantees that every match is finite.
_SHORT_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]{1,200}+(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+0?[0-9]{1,2}+)?+ *+"
_BINARY_LABEL_PATTERN = r" *+\+?+0*[01](?:\.0*+)?+(?:[eE][+-]?+0++)?+ *+"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def split_line(line: Column | str = "line_text") -> Column:
    """Split a line on every comma, including commas inside quotes, and keep empty fields."""
    return split(line, ",", -1)


def strip_byte_order_marks(line: Column) -> Column:
    return when(
        line.startswith(_BYTE_ORDER_MARK), ltrim(line, lit(_BYTE_ORDER_MARK))
    ).otherwise(line)


def is_missing(text: Column, layout: Layout) -> Column:
    return text.isin(MISSING, *layout.also_missing)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_timestamp(text: Column) -> Column:
    """A real time written like ``2024-03-09 17:05:00``; otherwise null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def extract_model_fields(layout: Layout, line: Column | str = "line_text") -> Column:
    """Extract a line's features and label as strings, replacing missing-value markers with ``NaN``.

    The array has ``layout.width + 1`` elements only if the line has the layout's field count and these
    fields contain only characters used in numbers. For those characters, a cast to double accepts exactly the
    grammar of ``parse_number``, so one scan of the line replaces a regex match per field.
    """
    if layout.also_missing:
        markers = "|".join(map(re.escape, layout.also_missing))
        line = regexp_replace(line, f"(?<![^,])(?:{markers})(?=,)", MISSING)
    pattern = rf"\A(?:[^,]*,){{{len(layout.leading)}}}([-+0123456789.eE?, ]*)(?:,[^,]*){{{len(layout.trailing)}}}\z"
    fields_text = concat(lit(","), regexp_extract(line, pattern, 1))
    missing_token = lit(f",{MISSING},")
    nan_token = lit(",NaN,")
    # Adjacent markers share a comma, so a single pass replaces only every other one.
    fields_text = replace(
        replace(fields_text, missing_token, nan_token), missing_token, nan_token
    )
    return F.slice(split_line(fields_text), 2, layout.width + 2)


def passes_fast_validation(layout: Layout, line: Column | str = "line_text") -> Column:
    """Validate a line with a single regex, which is much cheaper than parsing its numbers.

    Invalid lines never pass. A few valid lines also fail, such as those with feature ``1e300`` or label ``.1e1``.
    """
    markers = "|".join(map(re.escape, (*layout.also_missing, MISSING)))
    missing_pattern = f"(?:{markers})(?=,)"
    # As in extract_model_fields, a missing-value marker takes precedence over any other interpretation of a field.
    ignored_pattern = f"(?>{missing_pattern}|[^,]*+)"
    feature_pattern = f"(?>{missing_pattern}|{_SHORT_NUMBER_PATTERN})"
    label_pattern = f"(?!{missing_pattern}){_BINARY_LABEL_PATTERN}"
    leading_pattern = f"(?:{ignored_pattern},){{{len(layout.leading)}}}+"
    trailing_pattern = f"(?:,{ignored_pattern}){{{len(layout.trailing)}}}+"
    return rlike(
        line,
        lit(
            rf"\A{leading_pattern}(?:{feature_pattern},){{{layout.width}}}+{label_pattern}{trailing_pattern}\z"
        ),
    )
