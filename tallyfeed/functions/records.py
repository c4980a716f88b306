"""Parsing of record lines ``program,season,episode,rating`` as column expressions.

The format is a plain split, not CSV: quotes mean nothing and nothing is
trimmed. Trailing separators are dropped first, then the line splits into
fields; fields after the fourth are ignored. Season, episode and rating must
each be an optional sign followed by ASCII digits and fit in 32 bits.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and runs the same in batch and streaming jobs.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_NAMES = ("program", "season", "episode", "rating")
INT_FIELDS = ("season", "episode", "rating")

# A whole field that is an optional sign and ASCII digits, nothing around it.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Reasons a line is rejected, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_REASONS = {"season": "bad_season", "episode": "bad_episode", "rating": "bad_rating"}

# The header line that some incoming files start with.
HEADER_LINE = "program,season,episode,rating"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_fields(value: Column | str, sep: str = ",") -> Column:
    """Array of the line's fields after trailing separators are dropped."""
    quoted = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(_col(value), F.lit(sep))
    else:
        stripped = F.regexp_replace(_col(value), f"(?:{quoted})+\\z", "")
    return F.split(stripped, quoted, -1)


def field_count(fields: Column) -> Column:
    return F.coalesce(F.size(fields), F.lit(0))


def field(fields: Column, name: str) -> Column:
    """One raw field by name; null when the line is too short."""
    return F.get(fields, FIELD_NAMES.index(name))


def is_int_text(text: Column) -> Column:
    """True when the text is a signed ASCII integer within 32 bits (``INTEGER_TEXT``).

    Spark's integer cast accepts exactly that text plus surrounding
    characters up to the space character, so a successful cast whose first
    character is a sign or digit and whose last is a digit is the same test
    without a regular expression.
    """
    first, last = F.substring(text, 1, 1), F.substring(text, -1, 1)
    shape = (first.isin("+", "-") | first.between("0", "9")) & last.between("0", "9")
    return F.coalesce(text.try_cast("int").isNotNull() & shape, F.lit(False))


def reject_reason(fields: Column) -> Column:
    """First reason the fields fail validation, or null for a valid record."""
    reason = F.when(field_count(fields) < len(FIELD_NAMES), F.lit(TOO_FEW_FIELDS))
    for name in INT_FIELDS:
        reason = reason.when(~is_int_text(field(fields, name)), F.lit(BAD_REASONS[name]))
    return reason


def record_key(fields: Column, sep: str = ",") -> Column:
    """The record key text ``program,season,episode`` verbatim, or null when too short."""
    return F.when(
        field_count(fields) >= len(FIELD_NAMES),
        F.concat_ws(sep, *(field(fields, n) for n in FIELD_NAMES[:3])),
    )


def raw_columns(fields: Column) -> list[Column]:
    """The four raw text fields as named columns."""
    return [field(fields, n).alias(n) for n in FIELD_NAMES]


def typed_columns(fields: Column) -> list[Column]:
    """program as text, season, episode and rating as INT; valid records only."""
    cols = [field(fields, "program").alias("program")]
    cols += [field(fields, n).try_cast("int").alias(n) for n in INT_FIELDS]
    return cols


def decimal_digits() -> tuple[str, str]:
    """All Unicode decimal digits beyond ASCII, and the ASCII digits of the same values."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)


def repaired_fields(value: Column | str) -> Column:
    """The line's fields after harmless damage is undone.

    Tabs and semicolons become commas where there is no comma. The integer fields
    lose outer white space, and their digits become ASCII.
    """
    text = _col(value)
    fields = record_fields(F.when(F.contains(text, F.lit(",")), text).otherwise(F.translate(text, "\t;", ",,")))
    found, ascii_digits = decimal_digits()

    def tidy(field_text: Column, i: Column) -> Column:
        trimmed = F.regexp_replace(field_text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
        return F.when(i.between(1, len(INT_FIELDS)), F.translate(trimmed, found, ascii_digits)).otherwise(field_text)

    return F.transform(fields, tidy)
