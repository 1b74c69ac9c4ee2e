"""Column expressions for comma-separated finals text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits: the only year text accepted.  ``\z`` is the very
# end of the text; ``$`` would also match before a final carriage return.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Nothing but white space (or nothing at all).
BLANK_PATTERN = r"^\s*$"
# One or more commas at the very end of the text.
TRAILING_COMMAS = r",+\z"


def strip_final_cr(line: Column) -> Column:
    """Remove exactly one carriage return at the end of a line, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))) \
        .otherwise(line)


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text."""
    return F.regexp_like(text, F.lit(BLANK_PATTERN))


def split_fields(text: Column) -> Column:
    """Split at every comma, keeping empty and trailing fields."""
    return F.split(text, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based); null when the array is shorter."""
    return F.get(fields, position)


def strict_int(text: Column) -> Column:
    """Text trimmed of spaces as an int; null unless it is a sign and digits that fit."""
    trimmed = F.trim(text)
    return F.when(F.regexp_like(trimmed, F.lit(INTEGER_PATTERN)), trimmed.try_cast("int"))


def drop_trailing_commas(text: Column) -> Column:
    """Remove every comma at the end of the text."""
    return F.regexp_replace(text, TRAILING_COMMAS, "")


def join_fields(*columns: Column) -> Column:
    """Join values with commas, a null written as empty text, trailing commas removed."""
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in columns]
    return drop_trailing_commas(F.concat_ws(",", *parts))


def key_text(champion: Column, area: Column) -> Column:
    """The rendered group key: champion, plus a comma and the area when it is set."""
    name = F.coalesce(champion, F.lit(""))
    return F.when(area.isNull(), name).otherwise(F.concat(name, F.lit(","), area))
