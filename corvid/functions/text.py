"""String and array column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode white space (Java's White_Space property: space, tab, no-break space, ...).
UNICODE_SPACE_RUNS = r"(?U)\s+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_field(col: str | Column, pattern: str, index: int, limit: int = -1) -> Column:
    """Field ``index`` (0-based) of ``col`` split on regex ``pattern``; NULL when absent.

    ``get`` instead of ``[]`` so a short array gives NULL rather than an ANSI error.
    A positive ``limit`` stops splitting early, so long lines are not split in full
    when only the leading fields are needed.
    """
    return F.get(F.split(_c(col), pattern, limit), index)


def tokenize(col: str | Column, pattern: str = UNICODE_SPACE_RUNS) -> Column:
    """Split on runs of white space and drop empty pieces."""
    return F.array_remove(F.split(_c(col), pattern), "")


def distinct_tokens(col: str | Column, pattern: str = UNICODE_SPACE_RUNS) -> Column:
    """The distinct non-empty tokens of one text value."""
    return F.array_distinct(tokenize(col, pattern))


def prefix(col: str | Column, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(_c(col), 1, n)


def json_quote(col: str | Column) -> Column:
    """A string value as a JSON string literal (quotes and escapes included)."""
    as_array = F.to_json(F.array(_c(col).cast("string")))
    # '["..."]' -> '"..."': strip the one-element array brackets
    return F.substr(as_array, F.lit(2), F.length(as_array) - 2)


def format_decimal(col: str | Column, digits: int) -> Column:
    """Round half-up to ``digits`` decimals and print the shortest form with at least one decimal.

    Never uses exponent notation: 0.0005 -> '0.0005', 1.0 -> '1.0', 2/3 -> '0.6667' (4 digits).
    """
    fixed = F.round(_c(col), digits).cast(f"decimal(38,{digits})").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
