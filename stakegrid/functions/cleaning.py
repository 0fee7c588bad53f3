"""Column expressions for cleaning register and panel values.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakegrid.schemas import COUNTRY_ALIASES, CSV_NA_TOKENS, PANEL_SENTINELS

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def blank_to_null(c: Column) -> Column:
    """Exactly the empty string becomes null; spaces are kept."""
    return F.nullif(c, F.lit(""))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_strings_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to the given (default: all) string columns."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.withColumns({c: blank_to_null(F.col(c)) for c in cols}) if cols else df


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order, under their new names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items() if src in df.columns])


def tokens_to_null(c: Column, tokens: Iterable[str]) -> Column:
    """Whole-cell, case-sensitive match against ``tokens`` becomes null."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def sentinel_to_null(c: Column, tokens: Iterable[str] = PANEL_SENTINELS) -> Column:
    """Null the placeholder strings models write for missing values."""
    return tokens_to_null(c, tokens)


def csv_na_to_null(c: Column, tokens: Iterable[str] = CSV_NA_TOKENS) -> Column:
    """Null the default missing-value tokens of CSV reads."""
    return tokens_to_null(c, tokens)


def country_alias(c: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES) -> Column:
    """Rewrite whole cells by the alias table; other values unchanged."""
    out = c
    for src, dst in aliases.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def whole_number(c: Column) -> Column:
    """A double that holds a whole number, as bigint; fractions, NaN and overflow null."""
    return F.when(~F.isnan(c) & (c == F.floor(c)), c.try_cast("bigint"))


def text_to_whole_number(c: Column) -> Column:
    """Text that reads (after trimming white space) as a whole decimal number, as bigint.

    ``'1995'``, ``' 1995 '`` and ``'1995.0'`` give 1995; ``'1995.5'``, ``'unknown'``
    and null give null.
    """
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(_DECIMAL_TEXT), whole_number(t.try_cast("double")))


def ownership_span_label(start: Column, end: Column) -> Column:
    """``'start - end'`` with a missing year written as 0; ``'0 - 0'`` becomes ``''``."""
    label = F.concat_ws(" - ", F.coalesce(start, F.lit(0)).cast("string"),
                        F.coalesce(end, F.lit(0)).cast("string"))
    return F.when(label == F.lit("0 - 0"), F.lit("")).otherwise(label)
