"""Expressions over Variant cells of parsed model replies.

A reply cell may hold a scalar, a list or null.  Keeping the parsed Variant
until the cell is typed lets us tell the list ``[]`` from the text ``"[]"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakegrid.functions.cleaning import text_to_whole_number, whole_number

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_json_null(v: Column) -> Column:
    """True for SQL null (absent cell) and for JSON null."""
    return v.isNull() | F.is_variant_null(v)


def cell_json_text(v: Column) -> Column:
    """Compact JSON text of a cell (strings quoted), null for JSON null or absent."""
    return F.when(~is_json_null(v), F.to_json(v))


def cell_text(v: Column) -> Column:
    """A string cell's value; any other value as its compact JSON text."""
    return F.when(~is_json_null(v), F.try_variant_get(v, "$", "string"))


def cell_to_array(v: Column) -> Column:
    """Keep a list (elements as text), wrap a scalar, turn null into ``[null]``.

    Strings stay as they are, even when they look like a list or a placeholder;
    numbers, booleans and nested values become their JSON text.
    """
    arr = F.try_variant_get(v, "$", "array<variant>")
    elements = F.transform(arr, lambda e: F.when(~F.is_variant_null(e),
                                                 F.try_variant_get(e, "$", "string")))
    return (F.when(is_json_null(v), F.array(F.lit(None).cast("string")))
            .when(arr.isNotNull(), elements)
            .otherwise(F.array(F.try_variant_get(v, "$", "string"))))


def cell_to_long(v: Column) -> Column:
    """Nullable integer of a cell: whole numbers (also as text such as ``'1995.0'``),
    ``true`` as 1 and ``false`` as 0; fractions, other text, lists and null give null."""
    kind = F.schema_of_variant(v)
    return (F.when(is_json_null(v), F.lit(None).cast("bigint"))
            .when(kind == F.lit("BOOLEAN"),
                  F.try_variant_get(v, "$", "boolean").cast("bigint"))
            .when(kind.rlike(_NUMERIC_TYPE), whole_number(F.try_variant_get(v, "$", "double")))
            .when(kind == F.lit("STRING"),
                  text_to_whole_number(F.try_variant_get(v, "$", "string"))))


def parse_json(text: str) -> Column:
    """The value of a text that is one JSON document and nothing else; null for any other text.

    Spark's parser ignores what follows the first value.  So the text is parsed as the first
    of two list elements, and the second, the text's own hash, has to be found in its place.
    """
    own_hash = F.xxhash64(text)
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), own_hash, F.lit("]"))),
                             "$", "array<variant>")
    # As an array element the pair is computed once; plain columns would parse the text again for each use.
    return F.get(F.transform(F.array(pair), lambda p: F.when(
        (F.size(p) == 2) & (F.try_variant_get(F.get(p, 1), "$", "bigint") == own_hash), F.get(p, 0))), 0)
