"""CSV in and out: stored panel files, the master export and headered CSV sinks.

Panel files are stored as rows holding a whole CSV text each.  Their headers
differ between writer versions, so each text is split into records (quoted
fields may span lines) and columns are then aligned by header name, all with
built-in expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stakegrid.functions.cleaning import csv_na_to_null, text_to_whole_number
from stakegrid.schemas import PANEL_COLUMNS, PANEL_LONG_COLUMNS

# Options of the CSV dialect used for writing and reading: double-quote
# quoting with doubled quotes, spaces kept, empty fields as null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

_RECORD_FIELDS = [
    T.StructField("line", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("fields", T.ArrayType(T.StringType())),
]


# A field as Python's csv module reads it: a quoted part, where quotes are doubled, and what follows it, or plain text.
# Possessive quantifiers keep the matching of long fields off the stack.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)(?:"([^,\r\n]*+))?+'
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\r\n]*+)?+|[^,\r\n]*+)'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

# Parsed records take many times the size of their text, so a batch holds about this many characters of them at once.
PIECE_CHARS = 2 << 20


def _records(bodies: pa.Array) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """The place of its text, number, header and fields of each data record; blank lines are skipped."""
    for row, body in enumerate(bodies):
        records = (r for r in csv.reader(io.StringIO(body.as_py() or "", newline="")) if r)
        header = next(records, None)
        for n, record in enumerate(records, start=1):
            yield row, n, header, record


def _pieces(records: Iterator[tuple[int, int, list[str], list[str]]]) -> Iterator[list[tuple]]:
    """The same records in lists of about ``PIECE_CHARS`` characters, or of a single longer record."""
    piece, size = [], 0
    for record in records:
        piece.append(record)
        size += sum(map(len, record[2])) + sum(map(len, record[3]))
        if size >= PIECE_CHARS:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _split_records(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`csv_records` for texts in record batches, by Python's csv module."""
    csv.field_size_limit(sys.maxsize)  # the module refuses fields over 131,072 characters otherwise
    for batch in batches:
        others = batch.drop_columns(["body"])
        for piece in _pieces(_records(batch["body"])):
            files, *parsed = zip(*piece)
            yield pa.RecordBatch.from_arrays(
                [*others.take(pa.array(files, pa.int64())).columns,
                 *[pa.array(column, field.type) for column, field in zip(parsed, list(schema)[-len(_RECORD_FIELDS):])]],
                schema=schema)
    # The worker process lives on beside later tasks; it should not keep what this one used.
    pa.default_memory_pool().release_unused()


def _fields(record: F.Column) -> F.Column:
    """The values of a CSV record, quotes undone."""
    def value(field: F.Column) -> F.Column:
        quoted = F.concat(F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')),
                          F.regexp_extract(field, _QUOTED, 2))
        return F.when(field.startswith('"'), quoted).otherwise(field)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1)), value)


def csv_records(files: DataFrame, *columns: str) -> DataFrame:
    """One row per data record of each ``body`` text; blank lines are skipped.

    Carries the given columns of its file, then ``line`` (1-based), ``header`` and ``fields``.
    """
    texts = files.select(*columns, F.regexp_extract_all("body", F.lit(_RECORD), F.lit(0)).alias("_records"))
    records = texts.select(*columns, _fields(F.get("_records", F.lit(0))).alias("header"),
                           F.posexplode("_records").alias("_line", "_record")).where("_line > 0")
    # What a generator makes is computed once, however many columns and filters read it.
    return records.select(*columns, F.col("_line").cast("long").alias("line"), "header",
                          F.explode(F.array(_fields(F.col("_record")))).alias("fields"))


def align_by_header(records: DataFrame, columns=PANEL_COLUMNS) -> DataFrame:
    """Pick each column by its header name; a column missing from a file is null."""
    def pick(c: str):
        return F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(c)).cast("int") - 1)
    others = [c for c in records.columns if c not in ("header", "fields")]
    return records.select(*[pick(c).alias(c) for c in columns], *others)


def panel_union(current_files: DataFrame, key: str = "file_name") -> DataFrame:
    """Rows of every file, aligned by header; empty fields null; all values kept as text."""
    aligned = align_by_header(csv_records(current_files, key))
    return aligned.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in PANEL_COLUMNS})


def typed_panel_rows(files: DataFrame, *columns: str) -> DataFrame:
    """Rows of every file, aligned by header, missing-value tokens null, integers as bigint.

    Integers written as ``1993.0`` by older writers are read as 1993.  Each row carries the
    given columns of its file (``file_id`` if none is given); their names must differ from the panel's.
    """
    aligned = align_by_header(csv_records(files, *(columns or ("file_id",))))
    cleaned = aligned.withColumns({c: csv_na_to_null(F.col(c)) for c in PANEL_COLUMNS})
    return cleaned.withColumns({c: text_to_whole_number(F.col(c)) for c in PANEL_LONG_COLUMNS})


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV files in the round-trip dialect (no index column)."""
    df.write.mode(mode).options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV files with a declared schema in the round-trip dialect."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def read_master_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read master CSV files; text equal to a missing-value token becomes null."""
    df = read_csv(spark, path, schema)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: csv_na_to_null(F.col(c)) for c in text})
