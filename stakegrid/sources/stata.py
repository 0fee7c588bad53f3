"""Stata 118 files: parallel decode of register files and sharded panel export.

Both directions run on the executors with pandas' Stata codec: each file is
decoded by the task that reads it, and each export shard is written by the
task that owns its group.  Paths must be on storage every executor shares.
"""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakegrid.session import file_system

MANIFEST_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                                T.StructField("rows", T.LongType())])
# The longest text that a fixed-width string of the format holds.
FIXED_WIDTH_BYTES = 2045
# A shard is built in the memory of one task, so its values may take about this much; each also costs an object.
SHARD_BYTES = 64 << 20
OBJECT_BYTES = 64


def _decode(batches: Iterator[pd.DataFrame], schema: T.StructType) -> Iterator[pd.DataFrame]:
    longs = [f.name for f in schema.fields if isinstance(f.dataType, T.LongType)]
    names = [f.name for f in schema.fields if f.name not in ("src_file", "src_pos")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            frame = pd.read_stata(io.BytesIO(content), convert_categoricals=False,
                                  convert_dates=False, preserve_dtypes=True)
            out = pd.DataFrame({c: frame[c] if c in frame.columns else None for c in names})
            for c in longs:
                if c in out.columns:
                    out[c] = pd.to_numeric(out[c]).astype("Int64")
            out["src_file"] = os.path.basename(path)
            out["src_pos"] = pd.Series(range(len(frame)), dtype="int64")
            yield out


def read_stata_files(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Decode every ``.dta`` file of ``folder`` into rows of ``schema`` plus ``src_file``, ``src_pos``.

    Files are listed and loaded by Spark's binary-file source and decoded on the
    executors, one file per task input row; a column the file lacks is null.
    """
    out_schema = T.StructType([*schema.fields, T.StructField("src_file", T.StringType()),
                               T.StructField("src_pos", T.LongType())])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.dta")
             .load(folder).select("path", "content"))
    return files.mapInPandas(lambda it: _decode(it, out_schema), out_schema)


def _export_shard(frame: pd.DataFrame, folder: str, columns: list[str], longs: list[str],
                  long_text: list[str]) -> pd.DataFrame:
    shard = int(frame["_shard"].iloc[0])
    data = frame[columns].copy()
    for c in columns:
        if c in longs:
            data[c] = pd.to_numeric(data[c]).astype("Int64")
        else:
            data[c] = data[c].astype(object).where(data[c].notna(), "").astype(str)
    # A fixed name per shard: a retried task replaces its own file.
    name = f"panel-{shard:05d}.dta"
    content = io.BytesIO()
    data.to_stata(content, write_index=False, version=118, convert_strl=long_text or None)
    storage, root = file_system(folder)
    storage.create_dir(root, recursive=True)
    with storage.open_output_stream(f"{root}/{name}") as target:
        target.write(content.getbuffer())
    return pd.DataFrame({"file": [name], "rows": [len(data)]})


def export_stata(df: DataFrame, folder: str, columns: list[str], key_cols: list[str],
                 rows_per_file: int = 500_000) -> DataFrame:
    """Write ``df`` as Stata 118 shards of about ``rows_per_file`` rows, fewer if rows are wide; return the manifest.

    Rows are assigned to shards by a hash of ``key_cols`` (a unique key), so a
    recomputed task writes the same rows to the same file.  Integer columns
    are written as numbers with null as missing; text columns as strings with
    null written as empty.  The returned manifest is lazy: run one action on
    it (for example write it) to write the files.
    """
    longs = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType))
             and f.name in columns]
    file_system(folder)
    texts = [c for c in columns if c not in longs]
    sizes = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.max(F.octet_length(F.col(c).cast("string"))).alias(c) for c in texts],
                   *[F.sum(F.octet_length(F.col(c).cast("string"))).alias(f"_all_{c}") for c in texts]).first()
    # A column with a value too long for a fixed-width string is stored as strL in every shard.
    long_text = [c for c in texts if (sizes[c] or 0) > FIXED_WIDTH_BYTES]
    # Fixed-width strings all take the room of the longest.
    width = OBJECT_BYTES * len(columns) + sum(sizes[c] or 0 for c in texts if c not in long_text)
    needed = sizes["_rows"] * width + sum(sizes[f"_all_{c}"] for c in long_text)
    shards = max(1, math.ceil(sizes["_rows"] / rows_per_file), math.ceil(needed / SHARD_BYTES))
    keyed = df.select(*dict.fromkeys([*columns, *key_cols])).withColumn(
        "_shard", F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(shards)))
    return keyed.groupBy("_shard").applyInPandas(
        lambda frame: _export_shard(frame, folder, columns, longs, long_text), MANIFEST_SCHEMA)
