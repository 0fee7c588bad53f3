"""Stored tables the jobs write: panels, replies and rejects.

The panel store is append-only.  Each write adds one generation: its rows
under ``rows/gen=G`` and, last, one index row per (model, BVD_ID) it holds
under ``index/gen=G``.  A reader keeps, for every (model, BVD_ID), the rows
of its newest generation, so writing a company's new panel replaces exactly
that company's panel and no other file is rewritten.  A write that stops
before its index lands leaves nothing visible.  The number of files per
write follows the data size, not the number of companies.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakegrid.schemas import PANEL_COLUMNS, PANEL_SCHEMA, STORED_REPLY
from stakegrid.session import empty_table, materialize, path_exists

PANEL_STORE_SCHEMA = T.StructType([
    *PANEL_SCHEMA.fields,
    T.StructField("model", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("owner_pos", T.LongType()),
    T.StructField("gen", T.StringType()),
])
PANEL_INDEX_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("BVD_ID", T.StringType()),
    T.StructField("gen", T.StringType()),
])


def _new_generation() -> str:
    """Sortable and unique: microseconds since the epoch, then a random suffix."""
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def write_panels(panel: DataFrame, path: str) -> str:
    """Replace the stored panel of every (model, BVD_ID) present in ``panel``; returns the generation.

    ``panel`` is evaluated once; the index is built from the rows just written.
    """
    spark = panel.sparkSession
    gen = _new_generation()
    cols = [F.col(f.name) if f.name in panel.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in PANEL_STORE_SCHEMA.fields if f.name != "gen"]
    rows_path = f"{path}/rows/gen={gen}"
    panel.select(*cols).repartition("model", "BVD_ID").write.mode("append").parquet(rows_path)
    written = spark.read.parquet(rows_path).select("model", "BVD_ID").distinct()
    written.write.mode("append").parquet(f"{path}/index/gen={gen}")
    return gen


def current_generations(spark: SparkSession, path: str) -> DataFrame:
    """The newest generation of every (model, BVD_ID) in the store."""
    index = spark.read.schema(PANEL_INDEX_SCHEMA).parquet(f"{path}/index")
    return index.groupBy("model", "BVD_ID").agg(F.max("gen").alias("gen"))


def read_panels(spark: SparkSession, path: str) -> DataFrame:
    """The stored panels: the 17 panel columns, ``model``, ``row_pos`` and ``owner_pos``."""
    if not path_exists(spark, f"{path}/index"):
        return empty_table(spark, PANEL_STORE_SCHEMA).select(*PANEL_COLUMNS, "model", "row_pos", "owner_pos")
    rows = spark.read.schema(PANEL_STORE_SCHEMA).parquet(f"{path}/rows")
    current = current_generations(spark, path)
    return (rows.join(current, ["model", "BVD_ID", "gen"], "left_semi")
            .select(*PANEL_COLUMNS, "model", "row_pos", "owner_pos"))


def append_replies(replies: DataFrame, path: str) -> None:
    """Append replies to the stored reply table, partitioned by stage and model.

    ``log_id`` identifies a reply: rows already stored are skipped, so a
    retried or repeated append leaves the table unchanged.
    """
    spark = replies.sparkSession
    incoming = replies.select(*[f.name for f in STORED_REPLY.fields]).dropDuplicates(["log_id"])
    new = incoming
    if path_exists(spark, path):
        existing = spark.read.schema(STORED_REPLY).parquet(path).select("log_id")
        # Materialise the new rows first: the append must not read the folder it writes to.
        new = materialize(incoming.join(existing, "log_id", "left_anti"), "new-replies")
    # Rebalancing gathers each stage and model in few files and still splits the large ones.
    new.hint("rebalance", "stage", "model").write.mode("append").partitionBy("stage", "model").parquet(path)


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_REPLY).parquet(path)


def compact_panels(spark: SparkSession, source: str, target: str) -> str:
    """Write the current panels of ``source`` as a single generation of a new store at ``target``.

    Superseded generations stay behind in ``source``; readers switch to
    ``target``, and the old folder can be dropped by whoever owns it.
    """
    return write_panels(read_panels(spark, source), target)
