"""A consolidated panel that is kept up to date by parsing only new files.

The dataset keeps a list of the file versions merged so far.  An update finds the names whose
current version is not on the list, parses those files only and adds their rows; rows of
replaced versions are left out by whoever reads.  Each update writes its rows first and its part
of the list last, so one that stops halfway leaves nothing visible and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakegrid.operators.panel_versions import version_order, written_files
from stakegrid.schemas import DEFAULT_MODEL, PANEL_COLUMNS
from stakegrid.session import empty_table, materialize, path_exists, work_dir
from stakegrid.sources.csv_files import typed_panel_rows
from stakegrid.sources.tables import Tables

VERSION = ["written_at", "refreshed", "file_id"]
MERGED = "file_name string, written_at timestamp, refreshed boolean, file_id bigint, run bigint, part string"


def merged_versions(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every file name in the dataset, with the run that merged it."""
    if not path_exists(spark, f"{path}/files"):
        return empty_table(spark, T.StructType.fromDDL(MERGED))
    merged = spark.read.schema(MERGED).parquet(f"{path}/files")
    return merged.groupBy("file_name").agg(F.max_by(F.struct(*VERSION, "run", "part"), version_order()).alias("v")).select("file_name", "v.*")


def consolidate_update(files: DataFrame, path: str) -> int:
    """Merge the files that are newer than those in the dataset at ``path``; returns how many were parsed.

    ``files`` are rows of ``operators.panel_versions.written_files``.
    """
    spark = files.sparkSession
    newest = files.groupBy("file_name").agg(F.max(version_order()).alias("v")).select("file_name", "v.*")
    held = merged_versions(spark, path).select("file_name", version_order().alias("held"))
    # Only names and versions are compared; the texts of files already merged are not read.
    new = materialize(newest.join(held, "file_name", "left")
                      .where(F.col("held").isNull() | (version_order() > F.col("held"))).drop("held"), "new-files")
    count = new.count()
    if count:
        run, part = merged_versions(spark, path).agg(F.coalesce(F.max("run"), F.lit(0)) + 1).first()[0], uuid.uuid4().hex
        bodies = files.select("refreshed", "file_id", "body").join(new.select("file_name", "refreshed", "file_id"), ["refreshed", "file_id"])
        typed_panel_rows(bodies, "file_name", "refreshed", "file_id").write.parquet(f"{path}/rows/part={part}")
        new.select("file_name", *VERSION, F.lit(run).cast("bigint").alias("run"), F.lit(part).alias("part")) \
            .write.mode("append").parquet(f"{path}/files")
    return count


def consolidated_panel(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every current file, with the run that merged it."""
    current = merged_versions(spark, path).select("file_name", "refreshed", "file_id", "run", "part")
    rows = spark.read.parquet(f"{path}/rows")
    return rows.join(current, ["part", "file_name", "refreshed", "file_id"]).select(*PANEL_COLUMNS, "run", "file_id", "line")


def update_after_refresh(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL, path: str | None = None) -> DataFrame:
    """Merge the first runs' panels of ``model``, then those of the refresh runs, into one dataset."""
    tables, path = Tables(spark, folder), path or work_dir(spark, "consolidated")
    suffix, name = f"_{model}_panel.csv", F.col("file_name")
    files = written_files(tables.panel_files, tables.refreshed_panels).where(name.endswith(suffix) & (F.length(name) > len(suffix)))
    consolidate_update(files.where("not refreshed"), path)
    consolidate_update(files, path)
    return consolidated_panel(spark, path)
