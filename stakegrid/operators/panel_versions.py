"""Written panel files in several versions: what a newer version changed, and which version is current.

First runs and refresh runs write panel files of the same names to two tables.  Names are
compared and versions ordered without the files' texts; only the texts needed are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.schemas import PANEL_COLUMNS
from stakegrid.sources.csv_files import typed_panel_rows

# {company ID}_{model}_panel.csv; ID and model hold no underscore.
PLAIN_PANEL_NAME = r"^([^_]+)_([^_]+)_panel\.csv$"

# A record is the same one in two versions when these agree.
RECORD_IDENTITY = ["year", "parent_company_name_orbis", "GUO"]


def written_files(panel_files: DataFrame, refreshed_panels: DataFrame) -> DataFrame:
    """The files of both tables, with ``refreshed`` and the refresh run that wrote them."""
    columns = ["file_id", "file_name", "written_at", "body"]
    first = panel_files.select(*columns, F.lit(None).cast("string").alias("run_id"), F.lit(False).alias("refreshed"))
    return first.unionByName(refreshed_panels.select(*columns, "run_id", F.lit(True).alias("refreshed")))


def version_order() -> F.Column:
    """Sorts the versions of a name: by time, then refreshed files after the others, then by number."""
    return F.struct("written_at", "refreshed", "file_id")


def last_two_versions(files: DataFrame) -> DataFrame:
    """The current and the previous file of every name written more than once.

    ``age`` is 0 for the current file and 1 for the previous one; ``run_id`` is the current file's.
    """
    newest_first = Window.partitionBy("file_name").orderBy(version_order().desc())
    ranked = (files.drop("body").withColumns({"age": F.row_number().over(newest_first) - 1,
                                              "run_id": F.first("run_id").over(newest_first)})
              .where("age < 2"))
    several = ranked.withColumn("_last", F.max("age").over(Window.partitionBy("file_name"))).where("_last = 1")
    return several.drop("_last").join(files.select("refreshed", "file_id", "body"), ["refreshed", "file_id"])


def panel_diff(panel_files: DataFrame, refreshed_panels: DataFrame) -> DataFrame:
    """Records that the current file of each panel added, removed or changed against the previous one.

    Records pair up by year, parent and ultimate owner.  Where several are alike in these, the
    first of one file pairs with the first of the other, and so on; the rest were added or removed.
    """
    files = written_files(panel_files, refreshed_panels).where(F.col("file_name").rlike(PLAIN_PANEL_NAME))
    versions = last_two_versions(files).select(
        F.regexp_extract("file_name", PLAIN_PANEL_NAME, 1).alias("company"),
        F.regexp_extract("file_name", PLAIN_PANEL_NAME, 2).alias("model"), "run_id", "age", "body")
    records = typed_panel_rows(versions, "company", "model", "run_id", "age")
    alike = ["company", "model", *RECORD_IDENTITY]
    # Dealt by panel once; numbering and pairing both work within a panel.
    numbered = records.repartition("company", "model").withColumn(
        "turn", F.row_number().over(Window.partitionBy(*alike, "age").orderBy("line")))
    record = F.struct("line", *PANEL_COLUMNS)
    pairs = numbered.groupBy(*alike, "turn").agg(
        F.first("run_id").alias("run_id"),
        F.first(F.when(F.col("age") == 1, record), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("age") == 0, record), ignorenulls=True).alias("new"))
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                   for c in PANEL_COLUMNS]), lambda c: c.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return pairs.withColumn("change", change).where("change is not null").select(
        F.col("company").alias("BVD_ID"), "model", "run_id", F.col("old.line").alias("previous_line"),
        F.col("new.line").alias("current_line"), "change", *RECORD_IDENTITY,
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
