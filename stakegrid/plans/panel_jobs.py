"""Jobs over stored panel files and formatted panels: union, consolidation, export, sinks, analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.operators import analysis, evidence, graph, owners, ownership, panel_versions
from stakegrid.operators.master import build_master
from stakegrid.operators.progress import PANEL_NAME_PATTERN
from stakegrid.operators.quality import current_panel_files
from stakegrid.operators.replies import latest_bodies, parse_file_names, with_texts
from stakegrid.plans.reply_jobs import formatted_panel, panel_for_model
from stakegrid.plans.store import append_replies, read_panels, read_replies, write_panels
from stakegrid.schemas import CHEAPER_MODEL, DEFAULT_MODEL, OWNERSHIP_NAMES, PANEL_COLUMNS, PREFERRED_COUNTRY, STAGE_RESEARCH
from stakegrid.session import materialize, work_dir
from stakegrid.sources import csv_files, stata
from stakegrid.sources.tables import Tables

CONSOLIDATED_SCHEMA_COLUMNS = [*PANEL_COLUMNS, "file_id", "line"]


def panel_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every current ``.csv`` panel file, all models, unioned by header name as text."""
    files = current_panel_files(Tables(spark, folder).panel_files, F.col("file_name").endswith(".csv"))
    return csv_files.panel_union(files, "file_name").select(*PANEL_COLUMNS, "file_name", "line")


def model_panel_files(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """The current panel files of ``model``."""
    suffix = f"_{model}_panel.csv"
    name = F.col("file_name")
    return current_panel_files(Tables(spark, folder).panel_files,
                               name.endswith(suffix) & (F.length(name) > len(suffix)))


def consolidated_rows(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Typed rows of the current panel files of ``model`` (lazy)."""
    files = model_panel_files(spark, folder, model)
    return csv_files.typed_panel_rows(files, "file_id").select(*CONSOLIDATED_SCHEMA_COLUMNS)


def consolidate_panels(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL,
                       out: str | None = None) -> DataFrame:
    """Union the current panels of ``model``; write them as CSV and Stata files and a report.

    The report (``{out}/report``) holds the number of files and rows merged.
    Returns the consolidated rows.
    """
    out = out or work_dir(spark, "consolidated")
    consolidated_rows(spark, folder, model).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    csv_files.write_csv(rows.select(*PANEL_COLUMNS), f"{out}/csv")
    manifest = stata.export_stata(rows, f"{out}/stata", list(PANEL_COLUMNS), ["file_id", "line"])
    manifest.write.mode("overwrite").parquet(f"{out}/stata_manifest")
    # Files that hold only a header are merged too, though they have no rows.
    files = model_panel_files(spark, folder, model).agg(F.count("*").alias("files_merged"))
    (files.crossJoin(rows.agg(F.count("*").alias("rows_merged")))
     .write.mode("overwrite").parquet(f"{out}/report"))
    return rows.select(*CONSOLIDATED_SCHEMA_COLUMNS)


def stata_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the consolidated gpt-5 panel as Stata 118 shards; return the manifest."""
    out = out or work_dir(spark, "stata")
    consolidated_rows(spark, folder).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    stata.export_stata(rows, f"{out}/files", list(PANEL_COLUMNS), ["file_id", "line"]) \
        .write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def stored_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every current panel file, with BVD_ID and model taken from the file name."""
    name = F.col("file_name")
    files = current_panel_files(Tables(spark, folder).panel_files, name.rlike(PANEL_NAME_PATTERN))
    keyed = files.select("file_id", "body",
                         F.regexp_extract("file_name", PANEL_NAME_PATTERN, 1).alias("_id"),
                         F.regexp_extract("file_name", PANEL_NAME_PATTERN, 2).alias("model"))
    return csv_files.typed_panel_rows(keyed, "_id", "model").withColumn("BVD_ID", F.col("_id")).drop("_id")


def panel_sink(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Seed a panel store with the stored panel files, write the newly formatted panels into it.

    Only the (company, model) folders of newly formatted panels are replaced.
    """
    store = store or work_dir(spark, "panel-store")
    write_panels(stored_panel_rows(spark, folder), store)
    write_panels(formatted_panel(spark, folder), store)
    return read_panels(spark, store).select(*PANEL_COLUMNS, "model")


def csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the name file as headered CSV and return the files read back."""
    out = out or work_dir(spark, "names-csv")
    csv_files.write_csv(Tables(spark, folder).ownership_names, out)
    return csv_files.read_csv(spark, out, OWNERSHIP_NAMES)


def response_sink(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Append every parsed reply to a stored reply table (twice, as a retry would) and read it back."""
    store = store or work_dir(spark, "replies")
    batch = parse_file_names(Tables(spark, folder).response_log).withColumnRenamed("body", "response")
    append_replies(batch, store)
    append_replies(batch, store)
    return read_replies(spark, store).select("log_id", "BVD_ID", "model", "stage", "saved_at", "response")


def coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Companies, parents and joint ventures per year of the consolidated panel."""
    return analysis.coverage_by_year(consolidated_rows(spark, folder))


def guo_country_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and companies per year and ultimate-owner country of the consolidated panel."""
    return analysis.guo_country_mix(consolidated_rows(spark, folder))


def panel_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and out-of-range years of every consolidated company panel."""
    return analysis.panel_year_gaps(consolidated_rows(spark, folder))


def top_guo_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty ultimate owners of the most companies in the formatted gpt-5 panels."""
    return analysis.top_guo_owners(panel_for_model(spark, folder)).select(
        "GUO", "companies", "company_years", "rank")


def unresolved_owner_names(spark: SparkSession, folder: str) -> DataFrame:
    """Owner names of the formatted panels that found no ID."""
    return analysis.unresolved_owner_names(formatted_panel(spark, folder))


def panel_register_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Parent IDs of the formatted gpt-5 panel against the register's controllers."""
    return analysis.panel_register_agreement(panel_for_model(spark, folder),
                                             Tables(spark, folder).control_years)


def panel_register_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Formatted panel rows with register attributes of the same company-year."""
    return analysis.panel_register_enrich(formatted_panel(spark, folder), Tables(spark, folder).firm_years)


def guo_register_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ultimate-owner IDs of the formatted gpt-5 panel against those derived from the register."""
    chains = graph.ultimate_owner_chains(Tables(spark, folder).control_years)
    return analysis.guo_register_check(panel_for_model(spark, folder), chains)



def panel_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the newest version of each rewritten panel file changed."""
    t = Tables(spark, folder)
    return panel_versions.panel_diff(t.panel_files, t.refreshed_panels)


def complete_owner_panel(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL, out: str | None = None) -> DataFrame:
    """Store the owners of every register company in every panel year and return them."""
    t = Tables(spark, folder)
    out = out or work_dir(spark, "owner-panel")
    ownership.complete_owner_panel(t.firm_years, t.control_years, panel_for_model(spark, folder, model)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ownership_takeovers(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL,
                        home: str = PREFERRED_COUNTRY) -> DataFrame:
    """The years in which companies passed between home hands, foreign hands and no owner."""
    return ownership.ownership_takeovers(panel_for_model(spark, folder, model), home)


def model_agreement(spark: SparkSession, folder: str, model_a: str = DEFAULT_MODEL,
                    model_b: str = CHEAPER_MODEL) -> DataFrame:
    """Whether two models name the same owners, per company and year."""
    return ownership.model_agreement(formatted_panel(spark, folder), model_a, model_b)


def owner_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Every owner in the formatted panels of all models, with what it owned and when."""
    t = Tables(spark, folder)
    # Stored, as both the names and their holdings are read from it.
    panel = materialize(formatted_panel(spark, folder).select("BVD_ID", "year", "parent_company_name_orbis", "GUO"), "owners")
    return owners.owner_holdings(panel, t.ownership_names, t.control_years)


def unsupported_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Owners in the formatted panels that neither the research reply nor the register names."""
    t = Tables(spark, folder)
    # Stored before names are picked out: a filter on them would repeat the parsing of the replies.
    panel = materialize(formatted_panel(spark, folder).select("BVD_ID", "model", "year", "parent_company_name_orbis", "GUO"), "owners")
    named = evidence.named_owners(panel)
    research = with_texts(latest_bodies(t.response_log, STAGE_RESEARCH)).select(
        "BVD_ID", "model", F.col("log_id").alias("research_log_id"), F.col("first_text").alias("research_text"))
    in_register = build_master(t.firm_years, t.control_years).select("BVD_ID", F.col("parent_company_name_orbis").alias("name"))
    return evidence.unsupported_owners(named, research, in_register, t.ownership_names, t.control_years)
