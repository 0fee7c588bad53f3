"""Checks on stored replies and panels: rejects, shape validation, retries, orphans, staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.functions.cells import cell_to_long, parse_json
from stakegrid.functions.plan import where_not_null
from stakegrid.operators.progress import PANEL_NAME_PATTERN, company_ids
from stakegrid.operators.replies import (
    FILE_NAME_PATTERN, first_text, latest_bodies, latest_responses, missing_columns,
    parse_file_names, parse_tables, with_reply_table, with_texts,
)
from stakegrid.schemas import PANEL_FIRST_YEAR, PANEL_LAST_YEAR, STAGE_RESEARCH, STAGE_STRUCTURE

REJECT_COLUMNS = ["log_id", "file_name", "BVD_ID", "model", "stage", "reason"]


def with_failure_reason(replies: DataFrame) -> DataFrame:
    """Add ``reason``: the first reason a reply cannot become panel rows, or null when it can.

    In order: ``bad_envelope``, ``no_text``, and for structured replies
    ``bad_table`` and ``missing_columns``.  ``replies`` carries ``stage`` and ``body``.
    """
    structured = F.col("stage") == STAGE_STRUCTURE
    texts = with_texts(replies).withColumn(
        "text", F.when(structured, F.coalesce("slot_text", "first_text")).otherwise(F.col("first_text")))
    tables = with_reply_table(texts, "text")
    reason = (F.when(~F.col("envelope_ok"), F.lit("bad_envelope"))
              .when(F.col("text").isNull(), F.lit("no_text"))
              .when(structured & F.col("layout").isNull(), F.lit("bad_table"))
              .when(structured & (F.size(missing_columns(F.col("rows"))) > 0), F.lit("missing_columns")))
    return tables.withColumn("reason", reason)


def judge_each_reply(replies: DataFrame) -> DataFrame:
    """Every row that cannot become panel rows, judged on its own, with ``saved_at`` and its reason.

    Unlike :func:`failure_quarantine` this needs no other rows, so it also runs on a stream.
    """
    usable = F.coalesce(F.col("file_name").rlike(FILE_NAME_PATTERN), F.lit(False))
    part = lambda i: F.regexp_extract("file_name", FILE_NAME_PATTERN, i)
    named = replies.where(usable).withColumns({"BVD_ID": part(1), "model": part(2), "stage": part(3)})
    failed = where_not_null(with_failure_reason(named).select(*REJECT_COLUMNS, "saved_at"), "reason")
    bad_names = replies.where(~usable).select(
        "log_id", "file_name", *[F.lit(None).cast("string").alias(c) for c in ("BVD_ID", "model", "stage")],
        F.lit("bad_file_name").alias("reason"), "saved_at")
    return failed.unionByName(bad_names)


def failure_quarantine(response_log: DataFrame) -> DataFrame:
    """Every log row with an unusable file name, and every newest reply that fails, with its reason."""
    bad_names = (response_log.where(~F.col("file_name").rlike(FILE_NAME_PATTERN))
                 .select("log_id", "file_name",
                         *[F.lit(None).cast("string").alias(c) for c in ("BVD_ID", "model", "stage")],
                         F.lit("bad_file_name").alias("reason")))
    latest = latest_responses(response_log).join(
        response_log.select("log_id", "file_name", "body"), "log_id")
    failed = where_not_null(with_failure_reason(latest).select(*REJECT_COLUMNS), "reason")
    return bad_names.unionByName(failed)


def reply_validation(response_log: DataFrame) -> DataFrame:
    """Shape checks of each newest structured reply: layout, rows, year coverage, duplicates."""
    tables = parse_tables(latest_bodies(response_log, STAGE_STRUCTURE))
    years = F.transform(F.coalesce("rows", F.array()), lambda r: cell_to_long(F.try_element_at(r, F.lit("year"))))
    known = F.filter(years, lambda y: y.isNotNull())
    wanted = F.sequence(F.lit(PANEL_FIRST_YEAR).cast("bigint"), F.lit(PANEL_LAST_YEAR).cast("bigint"))
    rejected = F.col("layout").isNull()
    return tables.select(
        "BVD_ID", "model", "layout",
        F.when(rejected, F.lit(0)).otherwise(F.size("rows")).cast("bigint").alias("n_rows"),
        F.size(F.filter(wanted, lambda y: ~F.array_contains(known, y))).cast("bigint").alias("n_missing_years"),
        F.size(F.filter(years, lambda y: y.isNull() | (y < PANEL_FIRST_YEAR) | (y > PANEL_LAST_YEAR)))
        .cast("bigint").alias("n_out_of_range"),
        (F.size(known) - F.size(F.array_distinct(known))).cast("bigint").alias("n_duplicate_years"),
        F.coalesce(F.regexp_replace("text", r"^\s+", "").startswith("```"), F.lit(False)).alias("fenced"),
        F.coalesce("missing_columns", F.array().cast("array<string>")).alias("missing_columns"),
    )


def reply_sources(cells: DataFrame) -> DataFrame:
    """Per company, model and cited URL, the number of table rows citing it."""
    v = F.col("sources")
    as_list = F.try_variant_get(v, "$", "array<variant>")
    strings = F.when(as_list.isNotNull(), F.transform(
        F.filter(as_list, lambda e: F.schema_of_variant(e) == F.lit("STRING")),
        lambda e: F.try_variant_get(e, "$", "string"))
    ).when(F.schema_of_variant(v) == F.lit("STRING"), F.array(F.try_variant_get(v, "$", "string")))
    urls = (cells.select("BVD_ID", "model", "row_pos", F.explode(strings).alias("url"))
            .withColumn("url", F.regexp_replace("url", r"^\s+|\s+$", ""))
            .where(F.col("url") != F.lit("")))
    return urls.groupBy("BVD_ID", "model", "url").agg(F.countDistinct("row_pos").alias("rows"))


def retry_report(response_log: DataFrame) -> DataFrame:
    """Reply files saved two or more times: attempts, first and last save, attempts without text."""
    parsed = parse_file_names(response_log).withColumn(
        "_empty", first_text(parse_json("body"))["text"].isNull())
    grouped = (parsed.groupBy("BVD_ID", "model", "stage")
               .agg(F.count(F.lit(1)).alias("attempts"), F.min("saved_at").alias("first_saved"),
                    F.max("saved_at").alias("last_saved"),
                    F.count_if("_empty").alias("empty_attempts")))
    return grouped.where(F.col("attempts") >= 2)


def orphan_responses(response_log: DataFrame, firm_years: DataFrame) -> DataFrame:
    """Reply groups of unknown companies, and structured replies with no research reply."""
    groups = (parse_file_names(response_log).groupBy("BVD_ID", "model", "stage")
              .agg(F.count(F.lit(1)).alias("files")))
    known = company_ids(firm_years).withColumn("_known", F.lit(True))
    research = (groups.where(F.col("stage") == STAGE_RESEARCH).select("BVD_ID", "model")
                .withColumn("_research", F.lit(True)))
    joined = groups.join(known, "BVD_ID", "left").join(research, ["BVD_ID", "model"], "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_company"))
              .when((F.col("stage") == STAGE_STRUCTURE) & F.col("_research").isNull(), F.lit("no_research")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("BVD_ID", "model", "stage", "reason", "files"))


def current_panel_files(panel_files: DataFrame, name_filter: F.Column | None = None) -> DataFrame:
    """The newest written file per name (greatest written_at, then file_id), with its body."""
    files = panel_files if name_filter is None else panel_files.where(name_filter)
    latest = (files.groupBy("file_name")
              .agg(F.max_by("file_id", F.struct("written_at", "file_id")).alias("file_id")))
    return latest.join(panel_files.select("file_id", "written_at", "body"), "file_id")


def stale_panels(response_log: DataFrame, panel_files: DataFrame) -> DataFrame:
    """Current panels written before their company's newest structured reply was saved."""
    name = F.col("file_name")
    panels = (current_panel_files(panel_files, name.rlike(r"^([^_]+)_([^_]+)_panel\.csv$"))
              .select(F.regexp_extract("file_name", PANEL_NAME_PATTERN, 1).alias("BVD_ID"),
                      F.regexp_extract("file_name", PANEL_NAME_PATTERN, 2).alias("model"),
                      F.col("written_at").alias("panel_written_at")))
    replies = (latest_responses(response_log).where(F.col("stage") == STAGE_STRUCTURE)
               .select("BVD_ID", "model", F.col("saved_at").alias("reply_saved_at")))
    return (panels.join(replies, ["BVD_ID", "model"])
            .where(F.col("reply_saved_at") > F.col("panel_written_at")))
