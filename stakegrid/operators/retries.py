"""Which model calls to make again: those that failed, whose replies were rejected, or whose request changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.functions.plan import where_not_null
from stakegrid.operators.names import first_company_names
from stakegrid.operators.progress import company_ids, panel_names
from stakegrid.operators.quality import with_failure_reason
from stakegrid.operators.replies import latest_responses, parse_file_names
from stakegrid.schemas import STAGE_RESEARCH, STAGE_STRUCTURE
from stakegrid.session import materialize

KEYS = ["BVD_ID", "model", "stage"]


def rejected_replies(response_log: DataFrame) -> DataFrame:
    """Every stored reply that cannot be used, newest or not, with its reason."""
    judged = with_failure_reason(parse_file_names(response_log))
    return where_not_null(judged.select("log_id", *KEYS, "saved_at", "reason"), "reason")


def accepted_replies(response_log: DataFrame, rejected: DataFrame) -> DataFrame:
    """The newest reply of each company, model and stage, unless it is among the ``rejected``."""
    return latest_responses(response_log).join(rejected.select("log_id"), "log_id", "left_anti").select(*KEYS, "log_id")


def call_failures(rejected: DataFrame, call_log: DataFrame) -> DataFrame:
    """Per company, model and stage, the number of failures and the ``last`` one.

    A failure is a rejected reply, or a call that left no reply.
    """
    replies = rejected.select(*KEYS, F.col("saved_at").alias("at"), F.lit(0).alias("is_call"),
                              F.col("log_id").alias("id"), F.col("reason").alias("error"))
    unsaved = call_log.where(F.col("log_id").isNull() & F.col("stage").isin(STAGE_RESEARCH, STAGE_STRUCTURE))
    calls = unsaved.select(
        F.col("bvd_id").alias("BVD_ID"), "model", "stage", F.col("called_at").alias("at"), F.lit(1).alias("is_call"),
        F.col("call_id").alias("id"),
        F.when(F.col("error").isNull(), "not_saved").when(F.col("error") == "", "unknown").otherwise(F.col("error")).alias("error"))
    return replies.unionByName(calls).groupBy(*KEYS).agg(
        F.count("*").alias("failures"), F.max(F.struct("at", "is_call", "id", "error")).alias("last"))


def call_retry_plan(firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame,
                    call_log: DataFrame) -> DataFrame:
    """The stage to call again for each unfinished company and model, with the last error.

    A stage is open when a call or a reply of it failed and its newest reply is missing or
    rejected.  Research comes before structuring.  Companies never called give no row.
    """
    # Judging parses every text, so replies of finished and unknown companies are left out first.  They are
    # found without their texts and matched by number, which spreads a company with many replies over all tasks.
    wanted = (parse_file_names(response_log).join(company_ids(firm_years), "BVD_ID", "left_semi")
              .join(panel_names(panel_files), ["BVD_ID", "model"], "left_anti").select(F.col("log_id").alias("wanted_id")))
    replies = response_log.join(wanted, F.col("log_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    # Stored, as both steps below need the verdicts.
    rejected = materialize(rejected_replies(replies), "rejected-replies")
    unfinished = (call_failures(rejected, call_log)
                  .join(accepted_replies(replies, rejected).select(*KEYS), KEYS, "left_anti")
                  .join(company_ids(firm_years), "BVD_ID", "left_semi")
                  .join(panel_names(panel_files), ["BVD_ID", "model"], "left_anti"))
    first = F.min_by(F.struct("stage", "last", "failures"), F.when(F.col("stage") == STAGE_RESEARCH, 0).otherwise(1))
    return unfinished.groupBy("BVD_ID", "model").agg(first.alias("open")).select(
        "BVD_ID", "model", "open.stage", F.col("open.last.error").alias("last_error"),
        F.col("open.last.at").alias("failed_at"), "open.failures")


def stale_replies(response_log: DataFrame, call_log: DataFrame, firm_years: DataFrame) -> DataFrame:
    """Newest replies whose request is no longer the one that would be sent today, with the reasons.

    ``instructions``: the fixed part of the stage's requests has changed since.  ``names``: the
    register now gives the company other names.  ``research``: a structured reply was built from
    research that has since been replaced.  ``unlogged``: the request is unknown.
    """
    latest = latest_responses(response_log).select(*KEYS, "log_id")
    calls = (call_log.where("log_id is not null").groupBy("log_id")
             .agg(F.max_by(F.struct("prompt_hash", "company_name", "company_international_name", "research_log_id"),
                           "call_id").alias("call")))
    # At most one row for each of the two stages.
    newest = F.max_by("prompt_hash", F.struct("called_at", "call_id"))
    today = (call_log.where(F.col("stage").isin(STAGE_RESEARCH, STAGE_STRUCTURE))
             .groupBy("stage").agg(newest.alias("instructions")))
    names = first_company_names(firm_years).select(
        "BVD_ID", F.struct("company_name", "company_international_name").alias("names"))
    research = latest.where(F.col("stage") == STAGE_RESEARCH).select(
        "BVD_ID", "model", F.lit(STAGE_STRUCTURE).alias("stage"), F.col("log_id").alias("research"))
    traced = (latest.join(calls, "log_id", "left").join(F.broadcast(today), "stage", "left")
              .join(names, "BVD_ID", "left").join(research, KEYS, "left"))

    def renamed(field: str) -> F.Column:
        return F.coalesce(f"call.{field}", F.lit("")) != F.coalesce(f"names.{field}", F.lit(""))

    logged = F.col("call").isNotNull()
    reasons = F.array(
        F.when(logged & ~F.col("call.prompt_hash").eqNullSafe(F.col("instructions")), "instructions"),
        F.when(logged & (F.col("stage") == STAGE_RESEARCH) & F.col("names").isNotNull()
               & (renamed("company_name") | renamed("company_international_name")), "names"),
        F.when(logged & (F.col("stage") == STAGE_STRUCTURE)
               & ~F.col("call.research_log_id").eqNullSafe(F.col("research")), "research"),
        F.when(~logged, "unlogged"))
    return (traced.select(*KEYS, "log_id", F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))
            .where(F.size("reasons") > 0))
