"""Enrichment jobs: build requests, call the model, store replies, and the resumable run.

A run keeps its state in two stored tables below one folder: the replies it
received (``replies/``, partitioned by stage and model) and the panels it
wrote (``panels/``, partitioned by model and company).  Replies are first saved one
by one (``journal/``), so a run that is killed keeps every answer it got.  Together with the
given reply log and panel files they decide what is done, so a stopped run
resumes where it stopped and a finished run makes no further calls.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.operators import budget, enrich, journal
from stakegrid.operators.master import register_rows
from stakegrid.operators.panel import format_replies
from stakegrid.operators.progress import first_pending, pending_companies
from stakegrid.operators.progress import refresh_companies as refresh_companies_plan
from stakegrid.operators.replies import latest_reply_cells, parse_file_names, replies_of
from stakegrid.operators.retries import call_retry_plan
from stakegrid.plans.store import append_replies, read_panels, read_replies, write_panels
from stakegrid.schemas import (
    CALL_LOG, DEFAULT_MODEL, MOST_ATTEMPTS, PANEL_COLUMNS, RUN_BUDGET_NANO, STAGE_RESEARCH, STAGE_STRUCTURE,
)
from stakegrid.session import empty_table, materialize, path_exists, work_dir
from stakegrid.sources.tables import Tables


def research_prompts(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Research requests of the pending companies without a stored research reply."""
    t = Tables(spark, folder)
    return enrich.research_requests(t.firm_years, t.response_log, t.panel_files, model).select(
        "BVD_ID", "model", "company_name", "company_international_name", "prompt")


def structure_prompts(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Structuring requests of the pending companies with research and no structured reply."""
    t = Tables(spark, folder)
    return enrich.structure_requests(t.firm_years, t.control_years, t.response_log, t.panel_files, model)


class RunState:
    """The stored tables of one resumable run, next to the given inputs."""

    def __init__(self, spark: SparkSession, folder: str, state_dir: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.state_dir = state_dir
        self.replies_path = f"{state_dir}/replies"
        self.panels_path = f"{state_dir}/panels"
        self.calls_path = f"{state_dir}/calls"
        self.journal_path = f"{state_dir}/journal"
        self.take_over(journal.open_rounds(self.journal_path))

    def take_over(self, rounds: list[str]) -> None:
        """Add the journalled replies of the given rounds to the reply table and close the rounds."""
        if rounds:
            replies = journal.saved_replies(self.spark, rounds)
            append_replies(replies.withColumn("log_id", F.xxhash64("BVD_ID", "model", "stage", "saved_at", "response")),
                           self.replies_path)
        for folder in rounds:
            journal.close_round(folder)

    def call_log(self) -> DataFrame:
        """The calls of this run's state that left no reply, in the call log's shape."""
        if not path_exists(self.spark, self.calls_path):
            return empty_table(self.spark, CALL_LOG)
        failed = self.spark.read.schema(enrich.CALL_RESULT).parquet(self.calls_path).where("error is not null")
        known = {"bvd_id": F.col("BVD_ID"), "model": F.col("model"), "stage": F.col("stage"),
                 "called_at": F.col("saved_at"), "error": F.col("error")}
        return failed.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CALL_LOG])

    def reply_log(self) -> DataFrame:
        """The given reply log plus every reply this run stored, in the log's shape."""
        log = self.tables.response_log
        if not path_exists(self.spark, self.replies_path):
            return log
        stored = read_replies(self.spark, self.replies_path).select(
            "log_id", F.concat_ws("_", "BVD_ID", "model", "stage").alias("_n"), "saved_at",
            F.col("response").alias("body"))
        stored = stored.select("log_id", F.concat("_n", F.lit(".json")).alias("file_name"), "saved_at", "body")
        return log.unionByName(stored)

    def panel_files(self) -> DataFrame:
        """The given panel files plus a stand-in row for every panel this run wrote."""
        files = self.tables.panel_files
        if not path_exists(self.spark, self.panels_path):
            return files
        written = (read_panels(self.spark, self.panels_path).select("BVD_ID", "model").distinct()
                   .select(F.lit(None).cast("bigint").alias("file_id"),
                           F.concat("BVD_ID", F.lit("_"), "model", F.lit("_panel.csv")).alias("file_name"),
                           F.lit(None).cast("timestamp").alias("written_at"),
                           F.lit(None).cast("string").alias("body")))
        return files.unionByName(written)


def run_stage(state: RunState, requests: DataFrame, client_factory: Callable, stage: str,
              parallelism: int | None = None) -> DataFrame:
    """Call the model for ``requests`` and store the replies; returns this call round's attempts.

    Tasks save each reply in the round's journal as it arrives.  When all calls are made, the
    replies are added to the reply table and the round is closed.  If the run stops before that,
    the next one finds the round open and takes its replies over.
    """
    journal_dir = f"{state.journal_path}/{stage}-{uuid.uuid4().hex}"
    journal.Journal(journal_dir)  # makes the folder, also where no call is needed
    calls_dir = work_dir(state.spark, f"calls-{stage}")
    enrich.call_model(requests, client_factory, stage, journal_dir, parallelism).write.parquet(calls_dir)
    attempts = state.spark.read.parquet(calls_dir)
    attempts.write.mode("append").parquet(state.calls_path)
    state.take_over([journal_dir])
    return attempts


def research_enrich(spark: SparkSession, folder: str, client_factory: Callable,
                    state_dir: str | None = None, model: str = DEFAULT_MODEL,
                    parallelism: int | None = None) -> DataFrame:
    """Research every pending company that has no research reply; store replies; return the attempts."""
    state = RunState(spark, folder, state_dir or work_dir(spark, "run"))
    t = state.tables
    requests = enrich.research_requests(t.firm_years, state.reply_log(), state.panel_files(), model)
    return run_stage(state, requests, client_factory, STAGE_RESEARCH, parallelism)


def structure_enrich(spark: SparkSession, folder: str, client_factory: Callable,
                     state_dir: str | None = None, model: str = DEFAULT_MODEL,
                     parallelism: int | None = None) -> DataFrame:
    """Structure every pending company with research and no structured reply; return the attempts."""
    state = RunState(spark, folder, state_dir or work_dir(spark, "run"))
    t = state.tables
    requests = enrich.structure_requests(t.firm_years, t.control_years, state.reply_log(),
                                         state.panel_files(), model)
    return run_stage(state, requests, client_factory, STAGE_STRUCTURE, parallelism)


def incremental_run(spark: SparkSession, folder: str, client_factory: Callable,
                    state_dir: str | None = None, model: str = DEFAULT_MODEL, limit: int | None = 10,
                    parallelism: int | None = None, attempts: int = MOST_ATTEMPTS) -> DataFrame:
    """Enrich and format the next ``limit`` unfinished companies, resumably.

    Picks the first ``limit`` pending companies in ID order, calls research
    and structuring only where no usable reply is stored, formats the newest
    structured replies of the chosen companies and stores their panels.
    Companies whose next stage has failed ``attempts`` times are passed over, so that they do not
    hold up the others; ``{state_dir}/given_up`` lists them with their last error.
    Returns one row per chosen company: the calls made and the panel rows written.
    """
    state = RunState(spark, folder, state_dir or work_dir(spark, "run"))
    t = state.tables
    # A rejected reply counts as saved, so its stage has to be asked for again.
    replies = parse_file_names(state.reply_log()).where(F.col("model") == F.lit(model))
    failed = materialize(call_retry_plan(t.firm_years, replies, state.panel_files(), state.call_log())
                         .where(F.col("model") == F.lit(model)), "retries")
    given_up = failed.where(F.col("failures") >= attempts)
    given_up.write.mode("overwrite").parquet(f"{state.state_dir}/given_up")
    pending = pending_companies(t.firm_years, state.reply_log(), state.panel_files(), model)
    chosen = materialize(first_pending(pending.join(given_up, "BVD_ID", "left_anti"), limit), "chosen")
    again = failed.join(chosen.select("BVD_ID"), "BVD_ID", "left_semi")
    need_research = (chosen.where(~F.col("has_research")).select("BVD_ID")
                     .union(again.where(F.col("stage") == STAGE_RESEARCH).select("BVD_ID")).distinct())
    research = enrich.research_requests_for(need_research, register_rows(t.firm_years, chosen), model)
    r_calls = run_stage(state, research, client_factory, STAGE_RESEARCH, parallelism)

    # Companies whose research is still missing give no request.
    need_structure = (chosen.where(~F.col("has_structure")).select("BVD_ID")
                      .union(again.where(F.col("stage") == STAGE_STRUCTURE).select("BVD_ID")))
    structure = enrich.structure_requests_for(need_structure, t.firm_years, t.control_years, state.reply_log(), model) \
        .dropDuplicates(["BVD_ID"])
    s_calls = run_stage(state, structure, client_factory, STAGE_STRUCTURE, parallelism)

    written = _format_and_store(state, chosen.select("BVD_ID"), model)
    return _run_report(chosen.select("BVD_ID", "rank"), r_calls, s_calls, written, model)


def budget_run(spark: SparkSession, folder: str, client_factory: Callable, state_dir: str, model: str = DEFAULT_MODEL,
               budget_nano: int = RUN_BUDGET_NANO, attempts: int = MOST_ATTEMPTS, parallelism: int | None = None) -> DataFrame:
    """Make the calls that a budget allows, and format every company whose replies are then there.

    Calls exactly the companies that :func:`stakegrid.operators.budget.budget_run_plan` marks with
    ``call``; the plan is kept in ``{state_dir}/plan``.  Returns the report of :func:`incremental_run`.
    """
    state = RunState(spark, folder, state_dir)
    t, plan_path = state.tables, f"{state_dir}/plan"
    progress = budget.ModelProgress(t.firm_years, state.reply_log(), state.panel_files(), model)
    budget.budget_run_plan(progress, t.model_rates, t.call_log.unionByName(state.call_log()), budget_nano, attempts) \
        .write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    called = lambda stage: plan.where((F.col("decision") == "call") & F.array_contains("stages", stage))
    research = enrich.research_requests_for(called(STAGE_RESEARCH), t.firm_years, model)
    r_calls = run_stage(state, research, client_factory, STAGE_RESEARCH, parallelism)
    structure = enrich.structure_requests_for(called(STAGE_STRUCTURE), t.firm_years, t.control_years, state.reply_log(), model)
    s_calls = run_stage(state, structure, client_factory, STAGE_STRUCTURE, parallelism)
    ready = plan.where(F.col("decision").isin("call", "format")).select("BVD_ID", F.lit(None).cast("bigint").alias("rank"))
    written = _format_and_store(state, ready.select("BVD_ID"), model)
    return _run_report(ready, r_calls, s_calls, written, model)


def _format_and_store(state: RunState, companies: DataFrame, model: str) -> DataFrame:
    """Format the newest structured replies of ``companies`` and replace their stored panels."""
    t = state.tables
    cells = latest_reply_cells(replies_of(state.reply_log(), companies, model, STAGE_STRUCTURE), complete_only=True)
    panel = format_replies(cells, register_rows(t.firm_years, companies), t.ownership_names)
    written = materialize(panel.select(*PANEL_COLUMNS, "model", "row_pos", "owner_pos"), "run-panels")
    if not written.isEmpty():
        write_panels(written, state.panels_path)
    return written


def _run_report(chosen: DataFrame, r_calls: DataFrame, s_calls: DataFrame, written: DataFrame,
                model: str) -> DataFrame:
    calls = (r_calls.unionByName(s_calls).groupBy("BVD_ID")
             .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("error").isNotNull()).alias("failed_calls")))
    rows = written.groupBy("BVD_ID").agg(F.count(F.lit(1)).alias("panel_rows"))
    return (chosen.join(calls, "BVD_ID", "left").join(rows, "BVD_ID", "left")
            .select("BVD_ID", "rank", F.lit(model).alias("model"),
                    F.coalesce("calls", F.lit(0)).alias("calls"),
                    F.coalesce("failed_calls", F.lit(0)).alias("failed_calls"),
                    F.coalesce("panel_rows", F.lit(0)).alias("panel_rows")))


def refresh_run(spark: SparkSession, folder: str, client_factory: Callable, state_dir: str,
                model: str = DEFAULT_MODEL, parallelism: int | None = None) -> DataFrame:
    """Redo the requested stages of every validly refreshed company, even when it is done.

    Research is called again where requested, then structuring (it reads the
    newest research reply, so a fresh one wins), and the newest structured
    replies are formatted into panels that replace the stored ones.
    """
    state = RunState(spark, folder, state_dir)
    t = state.tables
    plan = materialize(refresh_companies_plan(t.refresh_requests, t.firm_years)
                       .where(F.col("model") == F.lit(model)), "refresh-plan")
    research = enrich.research_requests_for(plan.where("redo_research"), t.firm_years, model)
    r_calls = run_stage(state, research, client_factory, STAGE_RESEARCH, parallelism)
    structure = enrich.structure_requests_for(plan.where("redo_structure"), t.firm_years, t.control_years,
                                              state.reply_log(), model)
    s_calls = run_stage(state, structure, client_factory, STAGE_STRUCTURE, parallelism)
    written = _format_and_store(state, plan.select("BVD_ID"), model)
    return _run_report(plan.select("BVD_ID", F.lit(None).cast("bigint").alias("rank")), r_calls, s_calls,
                       written, model)
