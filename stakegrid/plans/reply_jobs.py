"""Jobs over the reply log: scans, newest replies, parsing steps, the formatted panel, costs.

Every function takes a session and the folder holding the input tables and
returns a DataFrame; jobs that must store results write below the session's
checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.functions import cleaning
from stakegrid.operators import costs, quality, replies
from stakegrid.operators import panel as panel_ops
from stakegrid.operators.names import first_company_names, name_id_dictionary
from stakegrid.operators.panel import PANEL_KEY, format_replies, owner_slots, unmasked_panel
from stakegrid.plans.store import read_panels, write_panels
from stakegrid.schemas import (
    DEFAULT_MODEL, INTEGER_CELLS, OWNER_CELLS, PANEL_COLUMNS, PREFERRED_COUNTRY, REPLY_COLUMNS,
    STAGE_STRUCTURE,
)
from stakegrid.session import work_dir
from stakegrid.sources.tables import Tables

PANEL_OUTPUT = [*PANEL_COLUMNS, "model", "row_pos", "owner_pos"]


def response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed envelope rows of every reply file whose name parses."""
    return replies.response_scan(Tables(spark, folder).response_log)


def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The newest save of every (company, model, stage), with the number of attempts."""
    return replies.latest_responses(Tables(spark, folder).response_log).select(
        "BVD_ID", "model", "stage", "log_id", "saved_at", "attempts")


def _latest_texts(spark: SparkSession, folder: str) -> DataFrame:
    return replies.with_texts(replies.latest_bodies(Tables(spark, folder).response_log))


def first_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Text of the first output item carrying text, for every newest reply."""
    return _latest_texts(spark, folder).select(
        "BVD_ID", "model", "stage", "log_id", "item_pos", F.col("first_text").alias("text"))


def slot_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Text at ``output[1].content[0]`` of every newest reply."""
    return _latest_texts(spark, folder).select(
        "BVD_ID", "model", "stage", "log_id", F.col("slot_text").alias("text"))


def _cells(spark: SparkSession, folder: str, complete_only: bool = False) -> DataFrame:
    return replies.latest_reply_cells(Tables(spark, folder).response_log, complete_only)


def panel_json_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table row of every newest structured reply, cells as JSON text."""
    return replies.cells_as_json_text(_cells(spark, folder)).select(
        "BVD_ID", "model", "row_pos", *REPLY_COLUMNS, "missing_columns")


def cells_to_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """The five owner cells of every reply row as lists."""
    return replies.owner_cells_to_arrays(_cells(spark, folder)).select(
        "BVD_ID", "model", "row_pos", *OWNER_CELLS)


def nullable_int_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Year, establishment year and joint-venture flag of every reply row as nullable integers."""
    return replies.integer_cells_to_long(_cells(spark, folder)).select(
        "BVD_ID", "model", "row_pos", *INTEGER_CELLS)


def _slots(spark: SparkSession, folder: str) -> DataFrame:
    return owner_slots(_cells(spark, folder))


def cyclic_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Reply rows expanded to one row per owner slot."""
    return _slots(spark, folder).select("BVD_ID", "model", "row_pos", "owner_pos", *OWNER_CELLS)


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Owner slots with placeholder strings nulled in every text column."""
    cols = ["company_name", "company_international_name", "sources", *OWNER_CELLS]
    slots = _slots(spark, folder)
    return slots.select("BVD_ID", "model", "row_pos", "owner_pos",
                        *[cleaning.sentinel_to_null(F.col(c)).alias(c) for c in cols])


def country_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Owner slots with the country alias rewrite applied."""
    return _slots(spark, folder).select(
        "BVD_ID", "model", "row_pos", "owner_pos",
        *[cleaning.country_alias(F.col(c)).alias(c) for c in ("parent_company_country", "GUO_country")])


def preferred_country_owner(spark: SparkSession, folder: str, country: str = PREFERRED_COUNTRY) -> DataFrame:
    """Owner slots with each company-year's preferred-country ultimate owner."""
    return panel_ops.preferred_country_owner(_slots(spark, folder), country).select(
        *PANEL_KEY, "year", "GUO", "GUO_country", "GUO_fav_India")


def resolve_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Owner slots with parent and ultimate-owner IDs looked up by exact name."""
    t = Tables(spark, folder)
    resolved = panel_ops.resolve_ids(_slots(spark, folder), name_id_dictionary(t.ownership_names))
    return resolved.select(*PANEL_KEY, "parent_company_name_orbis", "parent_BVD_ID", "GUO", "GUO_BVD_ID")


def mask_before_establishment(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows masked before the establishment year, before placeholder cleaning."""
    t = Tables(spark, folder)
    panel = unmasked_panel(_cells(spark, folder, complete_only=True), first_company_names(t.firm_years),
                           name_id_dictionary(t.ownership_names))
    return panel_ops.mask_before_establishment(panel).select(*PANEL_OUTPUT)


def formatted_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The formatted panel of every register company's newest structured reply (lazy)."""
    t = Tables(spark, folder)
    return format_replies(_cells(spark, folder, complete_only=True), t.firm_years, t.ownership_names).select(*PANEL_OUTPUT)


def format_panel(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Format every newest structured reply and store each company's panel.

    Each (company, model) present replaces its earlier stored panel; rejected
    replies (see :func:`failure_quarantine`) write nothing and leave any
    earlier panel in place.  Returns the stored panels of this run.
    """
    store = store or work_dir(spark, "panels")
    write_panels(formatted_panel(spark, folder), store)
    return read_panels(spark, store).select(*PANEL_OUTPUT)


def failure_quarantine(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Write the rejects table (bad file names and failing newest replies) and return it."""
    rejects = rejects or work_dir(spark, "rejects")
    quality.failure_quarantine(Tables(spark, folder).response_log).write.mode("overwrite").parquet(rejects)
    return spark.read.parquet(rejects).select(*quality.REJECT_COLUMNS)


def reply_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Shape checks of every newest structured reply."""
    return quality.reply_validation(Tables(spark, folder).response_log)


def reply_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Cited sources of every newest structured reply, with the rows citing each."""
    return quality.reply_sources(_cells(spark, folder))


def retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reply files saved more than once."""
    return quality.retry_report(Tables(spark, folder).response_log)


def orphan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of unknown companies and structured replies without research."""
    t = Tables(spark, folder)
    return quality.orphan_responses(t.response_log, t.firm_years)


def stale_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Written panels older than the company's newest structured reply."""
    t = Tables(spark, folder)
    return quality.stale_panels(t.response_log, t.panel_files)


def call_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nano-dollar cost of every stored call."""
    t = Tables(spark, folder)
    return costs.call_cost(t.response_log, t.model_rates)


def cost_by_model_month(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, tokens and spend per model, stage and month."""
    t = Tables(spark, folder)
    return costs.cost_by_model_month(t.response_log, t.model_rates).select(
        "model", "stage", "month", "calls", "input_tokens", "cached_tokens", "output_tokens", "cost_nano")


def company_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per company and model, ranked within the model."""
    t = Tables(spark, folder)
    return costs.company_spend(t.response_log, t.model_rates).select(
        "BVD_ID", "model", "attempts", "cost_nano", "spend_rank")


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency quantiles per model and stage."""
    return costs.latency_quantiles(Tables(spark, folder).response_log)


def panel_for_model(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The formatted panel of one model; only its replies are read."""
    t = Tables(spark, folder)
    log = t.response_log.where(F.col("file_name").endswith(f"_{model}_{STAGE_STRUCTURE}.json"))
    panel = panel_ops.format_panel(log, t.firm_years, t.ownership_names)
    return panel.where(F.col("model") == F.lit(model)).select(*PANEL_OUTPUT)

