"""Work selection for resumable runs: which companies are done, pending, or forced.

Progress is never tracked in a side file: it is read from what is stored.
A company is done for a model when its panel file exists; a stage is saved
when a reply file of that stage exists.  Every test is a join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.functions.ordering import with_position
from stakegrid.operators.replies import parse_file_names
from stakegrid.schemas import DEFAULT_MODEL, STAGE_FORMAT, STAGE_RESEARCH, STAGE_STRUCTURE, STAGES

# {company ID}_{model}_panel.csv
PANEL_NAME_PATTERN = r"^(.+)_([^_]+)_panel\.csv$"


def distinct_companies(firm_years: DataFrame) -> DataFrame:
    """Distinct non-empty company IDs with their row count and year span."""
    ids = firm_years.where(F.col("bvd_id_number").isNotNull() & (F.col("bvd_id_number") != F.lit("")))
    return (ids.groupBy(F.col("bvd_id_number").alias("BVD_ID"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


def company_ids(firm_years: DataFrame) -> DataFrame:
    return distinct_companies(firm_years).select("BVD_ID")


def panel_names(panel_files: DataFrame) -> DataFrame:
    """Distinct (BVD_ID, model) of stored panel files named ``{ID}_{model}_panel.csv``."""
    name = F.col("file_name")
    return (panel_files.where(name.rlike(PANEL_NAME_PATTERN))
            .select(F.regexp_extract(name, PANEL_NAME_PATTERN, 1).alias("BVD_ID"),
                    F.regexp_extract(name, PANEL_NAME_PATTERN, 2).alias("model"))
            .distinct())


def done_companies(panel_files: DataFrame, model: str) -> DataFrame:
    """IDs with a panel file named exactly ``{ID}_{model}_panel.csv``."""
    suffix = f"_{model}_panel.csv"
    name = F.col("file_name")
    return (panel_files.where(name.endswith(suffix))
            .select(F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})").alias("BVD_ID"))
            .where(F.length("BVD_ID") > 0)
            .distinct())


def saved_stages(response_log: DataFrame, model: str) -> DataFrame:
    """Per company, whether a research and a structure reply of ``model`` are stored."""
    parsed = parse_file_names(response_log).where(F.col("model") == F.lit(model))
    return (parsed.groupBy("BVD_ID")
            .agg(F.max(F.col("stage") == STAGE_RESEARCH).alias("has_research"),
                 F.max(F.col("stage") == STAGE_STRUCTURE).alias("has_structure")))


def pending_companies(firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame,
                      model: str = DEFAULT_MODEL) -> DataFrame:
    """Every register company with ``done``, ``has_research`` and ``has_structure`` for ``model``."""
    done = done_companies(panel_files, model).withColumn("done", F.lit(True))
    stages = saved_stages(response_log, model)
    out = (company_ids(firm_years).join(done, "BVD_ID", "left").join(stages, "BVD_ID", "left"))
    return out.select(
        "BVD_ID", F.lit(model).alias("model"),
        F.coalesce("done", F.lit(False)).alias("done"),
        F.coalesce("has_research", F.lit(False)).alias("has_research"),
        F.coalesce("has_structure", F.lit(False)).alias("has_structure"))


def _check_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")


def first_pending(pending: DataFrame, limit: int | None) -> DataFrame:
    """Pending companies in ID order, the first ``limit`` of them (all when None), with ``rank``."""
    _check_limit(limit)
    todo = pending.where(~F.col("done"))
    if limit is None:
        return with_position(todo, [F.col("BVD_ID").asc()], "rank")
    top = todo.orderBy("BVD_ID").limit(limit)
    # At most ``limit`` rows remain, so one ordered window over them is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy("BVD_ID")).cast("bigint"))


def limit_new_companies(firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame,
                        model: str = DEFAULT_MODEL, limit: int = 10) -> DataFrame:
    """The first ``limit`` unfinished companies in binary ID order, ranked 1..limit."""
    pending = pending_companies(firm_years, response_log, panel_files, model)
    return first_pending(pending, limit).select("BVD_ID", "rank")


def incremental_plan(firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame,
                     model: str = DEFAULT_MODEL, limit: int | None = None) -> DataFrame:
    """The next ``limit`` pending companies and the calls each still needs."""
    _check_limit(limit)
    pending = pending_companies(firm_years, response_log, panel_files, model)
    counts = pending.agg(F.count_if(F.col("done")).alias("done_count"),
                         F.count(F.lit(1)).alias("all_count")).withColumn("_one", F.lit(1))
    chosen = (pending.where(~F.col("done")) if limit is None
              else first_pending(pending, limit).drop("rank"))
    # ``counts`` is a single row, so broadcasting it is bounded.
    planned = chosen.withColumn("_one", F.lit(1)).join(F.broadcast(counts), "_one").drop("_one")
    return planned.select("BVD_ID", "model", (~F.col("has_research")).alias("needs_research"),
                          (~F.col("has_structure")).alias("needs_structure"),
                          "done_count", "all_count")


def progress_counts(firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame,
                    model_rates: DataFrame) -> DataFrame:
    """Per model: all, finished, research-saved and structure-saved companies, and panel files."""
    ids = company_ids(firm_years)
    all_count = ids.agg(F.count(F.lit(1)).alias("all_companies")).withColumn("_one", F.lit(1))
    panels = panel_names(panel_files)
    done = (panels.join(ids, "BVD_ID", "left_semi").groupBy("model")
            .agg(F.count(F.lit(1)).alias("done_companies")))
    files = (panel_files.where(F.col("file_name").rlike(PANEL_NAME_PATTERN))
             .select("file_name", F.regexp_extract("file_name", PANEL_NAME_PATTERN, 2).alias("model"))
             .groupBy("model").agg(F.countDistinct("file_name").alias("panel_files")))
    stages = (parse_file_names(response_log).select("BVD_ID", "model", "stage").distinct()
              .join(ids, "BVD_ID", "left_semi")
              .groupBy("model")
              .agg(F.count_if(F.col("stage") == STAGE_RESEARCH).alias("research_saved"),
                   F.count_if(F.col("stage") == STAGE_STRUCTURE).alias("structure_saved")))
    models = model_rates.select("model").distinct().withColumn("_one", F.lit(1))
    out = (models.join(F.broadcast(all_count), "_one").drop("_one")
           .join(done, "model", "left").join(stages, "model", "left").join(files, "model", "left"))
    return out.select("model", "all_companies",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                        ("done_companies", "research_saved", "structure_saved", "panel_files")])


def normalised_requests(refresh_requests: DataFrame, firm_years: DataFrame,
                        default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Refresh requests with ``model``, ``stage`` and a ``reason`` when rejected."""
    stage = F.lower(F.regexp_replace("from_stage", r"^\s+|\s+$", ""))
    known = company_ids(firm_years).select(F.col("BVD_ID").alias("_known_id"), F.lit(True).alias("_known"))
    req = (refresh_requests
           .withColumns({"model": F.coalesce("model", F.lit(default_model)), "stage": stage})
           .join(known, F.col("bvd_id") == F.col("_known_id"), "left").drop("_known_id"))
    reason = (F.when(~F.col("stage").isin(list(STAGES)), F.lit("bad_stage"))
              .when(F.col("_known").isNull(), F.lit("unknown_company")))
    return req.withColumn("reason", reason).drop("_known")


def refresh_companies(refresh_requests: DataFrame, firm_years: DataFrame,
                      default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Per (BVD_ID, model) with a valid request: the earliest stage to redo and what to redo."""
    valid = normalised_requests(refresh_requests, firm_years, default_model).where(F.col("reason").isNull())
    order = (F.when(F.col("stage") == STAGE_RESEARCH, 0)
             .when(F.col("stage") == STAGE_STRUCTURE, 1).otherwise(2))
    grouped = (valid.groupBy(F.col("bvd_id").alias("BVD_ID"), "model")
               .agg(F.min(order).alias("_o"), F.max("requested_at").alias("last_requested_at")))
    stage = (F.when(F.col("_o") == 0, F.lit(STAGE_RESEARCH))
             .when(F.col("_o") == 1, F.lit(STAGE_STRUCTURE)).otherwise(F.lit(STAGE_FORMAT)))
    return grouped.select("BVD_ID", "model", stage.alias("stage"),
                          (F.col("_o") == 0).alias("redo_research"),
                          (F.col("_o") <= 1).alias("redo_structure"),
                          F.lit(True).alias("redo_format"), "last_requested_at")


def rejected_refresh_requests(refresh_requests: DataFrame, firm_years: DataFrame,
                              default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Requests that cannot be honoured, with the reason."""
    return (normalised_requests(refresh_requests, firm_years, default_model)
            .where(F.col("reason").isNotNull())
            .select("request_id", "bvd_id", "model", "from_stage", "requested_at", "reason"))
