"""What the calls still to be made will cost, and which of them fit a budget."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.functions.ordering import with_running_total
from stakegrid.operators.costs import call_cost
from stakegrid.operators.progress import company_ids, done_companies
from stakegrid.operators.retries import accepted_replies, call_failures, rejected_replies
from stakegrid.schemas import STAGE_RESEARCH, STAGE_STRUCTURE
from stakegrid.session import materialize

# In the order in which a company passes through them.
CALL_STAGES = (STAGE_RESEARCH, STAGE_STRUCTURE)


class ModelProgress:
    """One model's replies, judged once, and the calls that unfinished companies still need."""

    def __init__(self, firm_years: DataFrame, response_log: DataFrame, panel_files: DataFrame, model: str):
        self.model = model
        name = F.col("file_name")
        self.log = response_log.where(name.endswith(f"_{model}_{STAGE_RESEARCH}.json")
                                      | name.endswith(f"_{model}_{STAGE_STRUCTURE}.json"))
        # Judging parses every text, and several steps need the verdicts.
        self.rejected = materialize(rejected_replies(self.log), "rejected-replies")
        self.accepted = materialize(accepted_replies(self.log, self.rejected), "accepted-replies")
        self.unfinished = company_ids(firm_years).join(done_companies(panel_files, model), "BVD_ID", "left_anti")

    def open_stages(self) -> DataFrame:
        """Every unfinished company with the ``stages`` to call, in order; none if only formatting is left.

        Without usable research the structured reply has to be made anew, too.
        """
        usable = self.accepted.groupBy("BVD_ID").agg(
            *[F.bool_or(F.col("stage") == stage).alias(stage) for stage in CALL_STAGES])
        no_research, no_table = (~F.coalesce(stage, F.lit(False)) for stage in CALL_STAGES)
        stages = F.array(F.when(no_research, STAGE_RESEARCH), F.when(no_research | no_table, STAGE_STRUCTURE))
        return self.unfinished.join(usable, "BVD_ID", "left").select(
            "BVD_ID", F.filter(stages, lambda stage: stage.isNotNull()).alias("stages"))


def remaining_cost(progress: ModelProgress, model_rates: DataFrame) -> DataFrame:
    """Per stage, what a usable reply has cost so far and what the missing ones should cost.

    All that was spent is spread over the usable replies, so that failed and repeated calls
    are in the price.  It is null for a model without a price or without a usable reply.
    """
    stages = progress.log.sparkSession.createDataFrame([(stage,) for stage in CALL_STAGES], "stage string")
    accepted = progress.accepted.groupBy("stage").agg(F.count("*").alias("accepted"))
    spent = call_cost(progress.log, model_rates).groupBy("stage").agg(F.sum("cost_nano").alias("spent"))
    missing = (progress.open_stages().select(F.explode("stages").alias("stage"))
               .groupBy("stage").agg(F.count("*").alias("missing")))
    priced = model_rates.agg(F.bool_or(F.col("model") == progress.model).alias("priced")).first().priced
    known = stages.join(accepted, "stage", "left").join(spent, "stage", "left").join(missing, "stage", "left")
    known = known.select("stage", F.coalesce("accepted", F.lit(0)).alias("accepted"),
                         F.when(F.lit(bool(priced)), F.coalesce("spent", F.lit(0))).alias("spent_nano"),
                         F.coalesce("missing", F.lit(0)).alias("missing"))
    price = F.when(F.col("accepted") > 0, F.col("spent_nano") / F.col("accepted")).cast("double")
    return known.withColumn("cost_per_reply", price).select(
        "stage", "accepted", "spent_nano", "cost_per_reply", "missing",
        (F.col("missing") * F.col("cost_per_reply")).alias("expected_nano"))


def budget_run_plan(progress: ModelProgress, model_rates: DataFrame, call_log: DataFrame,
                    budget_nano: int, attempts: int) -> DataFrame:
    """What the next run does with each unfinished company.

    ``decision`` is ``format`` where every reply is there, ``given_up`` after ``attempts`` failures
    at the stage that comes next, ``unpriced`` without a known price, and else ``call`` or ``later``:
    companies are called in order of their failures, then of their IDs, as long as the running
    total of their expected cost stays within ``budget_nano``.
    """
    # Two rows, one for each stage.
    prices = {row.stage: row.cost_per_reply for row in remaining_cost(progress, model_rates).collect()}
    nano = {stage: F.lit(None if price is None else math.ceil(price)).cast("long") for stage, price in prices.items()}
    failures = call_failures(progress.rejected, call_log).where(F.col("model") == progress.model)
    companies = progress.open_stages().withColumn("_next", F.get("stages", 0)).join(
        failures.select("BVD_ID", F.col("stage").alias("_next"), "failures"), ["BVD_ID", "_next"], "left")
    cost = sum((F.when(F.array_contains("stages", stage), price).otherwise(F.lit(0)) for stage, price in nano.items()),
               F.lit(0).cast("long"))
    companies = companies.withColumns({"failures": F.coalesce("failures", F.lit(0).cast("long")), "expected_nano": cost})
    settled = (F.when(F.col("_next").isNull(), "format").when(F.col("failures") >= attempts, "given_up")
               .when(F.col("expected_nano").isNull(), "unpriced"))
    # Stored, as the companies to call are ranked apart from the others.
    companies = materialize(companies.withColumn("decision", settled).drop("_next"), "open-companies")
    ranked = with_running_total(companies.where("decision is null"), [F.col("failures").asc(), F.col("BVD_ID").asc()],
                                "expected_nano", "total_nano")
    called = ranked.withColumn("decision", F.when(F.col("total_nano") <= budget_nano, "call").otherwise("later"))
    others = companies.where("decision is not null").withColumn("total_nano", F.lit(None).cast("long"))
    return called.unionByName(others).select("BVD_ID", "stages", "failures", "expected_nano", "decision", "total_nano")

