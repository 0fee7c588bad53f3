"""Risk that a company's structured reply will be rejected, learned from past rejections.

Labels come from the newest structured replies already stored (rejected or
usable); features come from the registers only, so pending companies that
have no reply yet can be scored before any call is paid for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.operators.quality import with_failure_reason
from stakegrid.operators.replies import latest_bodies
from stakegrid.schemas import STAGE_STRUCTURE

FEATURES = ["f_firm_rows", "f_years", "f_name_len", "f_names", "f_blank_intl", "f_star_id",
            "f_control_rows", "f_controllers", "f_blank_controller", "f_conflicts"]


def company_features(firm_years: DataFrame, control_years: DataFrame) -> DataFrame:
    """Per company, register features known before any call."""
    firms = (firm_years.where(F.col("bvd_id_number") != F.lit(""))
             .groupBy(F.col("bvd_id_number").alias("BVD_ID"))
             .agg(F.count(F.lit(1)).cast("double").alias("f_firm_rows"),
                  F.countDistinct("year").cast("double").alias("f_years"),
                  F.avg(F.length("CompanyName")).alias("f_name_len"),
                  F.countDistinct("CompanyName").cast("double").alias("f_names"),
                  F.avg((F.col("name_internat") == F.lit("")).cast("double")).alias("f_blank_intl"),
                  (F.count(F.lit(1)) - F.countDistinct("year")).cast("double").alias("f_conflicts"))
             .withColumn("f_star_id", F.col("BVD_ID").contains("*").cast("double")))
    control = (control_years.where(F.col("bvd_id_number") != F.lit(""))
               .groupBy(F.col("bvd_id_number").alias("BVD_ID"))
               .agg(F.count(F.lit(1)).cast("double").alias("f_control_rows"),
                    F.countDistinct("controlling_bvd_id").cast("double").alias("f_controllers"),
                    F.avg((F.col("controlling_bvd_id") == F.lit("")).cast("double")).alias("f_blank_controller")))
    joined = firms.join(control, "BVD_ID", "left")
    return joined.fillna(0.0, subset=["f_control_rows", "f_controllers", "f_blank_controller"])


def rejection_labels(response_log: DataFrame) -> DataFrame:
    """Per (BVD_ID, model) with a newest structured reply: 1.0 when it was rejected."""
    judged = with_failure_reason(latest_bodies(response_log, STAGE_STRUCTURE))
    return judged.select("BVD_ID", "model", F.col("reason").isNotNull().cast("double").alias("label"))


def fit_risk_model(labelled: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01),
    ]).fit(labelled)


def score(model, rows: DataFrame, out: str = "risk") -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(rows)
    return scored.withColumn(out, F.get(vector_to_array("probability"), 1)).drop(
        "raw", "features", "rawPrediction", "probability", "prediction")
