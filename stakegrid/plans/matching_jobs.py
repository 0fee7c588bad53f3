"""Jobs that match unresolved owner names and score the risk of rejected replies."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.operators import matching, risk
from stakegrid.operators.analysis import unresolved_owner_names
from stakegrid.operators.names import name_id_dictionary
from stakegrid.operators.progress import pending_companies
from stakegrid.plans.reply_jobs import formatted_panel
from stakegrid.schemas import DEFAULT_MODEL
from stakegrid.session import materialize
from stakegrid.sources.tables import Tables


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    # Used by several branches below: stored once, which also cuts lineage.
    return materialize(formatted_panel(spark, folder), "panel")


def _unresolved(panel: DataFrame) -> DataFrame:
    return unresolved_owner_names(panel).select("name").distinct()


def name_match_candidates(spark: SparkSession, folder: str, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Dictionary names whose token sets closely match names the panels could not resolve."""
    t = Tables(spark, folder)
    pairs = matching.similar_pairs(_unresolved(_panel(spark, folder)), name_id_dictionary(t.ownership_names),
                                   threshold)
    return pairs.select("name", "candidate", "candidate_id", "similarity")


def resolved_owner_names(panel: DataFrame) -> DataFrame:
    """Owner names of the panels that resolved exactly, with their IDs."""
    parent = panel.select(F.col("parent_company_name_orbis").alias("name"), F.col("parent_BVD_ID").alias("id"))
    guo = panel.select(F.col("GUO").alias("name"), F.col("GUO_BVD_ID").alias("id"))
    return parent.unionByName(guo).na.drop().distinct()


def learned_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve unresolved owner names with a matcher learned from the exactly resolved ones."""
    t = Tables(spark, folder)
    panel = _panel(spark, folder)
    dictionary = materialize(name_id_dictionary(t.ownership_names), "dictionary")
    resolutions, _ = matching.learned_resolution(_unresolved(panel), resolved_owner_names(panel), dictionary)
    return resolutions


def reply_failure_risk(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Risk, per pending company of ``model``, that its structured reply will be rejected."""
    t = Tables(spark, folder)
    features = materialize(risk.company_features(t.firm_years, t.control_years), "risk-features")
    # Stored, because every pass of the fit reads the labels and they come from parsed replies.
    labelled = materialize(risk.rejection_labels(t.response_log).join(features, "BVD_ID"), "risk-labels")
    fitted = risk.fit_risk_model(labelled)
    pending = (pending_companies(t.firm_years, t.response_log, t.panel_files, model)
               .where(~F.col("done")).select("BVD_ID", "model", "has_research", "has_structure"))
    return risk.score(fitted, pending.join(features, "BVD_ID")).select(
        "BVD_ID", "model", "has_research", "has_structure", "risk")
