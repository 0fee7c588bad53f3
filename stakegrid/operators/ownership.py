"""Who owned each company in each year: the combined panel, changes of hands, and agreement of two models.

Panels here are formatted panels (see ``operators.panel``).  Repeated rows never matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.operators.progress import company_ids
from stakegrid.schemas import PANEL_FIRST_YEAR, PANEL_LAST_YEAR, PREFERRED_COUNTRY


def _owners(rows: DataFrame, company: str, year: str, name: str, owner_id: str, origin: str) -> DataFrame:
    """One row per company, year and distinct owner name, with the smallest ID given for it."""
    named = rows.select(F.col(company).alias("BVD_ID"), F.col(year).alias("year"), F.trim(name).alias("owner_name"),
                        F.nullif(F.col(owner_id), F.lit("")).alias("_id"))
    return (named.where((F.col("owner_name") != "") & F.col("year").between(PANEL_FIRST_YEAR, PANEL_LAST_YEAR))
            .groupBy("BVD_ID", "year", "owner_name").agg(F.min("_id").alias("owner_BVD_ID"))
            .withColumn("origin", F.lit(origin)))


def complete_owner_panel(firm_years: DataFrame, control_years: DataFrame, panel: DataFrame) -> DataFrame:
    """The direct owners of every register company in every panel year.

    The control register decides wherever it names an owner of the company in that year; only
    elsewhere do the parents of ``panel`` count.  A year without any owner keeps one row.
    """
    register = _owners(control_years, "bvd_id_number", "year_of_control", "Orbis_controlling_name",
                       "controlling_bvd_id", "register")
    found = _owners(panel, "BVD_ID", "year", "parent_company_name_orbis", "parent_BVD_ID", "model")
    owners = register.unionByName(found.join(register.select("BVD_ID", "year"), ["BVD_ID", "year"], "left_anti"))
    years = F.sequence(F.lit(PANEL_FIRST_YEAR).cast("long"), F.lit(PANEL_LAST_YEAR).cast("long"))
    every_year = company_ids(firm_years).withColumn("year", F.explode(years))
    return every_year.join(owners, ["BVD_ID", "year"], "left").select(
        "BVD_ID", "year", "owner_name", "owner_BVD_ID", "origin")


def yearly_states(panel: DataFrame, home: str = PREFERRED_COUNTRY) -> DataFrame:
    """Per company and year, whether ultimate ownership is ``home``, ``foreign`` or ``none``, and the owners.

    One owner from the home country makes it ``home``.  Years before the establishment year, and
    years whose owners have no known country, are left out.
    """
    rows = panel.where(F.col("year").isNotNull() & ~F.coalesce(F.col("year") < F.col("establishment_year"), F.lit(False)))
    grouped = rows.groupBy("BVD_ID", "year").agg(
        F.coalesce(F.bool_or(F.col("GUO_country") == home), F.lit(False)).alias("_home"),
        F.count("GUO_country").alias("_countries"), F.array_sort(F.collect_set("GUO")).alias("owners"))
    state = (F.when(F.col("_home"), "home").when(F.col("_countries") > 0, "foreign")
             .when(F.size("owners") == 0, "none"))
    return grouped.select("BVD_ID", "year", state.alias("state"), "owners").where("state is not null")


def ownership_takeovers(panel: DataFrame, home: str = PREFERRED_COUNTRY) -> DataFrame:
    """The years in which a company passed between home hands, foreign hands and no owner.

    Each year is compared with the last one before it that is known, however long ago.
    """
    before = F.lag(F.struct("year", "state", "owners")).over(Window.partitionBy("BVD_ID").orderBy("year"))
    walked = yearly_states(panel, home).withColumn("before", before)
    return walked.where(F.col("state") != F.col("before.state")).select(
        "BVD_ID", "year", F.col("before.year").alias("prev_year"), F.col("before.state").alias("from_state"),
        F.col("state").alias("to_state"), F.col("before.owners").alias("owners_before"),
        F.col("owners").alias("owners_after"))


def model_agreement(panel: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Parents and ultimate owners that two models give for each company-year which both have.

    An owner is its company ID or, without one, its name.  Lists are sorted; two empty lists agree.
    """
    def owners(model: str, owner_id: str, name: str) -> F.Column:
        return F.array_sort(F.collect_set(F.when(F.col("model") == model, F.coalesce(owner_id, name))))

    both = panel.where(F.col("model").isin(model_a, model_b) & F.col("year").isNotNull())
    grouped = both.groupBy("BVD_ID", "year").agg(
        F.bool_or(F.col("model") == model_a).alias("_in_a"), F.bool_or(F.col("model") == model_b).alias("_in_b"),
        owners(model_a, "parent_BVD_ID", "parent_company_name_orbis").alias("parents_a"),
        owners(model_b, "parent_BVD_ID", "parent_company_name_orbis").alias("parents_b"),
        owners(model_a, "GUO_BVD_ID", "GUO").alias("guos_a"), owners(model_b, "GUO_BVD_ID", "GUO").alias("guos_b"))
    return grouped.where("_in_a and _in_b").select(
        "BVD_ID", "year", "parents_a", "parents_b", (F.col("parents_a") == F.col("parents_b")).alias("parents_agree"),
        "guos_a", "guos_b", (F.col("guos_a") == F.col("guos_b")).alias("guos_agree"))
