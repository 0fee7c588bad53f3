"""Analyses of formatted and consolidated panels, and their agreement with the registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.functions.cleaning import blank_to_null
from stakegrid.schemas import PANEL_FIRST_YEAR, PANEL_LAST_YEAR


def _empty_ids() -> F.Column:
    return F.array().cast("array<string>")


def coverage_by_year(panel: DataFrame) -> DataFrame:
    """Per year: companies covered, with a parent, with a joint venture, and the parent share."""
    rows = panel.where(F.col("BVD_ID").isNotNull() & F.col("year").isNotNull())
    per_company = (rows.groupBy("year", "BVD_ID")
                   .agg(F.max(F.col("parent_company_name_orbis").isNotNull()).alias("_parent"),
                        F.max(F.coalesce(F.col("JV") == 1, F.lit(False))).alias("_jv")))
    out = (per_company.groupBy("year")
           .agg(F.count(F.lit(1)).alias("companies"), F.count_if("_parent").alias("with_parent"),
                F.count_if("_jv").alias("jv_companies")))
    return out.withColumn("share_with_parent", F.col("with_parent") / F.col("companies"))


def guo_country_mix(panel: DataFrame) -> DataFrame:
    """Rows and distinct companies per year and ultimate-owner country."""
    rows = panel.where(F.col("year").isNotNull() & F.col("GUO_country").isNotNull())
    return (rows.groupBy("year", "GUO_country")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("BVD_ID").alias("companies")))


def panel_year_gaps(panel: DataFrame) -> DataFrame:
    """Per company: distinct panel years, the panel years missing, rows outside the range."""
    rows = panel.where(F.col("BVD_ID").isNotNull())
    in_range = F.col("year").between(PANEL_FIRST_YEAR, PANEL_LAST_YEAR)
    per = (rows.groupBy("BVD_ID")
           .agg(F.collect_set(F.when(in_range, F.col("year"))).alias("_years"),
                F.count_if(F.col("year").isNull() | ~in_range).alias("extra_rows")))
    wanted = F.sequence(F.lit(PANEL_FIRST_YEAR).cast("bigint"), F.lit(PANEL_LAST_YEAR).cast("bigint"))
    return per.select("BVD_ID", F.size("_years").cast("bigint").alias("distinct_years"),
                      F.filter(wanted, lambda y: ~F.array_contains("_years", y)).alias("missing_years"),
                      "extra_rows")


def top_guo_owners(panel: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` ultimate owners of the most companies, ranked 1..n (ties by name)."""
    rows = panel.where(F.col("GUO").isNotNull())
    owners = (rows.groupBy("GUO")
              .agg(F.countDistinct("BVD_ID").alias("companies"),
                   F.countDistinct(F.struct("BVD_ID", "year")).alias("company_years")))
    top = owners.orderBy(F.col("companies").desc(), F.col("GUO").asc()).limit(n)
    # ``n`` rows remain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("companies").desc(), F.col("GUO").asc()))
    return top.withColumn("rank", rank.cast("bigint"))


def unresolved_owner_names(panel: DataFrame) -> DataFrame:
    """Parent and ultimate-owner names that found no ID, with rows and companies."""
    parent = panel.where(F.col("parent_company_name_orbis").isNotNull() & F.col("parent_BVD_ID").isNull()) \
        .select(F.lit("parent").alias("role"), F.col("parent_company_name_orbis").alias("name"), "BVD_ID")
    guo = panel.where(F.col("GUO").isNotNull() & F.col("GUO_BVD_ID").isNull()) \
        .select(F.lit("guo").alias("role"), F.col("GUO").alias("name"), "BVD_ID")
    return (parent.unionByName(guo).groupBy("role", "name")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("BVD_ID").alias("companies")))


def register_controllers(control_years: DataFrame) -> DataFrame:
    """Per (company, year): the sorted distinct non-empty controller IDs of the register."""
    rows = control_years.where(F.col("year_of_control").isNotNull())
    controller = F.when(F.col("controlling_bvd_id") != F.lit(""), F.col("controlling_bvd_id"))
    return (rows.groupBy(F.col("bvd_id_number").alias("BVD_ID"), F.col("year_of_control").alias("year"))
            .agg(F.array_sort(F.collect_set(controller)).alias("register_ids")))


def panel_ids_by_year(panel: DataFrame, id_col: str, out: str) -> DataFrame:
    rows = panel.where(F.col("year").isNotNull())
    return rows.groupBy("BVD_ID", "year").agg(F.array_sort(F.collect_set(id_col)).alias(out))


def panel_register_agreement(panel: DataFrame, control_years: DataFrame) -> DataFrame:
    """Per company-year: parent IDs in the panel against the register's controllers."""
    model = panel_ids_by_year(panel, "parent_BVD_ID", "model_ids")
    joined = model.join(register_controllers(control_years), ["BVD_ID", "year"], "left")
    return joined.select("BVD_ID", "year", "model_ids",
                         F.coalesce("register_ids", _empty_ids()).alias("register_ids")) \
        .withColumn("agree", F.col("model_ids") == F.col("register_ids"))


def guo_register_check(panel: DataFrame, chains: DataFrame) -> DataFrame:
    """Per company-year: the panel's ultimate-owner IDs against those derived from the register."""
    model = panel_ids_by_year(panel, "GUO_BVD_ID", "model_guo_ids")
    reg = chains.select("BVD_ID", "year", F.col("ultimate_ids").alias("register_ids"))
    joined = model.join(reg, ["BVD_ID", "year"], "left").withColumn(
        "register_ids", F.coalesce("register_ids", _empty_ids()))
    return joined.select("BVD_ID", "year", "model_guo_ids", "register_ids",
                         (F.col("model_guo_ids") == F.col("register_ids")).alias("agree"),
                         F.arrays_overlap("model_guo_ids", "register_ids").alias("overlap"))


def panel_register_enrich(panel: DataFrame, firm_years: DataFrame) -> DataFrame:
    """Panel rows with the register's entity type, listing status and size of the same company-year."""
    attrs = (firm_years.groupBy(F.col("bvd_id_number").alias("_id"), F.col("year").alias("_year"))
             .agg(F.min_by(F.struct("type_of_entity", "listed_delisted_unlisted", "size_category"),
                           "src_row").alias("_a")))
    joined = panel.join(attrs, (panel["BVD_ID"] == attrs["_id"]) & (panel["year"] == attrs["_year"]), "left")
    return joined.select(*panel.columns,
                         blank_to_null(F.col("_a.type_of_entity")).alias("type_of_entity"),
                         blank_to_null(F.col("_a.listed_delisted_unlisted")).alias("category_public"),
                         blank_to_null(F.col("_a.size_category")).alias("category_size"))
