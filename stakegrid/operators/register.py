"""Analyses of the two registers: conflicts, name history, control spells and changes.

Windows here are partitioned by company (or company and controller), whose
groups are bounded by the years of the register, never by a hot controller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.functions.ordering import dense_rank_desc


def control_edges(control_years: DataFrame) -> DataFrame:
    """(company, controller, year) rows with both IDs non-empty and a known year."""
    return (control_years
            .where((F.col("bvd_id_number") != F.lit("")) & (F.col("controlling_bvd_id") != F.lit(""))
                   & F.col("bvd_id_number").isNotNull() & F.col("controlling_bvd_id").isNotNull()
                   & F.col("year_of_control").isNotNull())
            .select(F.col("bvd_id_number").alias("BVD_ID"),
                    F.col("controlling_bvd_id").alias("parent_BVD_ID"),
                    F.col("year_of_control").alias("year")))


def firm_year_conflicts(firm_years: DataFrame) -> DataFrame:
    """Company-years listed more than once, with distinct names and exact repeats."""
    rest = [c for c in firm_years.columns if c != "src_row"]
    keyed = firm_years.where((F.col("bvd_id_number") != F.lit("")) & F.col("year").isNotNull())
    return (keyed.groupBy(F.col("bvd_id_number").alias("BVD_ID"), "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("CompanyName").alias("distinct_names"),
                 F.countDistinct(F.struct(*rest)).alias("_distinct_rows"))
            .where(F.col("rows") >= 2)
            .select("BVD_ID", "year", "rows", "distinct_names",
                    (F.col("rows") - F.col("_distinct_rows")).alias("repeats")))


def company_name_history(firm_years: DataFrame) -> DataFrame:
    """Spells of unchanged legal name per company, walking its register years."""
    named = firm_years.where((F.col("bvd_id_number") != F.lit("")) & F.col("year").isNotNull()
                             & (F.col("CompanyName") != F.lit("")))
    yearly = (named.groupBy(F.col("bvd_id_number").alias("BVD_ID"), "year")
              .agg(F.min_by("CompanyName", "src_row").alias("name")))
    w = Window.partitionBy("BVD_ID").orderBy("year")
    changes = yearly.withColumn(
        "_new", F.coalesce(F.lag("name").over(w) != F.col("name"), F.lit(True)).cast("int"))
    spells = changes.withColumn("spell_no", F.sum("_new").over(w).cast("bigint"))
    return (spells.groupBy("BVD_ID", "spell_no")
            .agg(F.min("name").alias("name"), F.min("year").alias("from_year"),
                 F.max("year").alias("to_year"), F.count(F.lit(1)).alias("years")))


def control_spells(control_years: DataFrame) -> DataFrame:
    """Maximal runs of consecutive years per (company, controller)."""
    years = control_edges(control_years).distinct()
    w = Window.partitionBy("BVD_ID", "parent_BVD_ID").orderBy("year")
    islands = years.withColumn("_island", F.col("year") - F.row_number().over(w))
    return (islands.groupBy("BVD_ID", "parent_BVD_ID", "_island")
            .agg(F.min("year").alias("from_year"), F.max("year").alias("to_year"),
                 F.count(F.lit(1)).alias("years"))
            .drop("_island"))


def ownership_changes(control_years: DataFrame) -> DataFrame:
    """Years in which a company's set of controllers differs from its previous present year."""
    rows = control_years.where((F.col("bvd_id_number") != F.lit("")) & F.col("bvd_id_number").isNotNull()
                               & F.col("year_of_control").isNotNull())
    controller = F.when(F.col("controlling_bvd_id") != F.lit(""), F.col("controlling_bvd_id"))
    sets = (rows.groupBy(F.col("bvd_id_number").alias("BVD_ID"), F.col("year_of_control").alias("year"))
            .agg(F.array_sort(F.collect_set(controller)).alias("ids")))
    w = Window.partitionBy("BVD_ID").orderBy("year")
    paired = sets.withColumns({"prev_year": F.lag("year").over(w), "_prev": F.lag("ids").over(w)})
    changed = paired.where(F.col("prev_year").isNotNull() & (F.col("ids") != F.col("_prev")))
    return changed.select("BVD_ID", "year", "prev_year",
                          F.array_sort(F.array_except("ids", "_prev")).alias("added"),
                          F.array_sort(F.array_except("_prev", "ids")).alias("removed"))


def controller_portfolio(control_years: DataFrame) -> DataFrame:
    """Distinct companies per controller and year, ranked densely within the year."""
    edges = control_edges(control_years)
    counts = (edges.groupBy("parent_BVD_ID", "year")
              .agg(F.countDistinct("BVD_ID").alias("companies")))
    return dense_rank_desc(counts, ["year"], "companies", "year_rank")


def approx_distinct_controllers(control_years: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, estimated distinct controllers and controlled companies (HyperLogLog++)."""
    rows = control_years.where(F.col("year_of_control").isNotNull())
    controller = F.when(F.col("controlling_bvd_id") != F.lit(""), F.col("controlling_bvd_id"))
    company = F.when(F.col("bvd_id_number") != F.lit(""), F.col("bvd_id_number"))
    return (rows.groupBy(F.col("year_of_control").alias("year"))
            .agg(F.approx_count_distinct(controller, rsd).alias("controllers"),
                 F.approx_count_distinct(company, rsd).alias("companies")))


def frequent_controller_names(control_years: DataFrame, share: float = 0.01) -> DataFrame:
    """Controller names on at least ``share`` of the named control rows, with their row counts.

    Counts are combined map-side before the shuffle, so even a name on a
    third of all rows costs one partial count per task.
    """
    named = control_years.where(F.col("Orbis_controlling_name") != F.lit(""))
    counts = named.groupBy(F.col("Orbis_controlling_name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    total = named.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    # ``total`` is a single row, so broadcasting it is bounded.
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("rows") >= F.col("_n") * F.lit(share)).select("name", "rows"))
