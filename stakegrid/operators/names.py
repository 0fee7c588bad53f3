"""Company names and the name-to-ID dictionary.

Owner names arrive from the model as text; they are resolved to company IDs
by exact lookup in a dictionary built from the name file.  The dictionary
holds one ID per name, so a lookup join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.functions.cleaning import blank_strings_to_null

LIST_COMPANY = "company"
LIST_CONTROLLER = "controller"


def name_pairs(ownership_names: DataFrame) -> DataFrame:
    """Company and controller (name, ID) pairs of the name file, with the row they come from.

    Empty strings count as missing, and pairs with a missing member are dropped.
    """
    clean = blank_strings_to_null(ownership_names)
    company = clean.select(F.lit(LIST_COMPANY).alias("list"), F.col("CompanyName").alias("name"),
                           F.col("bvd_id_number").alias("id"), "src_row")
    controller = clean.select(F.lit(LIST_CONTROLLER).alias("list"),
                              F.col("Orbis_controlling_name").alias("name"),
                              F.col("controlling_bvd_id").alias("id"), "src_row")
    return company.unionByName(controller).na.drop(subset=["name", "id"])


def distinct_name_pairs(ownership_names: DataFrame) -> DataFrame:
    """One row per distinct pair per list, with its first row and number of rows."""
    return (name_pairs(ownership_names)
            .groupBy("list", "name", "id")
            .agg(F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("occurrences")))


def name_id_dictionary(ownership_names: DataFrame) -> DataFrame:
    """One ID per name.

    Within a list the pair that first occurs latest wins (IDs ``A, B, A`` in row
    order give ``B``); a controller entry beats a company entry of the same name.
    """
    pairs = distinct_name_pairs(ownership_names)
    rank = F.struct((F.col("list") == LIST_CONTROLLER).alias("controller"), F.col("first_src_row"))
    return (pairs.groupBy("name")
            .agg(F.max_by(F.struct("id", "list"), rank).alias("_w"))
            .select("name", F.col("_w.id").alias("id"), F.col("_w.list").alias("source")))


def first_company_names(firm_years: DataFrame) -> DataFrame:
    """Each company's earliest register name and international name.

    "Earliest" is the first row by (year null last, year, src_row); its values
    are taken even when null, although later rows may carry a name.
    """
    clean = blank_strings_to_null(firm_years, ["bvd_id_number", "CompanyName", "name_internat"])
    order = F.struct(F.col("year").isNull(), F.col("year"), F.col("src_row"))
    return (clean.where(F.col("bvd_id_number").isNotNull())
            .groupBy(F.col("bvd_id_number").alias("BVD_ID"))
            .agg(F.min_by(F.struct("CompanyName", "name_internat"), order).alias("_f"))
            .select("BVD_ID", F.col("_f.CompanyName").alias("company_name"),
                    F.col("_f.name_internat").alias("company_international_name")))


def ambiguous_owner_names(ownership_names: DataFrame) -> DataFrame:
    """Names pointing to two or more distinct IDs, with the ID the dictionary picks."""
    ids = (distinct_name_pairs(ownership_names).groupBy("name")
           .agg(F.array_sort(F.collect_set("id")).alias("ids"))
           .where(F.size("ids") >= 2))
    chosen = name_id_dictionary(ownership_names).select("name", F.col("id").alias("chosen"))
    return ids.join(chosen, "name")
