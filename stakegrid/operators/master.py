"""The master table: firm-years joined to their named controllers.

The firm register has one row per company and year, the control register
one per company, year and controller.  Their left join on (company, year),
with blank IDs and missing years matching each other, is the context the
model receives for each company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.functions.cleaning import blank_strings_to_null, ownership_span_label, select_rename
from stakegrid.functions.ordering import with_position
from stakegrid.schemas import MASTER_COLUMNS


# Register columns kept for the master, with their canonical names.
FIRM_COLUMNS = {
    "src_row": "firm_src_row", "bvd_id_number": "BVD_ID", "year": "year", "CompanyName": "company_name",
    "name_internat": "company_international_name", "type_of_entity": "type_of_entity",
    "listed_delisted_unlisted": "category_public",
}
CONTROL_COLUMNS = {
    "src_row": "control_src_row", "bvd_id_number": "BVD_ID", "controlling_bvd_id": "parent_BVD_ID",
    "year_of_control": "year", "Orbis_controlling_name": "parent_company_name_orbis",
    "controlling_firm_name": "parent_company_name", "start_year": "parent_company_start_year_ownership",
    "end_year": "parent_company_end_year_ownership",
}


def register_rows(register: DataFrame, companies: DataFrame) -> DataFrame:
    """The rows of a register that belong to ``companies`` (a ``BVD_ID`` column)."""
    return register.join(companies.select("BVD_ID"), F.col("bvd_id_number") == F.col("BVD_ID"), "left_semi")


def firms(firm_years: DataFrame) -> DataFrame:
    """Firm rows with empty strings as null, under the master's column names."""
    return select_rename(blank_strings_to_null(firm_years), FIRM_COLUMNS)


def controllers(control_years: DataFrame) -> DataFrame:
    """Control rows that name a controller, empty strings as null, renamed."""
    named = control_years.where(F.col("Orbis_controlling_name") != F.lit(""))
    return select_rename(blank_strings_to_null(named), CONTROL_COLUMNS)


def build_master(firm_years: DataFrame, control_years: DataFrame) -> DataFrame:
    """Left join of firms to controllers on (BVD_ID, year), null matching null.

    Every firm row appears once per matching controller row, or once with null
    controller columns; repeated input rows stay repeated.
    """
    f = firms(firm_years).alias("f")
    c = controllers(control_years).alias("c")
    cond = (F.col("f.BVD_ID").eqNullSafe(F.col("c.BVD_ID"))
            & F.col("f.year").eqNullSafe(F.col("c.year")))
    joined = f.join(c, cond, "left")
    return joined.select(
        "f.firm_src_row", "c.control_src_row", "f.BVD_ID", "f.year", "f.company_name",
        "f.company_international_name", "f.type_of_entity", "f.category_public",
        "c.parent_BVD_ID", "c.parent_company_name_orbis", "c.parent_company_name",
        "c.parent_company_start_year_ownership", "c.parent_company_end_year_ownership",
    ).select(*MASTER_COLUMNS)


def span_labels(control_years: DataFrame) -> DataFrame:
    """``'start - end'`` label of each control row's ownership spell."""
    return control_years.select("src_row", ownership_span_label(F.col("start_year"), F.col("end_year"))
                                .alias("label"))


def company_slice(master: DataFrame, ids: DataFrame, id_col: str = "bvd_id") -> DataFrame:
    """Master rows of the companies listed in ``ids`` (exact match, each row once)."""
    wanted = ids.select(F.col(id_col).alias("_id"))
    return master.join(wanted, master["BVD_ID"] == wanted["_id"], "left_semi")


def export_order(master: DataFrame) -> DataFrame:
    """Master rows with ``pos``, their 1-based position in export order.

    Order: BVD_ID then year (both ascending, nulls last), then firm_src_row,
    then control_src_row with nulls first.
    """
    order = [F.col("BVD_ID").asc_nulls_last(), F.col("year").asc_nulls_last(),
             F.col("firm_src_row").asc(), F.col("control_src_row").asc_nulls_first()]
    return with_position(master, order, "pos")


def fanout_audit(firm_years: DataFrame, control_years: DataFrame) -> DataFrame:
    """Per (BVD_ID, year) group, how many master rows the controller join produces."""
    f = (firms(firm_years).groupBy("BVD_ID", "year").agg(F.count(F.lit(1)).alias("firm_rows")))
    c = (controllers(control_years).groupBy("BVD_ID", "year")
         .agg(F.count(F.lit(1)).alias("controllers"))
         .withColumnsRenamed({"BVD_ID": "_cid", "year": "_cyear"}))
    cond = f["BVD_ID"].eqNullSafe(c["_cid"]) & f["year"].eqNullSafe(c["_cyear"])
    joined = f.join(c, cond, "left").withColumn("controllers", F.coalesce("controllers", F.lit(0)))
    return joined.select(
        "BVD_ID", "year", "firm_rows", "controllers",
        (F.col("firm_rows") * F.greatest(F.lit(1), F.col("controllers"))).alias("master_rows"))


def company_context_json(master: DataFrame) -> DataFrame:
    """Each company's master rows as one JSON list of context records.

    Records are ordered by (year null last, year, firm_src_row, control_src_row);
    null values are written as JSON null.
    """
    record = F.struct(
        "year", "company_name", "company_international_name", "parent_company_name_orbis",
        "parent_company_start_year_ownership", "parent_company_end_year_ownership",
        ownership_span_label(F.col("parent_company_start_year_ownership"),
                             F.col("parent_company_end_year_ownership"))
        .alias("parent_company_ownership_years"))
    key = F.struct(F.col("year").isNull().alias("k0"), F.col("year").alias("k1"),
                   F.col("firm_src_row").alias("k2"),
                   F.col("control_src_row").alias("k3"))
    grouped = (master.where(F.col("BVD_ID").isNotNull())
               .groupBy("BVD_ID")
               .agg(F.array_sort(F.collect_list(F.struct(key.alias("k"), record.alias("r"))))
                    .alias("_recs")))
    records = F.transform("_recs", lambda x: x["r"])
    return grouped.select("BVD_ID", F.to_json(records, {"ignoreNullFields": "false"}).alias("context"),
                          F.size("_recs").cast("bigint").alias("records"))
