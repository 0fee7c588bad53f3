"""Jobs over the firm and control registers and the name file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakegrid.functions.cleaning import blank_strings_to_null
from stakegrid.operators import graph, master, names, register
from stakegrid.operators.progress import distinct_companies as company_list
from stakegrid.schemas import MASTER_COLUMNS, MASTER_SCHEMA
from stakegrid.session import work_dir
from stakegrid.sources.csv_files import write_csv
from stakegrid.sources.tables import Tables


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The firm register with empty strings as null."""
    return blank_strings_to_null(Tables(spark, folder).firm_years)


def ownership_span_label(spark: SparkSession, folder: str) -> DataFrame:
    """The ``'start - end'`` label of every control row."""
    return master.span_labels(Tables(spark, folder).control_years)


def master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The master table, computed lazily from the registers."""
    t = Tables(spark, folder)
    return master.build_master(t.firm_years, t.control_years)


def build_master(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the master table, store it as Parquet and as headered CSV, and return the stored table."""
    out = out or work_dir(spark, "master")
    master_rows(spark, folder).write.mode("overwrite").parquet(f"{out}/parquet")
    stored = spark.read.schema(MASTER_SCHEMA).parquet(f"{out}/parquet")
    write_csv(stored, f"{out}/csv")
    return stored.select(*MASTER_COLUMNS)


def company_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows of the companies named in refresh requests."""
    return master.company_slice(master_rows(spark, folder), Tables(spark, folder).refresh_requests)


def sort_company_year(spark: SparkSession, folder: str) -> DataFrame:
    """The master table's export order as positions."""
    return master.export_order(master_rows(spark, folder)).select(
        "pos", "firm_src_row", "control_src_row", "BVD_ID", "year")


def master_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the controller join multiplies each company-year's firm rows."""
    t = Tables(spark, folder)
    return master.fanout_audit(t.firm_years, t.control_years)


def company_context_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's master rows as one JSON context document."""
    return master.company_context_json(master_rows(spark, folder))


def distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The register's distinct company IDs."""
    return company_list(Tables(spark, folder).firm_years)


def first_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's earliest register names."""
    return names.first_company_names(Tables(spark, folder).firm_years)


def distinct_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (name, ID) pairs of the name file."""
    return names.distinct_name_pairs(Tables(spark, folder).ownership_names)


def name_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-ID-per-name dictionary."""
    return names.name_id_dictionary(Tables(spark, folder).ownership_names)


def ambiguous_owner_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the name file with several IDs."""
    return names.ambiguous_owner_names(Tables(spark, folder).ownership_names)


def firm_year_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Company-years listed more than once."""
    return register.firm_year_conflicts(Tables(spark, folder).firm_years)


def company_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of unchanged legal name."""
    return register.company_name_history(Tables(spark, folder).firm_years)


def control_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive control years per company and controller."""
    return register.control_spells(Tables(spark, folder).control_years)


def ownership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which a company's controllers changed."""
    return register.ownership_changes(Tables(spark, folder).control_years)


def controller_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Companies per controller and year, ranked within the year."""
    return register.controller_portfolio(Tables(spark, folder).control_years)


def approx_distinct_controllers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct controllers and companies per year."""
    return register.approx_distinct_controllers(Tables(spark, folder).control_years)


def approx_owner_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Controller names on at least one percent of control rows."""
    return register.frequent_controller_names(Tables(spark, folder).control_years)


def ultimate_owner_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Ultimate owners per company and year from the control register's links."""
    return graph.ultimate_owner_chains(Tables(spark, folder).control_years)


def business_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Business groups per year: connected components of control links."""
    return graph.business_groups(Tables(spark, folder).control_years)

