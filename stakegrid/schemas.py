"""Declared schemas, column lists and the fixed vocabularies of the panel.

Every table is read with a declared schema so that no job depends on type
inference, and every constant that must match the established panel format
(placeholder tokens, country aliases, column order, year range) lives here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Register and log tables, as they are stored.
FIRM_YEARS = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("bvd_id_number", T.StringType()),
    T.StructField("old_bvdidnumber", T.StringType()),
    T.StructField("CompanyCode", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("CompanyName", T.StringType()),
    T.StructField("name_internat", T.StringType()),
    T.StructField("type_of_entity", T.StringType()),
    T.StructField("size_category", T.StringType()),
    T.StructField("listed_delisted_unlisted", T.StringType()),
])

CONTROL_YEARS = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("bvd_id_number", T.StringType()),
    T.StructField("controlling_bvd_id", T.StringType()),
    T.StructField("year_of_control", T.LongType()),
    T.StructField("Orbis_controlling_name", T.StringType()),
    T.StructField("controlling_firm_name", T.StringType()),
    T.StructField("start_year", T.LongType()),
    T.StructField("end_year", T.LongType()),
])

OWNERSHIP_NAMES = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("bvd_id_number", T.StringType()),
    T.StructField("CompanyName", T.StringType()),
    T.StructField("controlling_bvd_id", T.StringType()),
    T.StructField("Orbis_controlling_name", T.StringType()),
])

RESPONSE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PANEL_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REFRESHED_PANELS = T.StructType([
    *PANEL_FILES.fields,
    T.StructField("run_id", T.StringType()),
    T.StructField("model_version", T.StringType()),
])

REFRESH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("bvd_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("from_stage", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

MODEL_RATES = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("input_rate", T.LongType()),
    T.StructField("cached_rate", T.LongType()),
    T.StructField("output_rate", T.LongType()),
])

CALL_LOG = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("bvd_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("prompt_hash", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("company_international_name", T.StringType()),
    T.StructField("research_log_id", T.LongType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("error", T.StringType()),
])

TABLE_SCHEMAS = {
    "firm_years": FIRM_YEARS,
    "control_years": CONTROL_YEARS,
    "ownership_names": OWNERSHIP_NAMES,
    "response_log": RESPONSE_LOG,
    "panel_files": PANEL_FILES,
    "refreshed_panels": REFRESHED_PANELS,
    "refresh_requests": REFRESH_REQUESTS,
    "model_rates": MODEL_RATES,
    "call_log": CALL_LOG,
}

# The model used when a request or a run names none.
DEFAULT_MODEL = "gpt-5"
# The model that is compared with it by default.
CHEAPER_MODEL = "gpt-5-mini"

# What one run may spend on calls (50 dollars), and the failures after which a company is given up.
RUN_BUDGET_NANO = 50_000_000_000
MOST_ATTEMPTS = 3

# Reply stages, in the order a company passes through them.
STAGE_RESEARCH = "websearch"
STAGE_STRUCTURE = "json"
STAGE_FORMAT = "format"
STAGES = (STAGE_RESEARCH, STAGE_STRUCTURE, STAGE_FORMAT)

# Years every panel is asked to cover.
PANEL_FIRST_YEAR = 1995
PANEL_LAST_YEAR = 2015

# Country whose ultimate owner is preferred for a company-year.
PREFERRED_COUNTRY = "India"

# The eleven columns a structured reply must carry, in the requested order.
REPLY_COLUMNS = (
    "year", "company_name", "company_international_name", "establishment_year",
    "parent_company_name_orbis", "parent_company_country", "JV", "GUO",
    "GUO_country", "parent_company_ownership_years", "sources",
)

# The ten fields a research request asks for, per year.
RESEARCH_FIELDS = (
    "company_name", "company_international_name", "establishment_year",
    "parent_company_name_orbis", "parent_company_ownership_years",
    "parent_company_country", "JV", "GUO", "GUO_country", "sources",
)

# Reply cells that may hold several owners and are expanded in step.
OWNER_CELLS = (
    "parent_company_name_orbis", "parent_company_country", "GUO", "GUO_country",
    "parent_company_ownership_years",
)

# Reply cells cast to nullable integers.
INTEGER_CELLS = ("year", "establishment_year", "JV")

# The seventeen panel columns, in export order.
PANEL_COLUMNS = (
    "BVD_ID", "year", "establishment_year", "company_name_orbis", "company_name",
    "company_international_name", "parent_company_name_orbis", "parent_BVD_ID",
    "parent_company_ownership_years", "parent_company_country", "JV", "GUO",
    "GUO_BVD_ID", "GUO_country", "GUO_fav_India", "GUO_fav_India_BVD_ID", "sources",
)
PANEL_LONG_COLUMNS = ("year", "establishment_year", "JV")

PANEL_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in PANEL_LONG_COLUMNS else T.StringType())
    for c in PANEL_COLUMNS
])

# Columns kept when a row lies before the company's establishment year.
MASK_KEEP = ("BVD_ID", "year", "establishment_year", "sources")

# Placeholder strings models write for a missing value; whole cell, case-sensitive.
PANEL_SENTINELS = (
    "", "None", "NA (independent)", "NA", "N/A", "N/A (not yet incorporated)", "[]",
    "<NA>", "Not applicable (standalone)",
)

# Missing-value tokens of CSV reads (the usual pandas defaults); whole field, case-sensitive.
CSV_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Whole-cell country rewrites applied to the two country columns.
COUNTRY_ALIASES = {"USA": "United States"}

# Master table: firm-year rows with their named controllers.
MASTER_COLUMNS = (
    "firm_src_row", "control_src_row", "BVD_ID", "year", "company_name",
    "company_international_name", "type_of_entity", "category_public", "parent_BVD_ID",
    "parent_company_name_orbis", "parent_company_name",
    "parent_company_start_year_ownership", "parent_company_end_year_ownership",
)
MASTER_LONG_COLUMNS = (
    "firm_src_row", "control_src_row", "year", "parent_company_start_year_ownership",
    "parent_company_end_year_ownership",
)
MASTER_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in MASTER_LONG_COLUMNS else T.StringType())
    for c in MASTER_COLUMNS
])

# Stored reply table (one row per saved reply).
STORED_REPLY = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("BVD_ID", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])
