"""Analyses of panels, registers and replies, and both prompts, on small cases worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stakegrid.operators import analysis, enrich, quality, register, replies
from stakegrid.schemas import PANEL_FIRST_YEAR, PANEL_LAST_YEAR, PANEL_SCHEMA, REPLY_COLUMNS, RESPONSE_LOG

# Companies, owners and replies below are made up for the test.
PANEL = [
    {"BVD_ID": "C1", "year": 1995, "parent_company_name_orbis": "P", "parent_BVD_ID": "P1", "JV": 1,
     "GUO": "G", "GUO_BVD_ID": "G1", "GUO_country": "India"},
    {"BVD_ID": "C1", "year": 1995, "parent_company_name_orbis": "Q", "GUO": "G", "GUO_BVD_ID": "G2", "GUO_country": "India"},
    {"BVD_ID": "C1", "year": 1996, "JV": 0, "GUO": "H", "GUO_country": "Japan"},
    {"BVD_ID": "C2", "year": 1995, "GUO": "H", "GUO_country": "India"},
    {"BVD_ID": "C2", "year": None, "parent_company_name_orbis": "Q", "GUO": "A"},
    {"BVD_ID": "C2", "year": PANEL_LAST_YEAR + 1},
    {"BVD_ID": None, "year": 1995, "GUO_country": "India"},
]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame([tuple(row.get(f.name) for f in PANEL_SCHEMA) for row in PANEL], PANEL_SCHEMA)


def rows(df, *columns):
    found = df.select(*columns).collect()
    return sorted((tuple(row) for row in found), key=str)


def test_coverage_counts_companies_not_rows(panel):
    found = rows(analysis.coverage_by_year(panel).where("year < 2000"), "year", "companies", "with_parent", "jv_companies",
                 "share_with_parent")
    assert found == [(1995, 2, 1, 1, 0.5), (1996, 1, 0, 0, 0.0)]


def test_country_mix(panel):
    found = rows(analysis.guo_country_mix(panel), "year", "GUO_country", "rows", "companies")
    assert found == [(1995, "India", 4, 2), (1996, "Japan", 1, 1)]


def test_year_gaps(panel):
    found = {row.BVD_ID: row for row in analysis.panel_year_gaps(panel).collect()}
    every = set(range(PANEL_FIRST_YEAR, PANEL_LAST_YEAR + 1))
    assert set(found) == {"C1", "C2"}
    assert (found["C1"].distinct_years, found["C1"].extra_rows) == (2, 0)
    assert found["C1"].missing_years == sorted(every - {1995, 1996})
    assert (found["C2"].distinct_years, found["C2"].extra_rows) == (1, 2)


def test_top_owners_rank_by_companies_then_name(panel):
    found = rows(analysis.top_guo_owners(panel, 2), "rank", "GUO", "companies", "company_years")
    assert found == [(1, "H", 2, 2), (2, "A", 1, 1)]


def test_unresolved_names(panel):
    found = rows(analysis.unresolved_owner_names(panel), "role", "name", "rows", "companies")
    assert found == [("guo", "A", 1, 1), ("guo", "H", 2, 2), ("parent", "Q", 2, 2)]


def test_agreement_with_the_registers(spark, panel):
    control = spark.createDataFrame(
        [("C1", "P1", 1995), ("C1", "P1", 1995), ("C1", "", 1996), ("C2", "P9", 1995), ("C2", "P9", None)],
        "bvd_id_number string, controlling_bvd_id string, year_of_control long")
    known = panel.where("BVD_ID is not null and year < 2000")
    found = rows(analysis.panel_register_agreement(known, control), "BVD_ID", "year", "model_ids", "register_ids", "agree")
    assert found == [("C1", 1995, ["P1"], ["P1"], True), ("C1", 1996, [], [], True), ("C2", 1995, [], ["P9"], False)]
    chains = spark.createDataFrame([("C1", 1995, ["G2", "G3"])], "BVD_ID string, year long, ultimate_ids array<string>")
    found = rows(analysis.guo_register_check(known, chains), "BVD_ID", "year", "model_guo_ids", "register_ids", "agree", "overlap")
    assert found == [("C1", 1995, ["G1", "G2"], ["G2", "G3"], False, True), ("C1", 1996, [], [], True, False),
                     ("C2", 1995, [], [], True, False)]


def test_register_attributes_come_from_the_first_row(spark, panel):
    firms = spark.createDataFrame(
        [(2, "C1", 1995, "Bank", "Listed", "Large"), (1, "C1", 1995, "Corporate", "", "Small")],
        "src_row long, bvd_id_number string, year long, type_of_entity string, listed_delisted_unlisted string, size_category string")
    found = analysis.panel_register_enrich(panel, firms)
    assert found.count() == len(PANEL)
    assert rows(found.where("type_of_entity is not null"), "BVD_ID", "type_of_entity", "category_public", "category_size") == [
        ("C1", "Corporate", None, "Small")] * 2


def test_approximate_counts_of_controllers(spark):
    control = spark.range(20_000).select(
        F.format_string("C%d", F.col("id") % 5_000).alias("bvd_id_number"),
        F.when(F.col("id") % 4 == 0, "").otherwise(F.format_string("P%d", F.col("id") % 1_000)).alias("controlling_bvd_id"),
        F.when(F.col("id") % 100 == 0, "Often").when(F.col("id") % 2 == 0, "").otherwise(F.format_string("N%d", "id"))
        .alias("Orbis_controlling_name"), F.lit(2000).alias("year_of_control"))
    found = register.approx_distinct_controllers(control).first()
    assert abs(found.controllers - 750) <= 0.05 * 750 and abs(found.companies - 5_000) <= 0.05 * 5_000
    assert rows(register.frequent_controller_names(control), "name", "rows") == [("Often", 200)]


def body(text, created=1_770_000_000):
    output = [{"type": "reasoning"}, {"type": "message", "content": [{"text": text}]}]
    return json.dumps({"timestamp": "t", "response": {"created_at": created, "output": output, "usage": {}}})


def log_of(spark, *entries):
    saved = dt.datetime.fromtimestamp(1_770_000_000)
    return spark.createDataFrame([(i, name, saved + dt.timedelta(seconds=wait), text)
                                  for i, (name, wait, text) in enumerate(entries)], RESPONSE_LOG)


def test_shape_and_sources_of_replies(spark):
    row = dict.fromkeys(REPLY_COLUMNS)
    table = [row | {"year": 1995, "sources": ["http://a", " http://b "]}, row | {"year": "1995", "sources": "http://a"},
             row | {"year": 1700, "sources": ["", 5]}, row | {"year": None}]
    log = log_of(spark, ("C1_m_json.json", 0, body(json.dumps(table))), ("C2_m_json.json", 0, body("```json\n[]\n```")))
    found = {r.BVD_ID: r for r in quality.reply_validation(log).collect()}
    years = PANEL_LAST_YEAR - PANEL_FIRST_YEAR + 1
    shape = lambda r: (r.layout, r.n_rows, r.n_missing_years, r.n_out_of_range, r.n_duplicate_years, r.fenced)
    assert shape(found["C1"]) == ("records", 4, years - 1, 2, 1, False) and found["C1"].missing_columns == []
    assert shape(found["C2"]) == (None, 0, years, 0, 0, True)
    cited = quality.reply_sources(replies.latest_reply_cells(log))
    assert rows(cited, "BVD_ID", "url", "rows") == [("C1", "http://a", 2), ("C1", "http://b", 1)]


def test_each_reply_is_judged_on_its_own(spark):
    log = log_of(spark, ("C1_m_json.json", 0, body("no table")), ("C1_m_json.json", 5, body("[1]")),
                 ("C1_m_websearch.json", 0, body("fine")), ("C2_m_websearch.json", 0, "broken"), ("notes.txt", 0, ""))
    assert rows(quality.judge_each_reply(log), "log_id", "BVD_ID", "stage", "reason") == [
        (0, "C1", "json", "bad_table"), (1, "C1", "json", "bad_table"), (3, "C2", "websearch", "bad_envelope"),
        (4, None, None, "bad_file_name")]


def test_prompts_carry_names_context_and_rules(spark):
    given = spark.createDataFrame([("Acme 100% Ltd", "ACME", "Owned by P.", None)], "name string, other string, text string, context string")
    research, structure = given.select(
        enrich.research_prompt(F.col("name"), F.col("other")), enrich.structure_prompt(F.col("text"), F.col("context"))).first()
    assert '"Acme 100% Ltd"' in research and '"ACME"' in research and "joint venture" in research
    assert f"{PANEL_FIRST_YEAR} to {PANEL_LAST_YEAR}" in research and f"{PANEL_FIRST_YEAR} to {PANEL_LAST_YEAR}" in structure
    assert all(column in structure for column in REPLY_COLUMNS)
    assert "Owned by P." in structure and structure.endswith("null") and "exactly as" in structure
