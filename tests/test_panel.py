"""Panel steps: name dictionary ties, first names, preferred owner, mask, cleaning, and the whole chain."""

import json

from stakegrid.functions.cleaning import country_alias, ownership_span_label, sentinel_to_null
from stakegrid.operators import names, panel
from stakegrid.schemas import FIRM_YEARS, OWNERSHIP_NAMES, PANEL_COLUMNS
from tests.test_replies import envelope, log_rows

from pyspark.sql import functions as F


def name_file(spark, rows):
    return spark.createDataFrame(rows, OWNERSHIP_NAMES)


def test_dictionary_last_first_occurrence_wins_and_controller_beats_company(spark):
    rows = [(1, "A", "Alpha", "", ""), (2, "B", "Alpha", "", ""), (3, "A", "Alpha", "", ""),
            (4, "X", "Beta", "C", "Beta"), (5, "Y", "Gamma ", "", ""), (6, "Z", "gamma", "", "")]
    got = {r["name"]: (r["id"], r["source"]) for r in names.name_id_dictionary(name_file(spark, rows)).collect()}
    assert got["Alpha"] == ("B", "company")
    assert got["Beta"] == ("C", "controller")
    assert got["Gamma "] == ("Y", "company") and got["gamma"] == ("Z", "company")
    assert "" not in got


def test_first_company_names_keep_an_early_null(spark):
    rows = [(1, "K", "", None, 1996, "X", "XI", "", "", ""), (2, "K", "", None, 1995, "", "", "", "", ""),
            (3, "K", "", None, None, "Y", "YI", "", "", "")]
    got = names.first_company_names(spark.createDataFrame(rows, FIRM_YEARS)).collect()
    assert [(r["BVD_ID"], r["company_name"], r["company_international_name"]) for r in got] == [("K", None, None)]


def slots(spark, rows):
    return spark.createDataFrame(rows, "BVD_ID string, model string, year bigint, row_pos bigint, "
                                       "owner_pos bigint, GUO string, GUO_country string")


def test_preferred_country_owner_follows_the_last_indian_owner(spark):
    rows = [("A", "m", 2000, 0, 0, "a", "India"), ("A", "m", 2000, 0, 1, "b", "USA"),
            ("B", "m", 2000, 0, 0, "a", "India"), ("B", "m", 2000, 0, 1, "b", "India"),
            ("C", "m", 2000, 0, 0, "a", "Japan"), ("C", "m", 2000, 0, 1, "b", "USA"),
            ("D", "m", 2000, 0, 0, "a", "India"), ("D", "m", 2000, 0, 1, None, "India"),
            ("E", "m", None, 0, 0, "a", "India"), ("E", "m", None, 1, 0, "b", "USA")]
    out = panel.preferred_country_owner(slots(spark, rows)).orderBy("BVD_ID", "row_pos", "owner_pos").collect()
    got = {}
    for r in out:
        got.setdefault(r["BVD_ID"], []).append(r["GUO_fav_India"])
    assert got == {"A": ["a", "a"], "B": ["b", "b"], "C": ["a", "b"], "D": ["a", None], "E": ["a", "a"]}


def test_mask_and_cleaning(spark):
    schema = ", ".join(f"{c} {'bigint' if c in ('year', 'establishment_year', 'JV') else 'string'}"
                       for c in PANEL_COLUMNS)
    row = {c: "v" for c in PANEL_COLUMNS}
    early = {**row, "year": 1997, "establishment_year": 1998, "JV": 1}
    same = {**row, "year": 1998, "establishment_year": 1998, "JV": 1, "GUO": "N/A",
            "GUO_country": "USA", "parent_company_country": " USA", "company_name": "n/a"}
    df = spark.createDataFrame([tuple(early[c] for c in PANEL_COLUMNS),
                                tuple(same[c] for c in PANEL_COLUMNS)], schema)
    out = panel.clean_panel(panel.mask_before_establishment(df)).orderBy("year").collect()
    masked, kept = out
    assert masked["company_name_orbis"] is None and masked["JV"] is None and masked["GUO"] is None
    assert (masked["BVD_ID"], masked["sources"], masked["establishment_year"]) == ("v", "v", 1998)
    assert kept["GUO"] is None and kept["GUO_country"] == "United States"
    assert kept["parent_company_country"] == " USA" and kept["company_name"] == "n/a"


def test_scalar_rules(spark):
    df = spark.createDataFrame([("N/A", 1992, 2021), ("NA Holdings", 1992, None), ("[]", None, None)],
                               "s string, a bigint, b bigint")
    got = df.select(sentinel_to_null(F.col("s")).alias("s"), country_alias(F.lit("USA")).alias("c"),
                    ownership_span_label(F.col("a"), F.col("b")).alias("l")).collect()
    assert [tuple(r) for r in got] == [(None, "United States", "1992 - 2021"),
                                       ("NA Holdings", "United States", "1992 - 0"),
                                       (None, "United States", "")]


def test_format_panel_end_to_end(spark):
    # Companies, owners and replies are made up for the test.
    table = [{"year": 1997, "company_name": "Acme", "company_international_name": "ACME",
              "establishment_year": 1998, "parent_company_name_orbis": ["Parent A", "Parent B"],
              "parent_company_country": "India", "JV": "1", "GUO": ["Parent A", "Parent B"],
              "GUO_country": ["India", "USA"], "parent_company_ownership_years": "1990-2000",
              "sources": ["u1", "u2"]},
             {"year": 1998, "company_name": "Acme", "company_international_name": "N/A",
              "establishment_year": 1998, "parent_company_name_orbis": "Parent B",
              "parent_company_country": "USA", "JV": 0, "GUO": "Parent B", "GUO_country": "USA",
              "parent_company_ownership_years": "1990-2000", "sources": "u3"}]
    short = [{"year": 1995, "company_name": "Other"}]
    log = log_rows(spark, [("K1_gpt-5_json.json", 0, envelope(json.dumps(table))),
                           ("K2_gpt-5_json.json", 0, envelope(json.dumps(short))),
                           ("K9_gpt-5_json.json", 0, envelope(json.dumps(table)))])
    firms = spark.createDataFrame([(1, "K1", "", None, 1995, "Acme Ltd", "ACME LTD", "", "", ""),
                                   (2, "K2", "", None, 1995, "Other", "", "", "", "")], FIRM_YEARS)
    name_rows = spark.createDataFrame([(1, "PA", "Parent A", "", ""), (2, "K1", "Acme Ltd", "PB", "Parent B")],
                                      OWNERSHIP_NAMES)
    out = panel.format_panel(log, firms, name_rows).orderBy("row_pos", "owner_pos").collect()
    assert {r["BVD_ID"] for r in out} == {"K1"}
    assert len(out) == 3
    first, second, third = out
    assert first["company_name_orbis"] is None and first["parent_BVD_ID"] is None
    assert first["sources"] == '["u1","u2"]' and first["JV"] is None
    assert third["company_name_orbis"] == "Acme Ltd" and third["parent_BVD_ID"] == "PB"
    assert third["GUO_BVD_ID"] == "PB" and third["GUO_country"] == "United States"
    assert third["company_international_name"] is None and third["JV"] == 0
    assert (second["owner_pos"], second["year"]) == (1, 1997)


def test_format_panel_plan_has_no_python(spark, data_dir):
    from stakegrid.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = panel.format_panel(t.response_log, t.firm_years, t.ownership_names)._jdf.queryExecution() \
        .executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "Window" in plan
