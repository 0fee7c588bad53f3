"""Reply parsing: file names, newest attempts, text extraction, the three table layouts, cell typing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stakegrid.functions import cells
from stakegrid.operators import replies
from stakegrid.operators.panel import owner_slots
from stakegrid.schemas import RESPONSE_LOG

# Replies, company names and sources below are made up for the test.
TABLE = [
    {"year": 1995, "company_name": "Acme", "company_international_name": "ACME",
     "establishment_year": "1990.0", "parent_company_name_orbis": ["P1", "P2"],
     "parent_company_country": "India", "JV": True, "GUO": "G", "GUO_country": ["India", "USA"],
     "parent_company_ownership_years": "[A, B]", "sources": ["u1", " u2 "]},
    {"year": "1996", "company_name": None, "company_international_name": "ACME",
     "establishment_year": "unknown", "parent_company_name_orbis": [], "parent_company_country": [],
     "JV": 0, "GUO": None, "GUO_country": "N/A", "parent_company_ownership_years": [],
     "sources": "u3"},
]


def envelope(text, message_at=1, ok=True):
    items = [{"type": "reasoning", "summary": []}] * message_at
    items = items + [{"type": "message", "content": [{"type": "output_text", "text": text}]}]
    response = {"status": "completed", "created_at": 1770000000, "output": items,
                "usage": {"input_tokens": 10, "output_tokens": 5}}
    return json.dumps({"timestamp": "2026-02-03T00:15:53.427305", "response": response if ok else "x"})


def as_index(table):
    cols = table[0].keys()
    return {c: {str(10 + i): row[c] for i, row in enumerate(table)} for c in cols}


def as_columns(table):
    cols = table[0].keys()
    return {c: [row[c] for row in table] for c in cols}


def log_rows(spark, rows):
    import datetime as dt
    data = [(i + 1, name, dt.datetime(2026, 3, 1) + dt.timedelta(hours=h), body)
            for i, (name, h, body) in enumerate(rows)]
    return spark.createDataFrame(data, RESPONSE_LOG)


def test_file_names_parse_only_exact_pattern(spark):
    log = log_rows(spark, [("IN*1_gpt-5_json.json", 0, "{}"), ("IN1_gpt-5_json (1).json", 0, "{}"),
                           (".DS_Store", 0, ""), ("IN_1_gpt-5_json.json", 0, "{}"),
                           ("IN2_gpt-5-mini_websearch.json", 0, "{}")])
    got = {tuple(r) for r in replies.parse_file_names(log).select("BVD_ID", "model", "stage").collect()}
    assert got == {("IN*1", "gpt-5", "json"), ("IN2", "gpt-5-mini", "websearch")}


def test_latest_by_save_time_then_log_id(spark):
    log = log_rows(spark, [("A_m_json.json", 5, "{}"), ("A_m_json.json", 9, "{}"),
                           ("A_m_json.json", 9, "{}"), ("A_m_json.json", 1, "{}")])
    row = replies.latest_responses(log).collect()[0]
    assert (row["log_id"], row["attempts"]) == (3, 4)


def test_three_layouts_give_the_same_rows(spark):
    texts = [json.dumps(TABLE), json.dumps(as_index(TABLE)), json.dumps(as_columns(TABLE))]
    log = log_rows(spark, [(f"C{i}_m_json.json", 0, envelope(t)) for i, t in enumerate(texts)])
    tables = replies.parse_tables(replies.latest_bodies(log, "json"))
    assert sorted(r["layout"] for r in tables.collect()) == ["columns", "index", "records"]
    cells = replies.cells_as_json_text(replies.reply_cells(tables))
    by_company = {}
    for r in cells.collect():
        by_company.setdefault(r["BVD_ID"], []).append(
            tuple(r[c] for c in ("row_pos", *replies.REPLY_COLUMNS)) + (tuple(r["missing_columns"]),))
    layouts = [sorted(rows) for rows in by_company.values()]
    assert len(layouts) == 3 and layouts[0] == layouts[1] == layouts[2]
    assert [row[0] for row in layouts[0]] == [0, 1]


def test_cells_as_json_text_and_missing_columns(spark):
    table = [{"year": 1995, "company_name": "Café \"X\"", "sources": ["a", 1]}]
    log = log_rows(spark, [("C_m_json.json", 0, envelope(json.dumps(table)))])
    cells = replies.cells_as_json_text(replies.reply_cells(replies.parse_tables(replies.latest_bodies(log))))
    r = cells.collect()[0]
    assert r["company_name"] == '"Café \\"X\\""'
    assert r["sources"] == '["a",1]'
    assert r["GUO"] is None
    assert "GUO" in r["missing_columns"] and "year" not in r["missing_columns"]
    assert list(r["missing_columns"]) == sorted(r["missing_columns"])


def test_bad_tables_give_no_rows(spark):
    bad = ["```json\n[]\n```", "[]", '{"a": 1}', '{"a": [1, 2], "b": [1]}', '[{"year": 1}, 3]', "[{\"year\": 1"]
    log = log_rows(spark, [(f"B{i}_m_json.json", 0, envelope(t)) for i, t in enumerate(bad)])
    tables = replies.parse_tables(replies.latest_bodies(log))
    assert all(r["layout"] is None for r in tables.collect())
    assert replies.reply_cells(tables).count() == 0


def test_text_extractors(spark):
    log = log_rows(spark, [("A_m_json.json", 0, envelope("t1", message_at=2)),
                           ("B_m_json.json", 0, envelope("t2", message_at=1)),
                           ("C_m_json.json", 0, envelope("t3", ok=False)),
                           ("D_m_json.json", 0, "not json")])
    got = {r["BVD_ID"]: (r["item_pos"], r["first_text"], r["slot_text"])
           for r in replies.with_texts(replies.latest_bodies(log)).collect()}
    assert got["A"] == (2, "t1", None)
    assert got["B"] == (1, "t2", "t2")
    assert got["C"] == (None, None, None)
    assert got["D"] == (None, None, None)


def test_cells_to_arrays_and_integer_casts(spark):
    log = log_rows(spark, [("C_m_json.json", 0, envelope(json.dumps(TABLE)))])
    cells = replies.reply_cells(replies.parse_tables(replies.latest_bodies(log)))
    typed = replies.integer_cells_to_long(replies.owner_cells_to_arrays(cells)).orderBy("row_pos").collect()
    first, second = typed
    assert first["parent_company_name_orbis"] == ["P1", "P2"]
    assert first["parent_company_country"] == ["India"]
    assert first["parent_company_ownership_years"] == ["[A, B]"]
    assert second["GUO"] == [None]
    assert second["parent_company_name_orbis"] == []
    assert (first["year"], first["establishment_year"], first["JV"]) == (1995, 1990, 1)
    assert (second["year"], second["establishment_year"], second["JV"]) == (1996, None, 0)


def test_integer_cast_rules(spark):
    rows = [{"year": v} for v in [1995, "1995.0", " 1996 ", "1995.5", "unknown", None, [1995], False, 2.0]]
    log = log_rows(spark, [("C_m_json.json", 0, envelope(json.dumps(rows)))])
    cells = replies.reply_cells(replies.parse_tables(replies.latest_bodies(log)))
    got = [r["year"] for r in replies.integer_cells_to_long(cells).orderBy("row_pos").collect()]
    assert got == [1995, 1995, 1996, None, None, None, None, 0, 2]


def test_cyclic_explode(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b", "c"], ["x", "y"], [], [None], ["s"]), (2, [], [], [], [], [])],
        "k int, parent_company_name_orbis array<string>, parent_company_country array<string>, "
        "GUO array<string>, GUO_country array<string>, parent_company_ownership_years array<string>")
    out = replies.cyclic_explode(df).orderBy("k", "owner_pos").collect()
    first = [(r["parent_company_name_orbis"], r["parent_company_country"], r["GUO"], r["GUO_country"],
              r["parent_company_ownership_years"]) for r in out if r["k"] == 1]
    assert first == [("a", "x", None, None, "s"), ("b", "y", None, None, "s"), ("c", "x", None, None, "s")]
    assert [r["owner_pos"] for r in out if r["k"] == 2] == [0]


def test_owner_slot_count_law(spark):
    log = log_rows(spark, [("C_m_json.json", 0, envelope(json.dumps(TABLE)))])
    cells = replies.reply_cells(replies.parse_tables(replies.latest_bodies(log)))
    slots = owner_slots(cells)
    per_row = {r["row_pos"]: r["n"] for r in slots.groupBy("row_pos").agg(F.count("*").alias("n")).collect()}
    assert per_row == {0: 2, 1: 1}


def test_text_after_a_json_value_is_rejected(spark):
    texts = ['{"a": 1}', '[1, 2]', ' "x" ', '{"a": 1} Note: made up', '[1], [2]', '1] [2', '{"a": 1}}', "", "nope", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = rows.where(cells.parse_json("t").isNotNull()).select("i").collect()
    assert sorted(row.i for row in valid) == [0, 1, 2]


def test_newest_bodies_of_a_stage_join_no_other_stage(spark):
    at = dt.datetime(2026, 3, 1)
    # Both files carry the number 1, so a join with the bodies of all stages finds two.
    log = spark.createDataFrame([(1, "A_gpt-5_json.json", at, "table"), (1, "A_gpt-5_websearch.json", at, "notes")], RESPONSE_LOG)
    assert [row.body for row in replies.latest_bodies(log, "json").collect()] == ["table"]
