"""The reply parsing and panel formatting jobs against a plain-Python version of the same rules."""

import json
import math
import re
from collections import Counter

import pandas as pd
import pytest

from stakegrid.plans import reply_jobs
from stakegrid.schemas import MASK_KEEP, OWNER_CELLS, PANEL_COLUMNS, PANEL_SENTINELS, REPLY_COLUMNS

NAME = re.compile(r"^([^_]+)_([^_]+)_(websearch|json)\.json$")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def dumps(v):
    return None if v is None else json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def reply_text(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    response = doc.get("response") if isinstance(doc, dict) else None
    output = response.get("output") if isinstance(response, dict) else None
    if not isinstance(output, list):
        return None
    try:
        text = output[1]["content"][0]["text"]
        if isinstance(text, str):
            return text
    except (IndexError, KeyError, TypeError):
        pass
    for item in output:
        content = item.get("content") if isinstance(item, dict) else None
        if isinstance(content, list) and content and isinstance(content[0], dict) and "text" in content[0]:
            return content[0]["text"]
    return None


def table_rows(text):
    try:
        table = json.loads(text)
    except (TypeError, ValueError):
        return None
    if isinstance(table, list) and table and all(isinstance(x, dict) for x in table):
        return table
    if isinstance(table, dict) and table:
        cols = list(table.values())
        if all(isinstance(v, dict) for v in cols):
            keys = sorted({k for v in cols for k in v}, key=lambda k: (int(k), k))
            if all(re.fullmatch(r"[+-]?[0-9]+", k) for k in keys):
                return [{c: v.get(k) for c, v in table.items() if k in v} for k in keys]
        if all(isinstance(v, list) for v in cols) and len({len(v) for v in cols}) == 1 and cols[0]:
            return [{c: v[i] for c, v in table.items()} for i in range(len(cols[0]))]
    return None


def newest_structured(log):
    rows = []
    for r in log.itertuples():
        m = NAME.match(r.file_name)
        if m and m.group(3) == "json":
            rows.append((m.group(1), m.group(2), r.saved_at, r.log_id, r.body))
    df = pd.DataFrame(rows, columns=["BVD_ID", "model", "saved_at", "log_id", "body"])
    return df.sort_values(["saved_at", "log_id"]).groupby(["BVD_ID", "model"]).tail(1)


def to_long(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, str) and DECIMAL.match(v.strip()):
        v = float(v.strip())
    if isinstance(v, (int, float)):
        x = float(v)
        return int(x) if math.isfinite(x) and x == math.floor(x) else None
    return None


def as_list(v):
    if v is None:
        return [None]
    if isinstance(v, list):
        return [e if isinstance(e, str) else dumps(e) for e in v]
    return [v if isinstance(v, str) else dumps(v)]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_panel_json_to_rows(spark, folder):
    expected = []
    for r in newest_structured(pd.read_parquet(f"{folder}/response_log.parquet")).itertuples():
        rows = table_rows(reply_text(r.body))
        if rows is None:
            continue
        present = {c for row in rows for c in row}
        missing = tuple(sorted(c for c in REPLY_COLUMNS if c not in present))
        for i, row in enumerate(rows):
            expected.append((r.BVD_ID, r.model, i, *[dumps(row.get(c)) for c in REPLY_COLUMNS], missing))
    got = [(*x[:-1], tuple(x[-1])) for x in reply_jobs.panel_json_to_rows(spark, folder).collect()]
    assert Counter(got) == Counter(expected)


def test_format_panel(spark, folder):
    firms = pd.read_parquet(f"{folder}/firm_years.parquet").replace("", None)
    firms = firms[firms.bvd_id_number.notna()].assign(_late=lambda d: d.year.isna())
    first = (firms.sort_values(["_late", "year", "src_row"]).groupby("bvd_id_number").head(1)
             .set_index("bvd_id_number")["CompanyName"].to_dict())
    names = pd.read_parquet(f"{folder}/ownership_names.parquet").replace("", None)
    pairs = pd.concat([
        names[["CompanyName", "bvd_id_number", "src_row"]].set_axis(["name", "id", "src_row"], axis=1).assign(ctl=0),
        names[["Orbis_controlling_name", "controlling_bvd_id", "src_row"]]
        .set_axis(["name", "id", "src_row"], axis=1).assign(ctl=1)])
    pairs = pairs.dropna(subset=["name", "id"]).groupby(["ctl", "name", "id"], as_index=False).src_row.min()
    lookup = pairs.sort_values(["ctl", "src_row"]).groupby("name").tail(1).set_index("name")["id"].to_dict()

    slots = []
    for r in newest_structured(pd.read_parquet(f"{folder}/response_log.parquet")).itertuples():
        rows = table_rows(reply_text(r.body)) if r.BVD_ID in first else None
        if rows is None or any(c not in {k for row in rows for k in row} for c in REPLY_COLUMNS):
            continue
        for i, row in enumerate(rows):
            lists = {c: as_list(row.get(c)) for c in OWNER_CELLS}
            for j in range(max(1, *[len(v) for v in lists.values()])):
                slot = {c: (v[j % len(v)] if v else None) for c, v in lists.items()}
                slot.update(BVD_ID=r.BVD_ID, model=r.model, row_pos=i, owner_pos=j,
                            company_name_orbis=first[r.BVD_ID],
                            **{c: to_long(row.get(c)) for c in ("year", "establishment_year", "JV")},
                            **{c: (None if row.get(c) is None else row[c] if isinstance(row[c], str)
                                   else dumps(row[c]))
                               for c in ("company_name", "company_international_name", "sources")})
                slots.append(slot)
    preferred = {}
    for s in slots:
        key = (s["BVD_ID"], s["model"], s["year"])
        if s["GUO_country"] == "India" and (key not in preferred or (s["row_pos"], s["owner_pos"]) > preferred[key][0]):
            preferred[key] = ((s["row_pos"], s["owner_pos"]), s["GUO"])
    expected = []
    for s in slots:
        winner = preferred.get((s["BVD_ID"], s["model"], s["year"]))
        s["GUO_fav_India"] = winner[1] if winner and winner[1] is not None else s["GUO"]
        for name_col, id_col in (("parent_company_name_orbis", "parent_BVD_ID"), ("GUO", "GUO_BVD_ID"),
                                 ("GUO_fav_India", "GUO_fav_India_BVD_ID")):
            s[id_col] = lookup.get(s[name_col])
        if s["year"] is not None and s["establishment_year"] is not None and s["year"] < s["establishment_year"]:
            s.update({c: None for c in PANEL_COLUMNS if c not in MASK_KEEP})
        s.update({c: None for c in PANEL_COLUMNS
                  if c not in ("year", "establishment_year", "JV") and s[c] in PANEL_SENTINELS})
        s.update({c: "United States" for c in ("parent_company_country", "GUO_country") if s[c] == "USA"})
        expected.append(tuple(s[c] for c in (*PANEL_COLUMNS, "model", "row_pos", "owner_pos")))
    got = [tuple(x) for x in reply_jobs.formatted_panel(spark, folder).collect()]
    assert Counter(got) == Counter(expected)
    assert expected


def first_item_text(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    response = doc.get("response") if isinstance(doc, dict) else None
    if not isinstance(response, dict):
        return False, None
    output = response.get("output")
    for item in output if isinstance(output, list) else []:
        content = item.get("content") if isinstance(item, dict) else None
        if isinstance(content, list) and content and isinstance(content[0], dict) and "text" in content[0]:
            return True, content[0]["text"]
    return True, None


def test_failure_quarantine(spark, folder):
    log = pd.read_parquet(f"{folder}/response_log.parquet")
    expected = []
    parsed = []
    for r in log.itertuples():
        m = NAME.match(r.file_name)
        if not m:
            expected.append((r.log_id, r.file_name, None, None, None, "bad_file_name"))
        else:
            parsed.append((m.group(1), m.group(2), m.group(3), r.saved_at, r.log_id, r.file_name, r.body))
    df = pd.DataFrame(parsed, columns=["BVD_ID", "model", "stage", "saved_at", "log_id", "file_name", "body"])
    for r in df.sort_values(["saved_at", "log_id"]).groupby(["BVD_ID", "model", "stage"]).tail(1).itertuples():
        ok, first = first_item_text(r.body)
        text = (reply_text(r.body) if r.stage == "json" else first) if ok else None
        rows = table_rows(text) if r.stage == "json" and text is not None else None
        reason = ("bad_envelope" if not ok else "no_text" if text is None else None)
        if reason is None and r.stage == "json":
            if rows is None:
                reason = "bad_table"
            elif any(c not in {k for row in rows for k in row} for c in REPLY_COLUMNS):
                reason = "missing_columns"
        if reason:
            expected.append((r.log_id, r.file_name, r.BVD_ID, r.model, r.stage, reason))
    got = [tuple(x) for x in reply_jobs.failure_quarantine(spark, folder).collect()]
    assert Counter(got) == Counter(expected)
