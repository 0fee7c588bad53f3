"""Combined owner panel, changes of hands, model agreement and panel versions, against plain Python."""

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from stakegrid.operators import ownership, panel_versions
from stakegrid.plans import panel_jobs, reply_jobs
from stakegrid.schemas import PANEL_COLUMNS, PANEL_FILES, PANEL_FIRST_YEAR, PANEL_LAST_YEAR, PANEL_SCHEMA, REFRESHED_PANELS
from stakegrid.session import materialize
from stakegrid.sources.tables import Tables

YEARS = range(PANEL_FIRST_YEAR, PANEL_LAST_YEAR + 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def panel(spark, folder):
    return materialize(reply_jobs.formatted_panel(spark, folder), "test-panel")


def panel_of(spark, *rows):
    """Panel rows with the given values; companies and owners are made up for the test."""
    schema = T.StructType([*PANEL_SCHEMA.fields, T.StructField("model", T.StringType())])
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_owner_panel_prefers_the_register(spark, folder, panel, scratch):
    found = panel_jobs.complete_owner_panel(spark, folder, out=f"{scratch}/owners").collect()
    assert spark.read.parquet(f"{scratch}/owners").count() == len(found)

    tables = Tables(spark, folder)
    given = {"register": defaultdict(lambda: defaultdict(set)), "model": defaultdict(lambda: defaultdict(set))}
    for r in tables.control_years.collect():
        name = (r.Orbis_controlling_name or "").strip(" ")
        if name:
            given["register"][r.bvd_id_number, r.year_of_control][name].add(r.controlling_bvd_id)
    for r in panel.where("model = 'gpt-5'").collect():
        name = (r.parent_company_name_orbis or "").strip(" ")
        if name:
            given["model"][r.BVD_ID, r.year][name].add(r.parent_BVD_ID)
    expected = set()
    for company in {r.bvd_id_number for r in tables.firm_years.collect()} - {"", None}:
        for year in YEARS:
            origin = next((o for o in ("register", "model") if (company, year) in given[o]), None)
            owners = given[origin][company, year] if origin else {None: set()}
            expected |= {(company, year, name, min(ids - {"", None}, default=None), origin) for name, ids in owners.items()}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.origin for r in found} == {"register", "model", None}


def test_takeovers_skip_gaps_and_unknown_years(spark):
    state = lambda year, guo=None, country=None, born=None: {
        "BVD_ID": "C1", "year": year, "GUO": guo, "GUO_country": country, "establishment_year": born}
    panel = panel_of(
        spark, state(1994, "Early", "Japan", born=1995), state(1995, "A", "India"), state(1995, "B", "Japan"),
        state(1996, "C", "India"),               # another owner, still home
        state(1997, "D"),                        # an owner of no known country: skipped
        state(2001, "E", "France"), state(2001, "E", "France"), state(2001, "F"),
        state(2002), state(2003), state(None, "G", "India"))
    found = [tuple(r) for r in ownership.ownership_takeovers(panel).orderBy("year").collect()]
    assert found == [("C1", 2001, 1996, "home", "foreign", ["C"], ["E", "F"]),
                     ("C1", 2002, 2001, "foreign", "none", ["E", "F"], [])]


def test_takeovers_of_all_panels(spark, folder, panel):
    years = defaultdict(lambda: defaultdict(list))
    for r in panel.where("model = 'gpt-5'").collect():
        if r.year is not None and not (r.establishment_year is not None and r.year < r.establishment_year):
            years[r.BVD_ID][r.year].append(r)
    expected = set()
    for company, rows_of in years.items():
        last = None
        for year, rows in sorted(rows_of.items()):
            countries, owners = {r.GUO_country for r in rows} - {None}, tuple(sorted({r.GUO for r in rows} - {None}))
            state = "home" if "India" in countries else "foreign" if countries else None if owners else "none"
            if state and last and last[1] != state:
                expected.add((company, year, last[0], last[1], state, last[2], owners))
            last = (year, state, owners) if state else last
    found = panel_jobs.ownership_takeovers(spark, folder).collect()
    assert {(*r[:5], tuple(r.owners_before), tuple(r.owners_after)) for r in found} == expected and expected


def test_models_agree_on_ids_or_names(spark):
    row = lambda model, year, parent=None, parent_id=None, guo=None: {
        "BVD_ID": "C1", "model": model, "year": year, "parent_company_name_orbis": parent, "parent_BVD_ID": parent_id, "GUO": guo}
    panel = panel_of(spark, row("a", 1995, "P", "P1", "g"), row("a", 1995, "Q"), row("a", 1995, "Q"), row("b", 1995, "Q", None, "G"),
                     row("b", 1995, "Other spelling", "P1"), row("a", 1996, "P"), row("b", 1997, "P"), row("a", 1998), row("b", 1998))
    found = [tuple(r) for r in ownership.model_agreement(panel, "a", "b").orderBy("year").collect()]
    assert found == [("C1", 1995, ["P1", "Q"], ["P1", "Q"], True, ["g"], ["G"], False),
                     ("C1", 1998, [], [], True, [], [], True)]


def test_swapped_models_keep_the_verdicts(spark, folder):
    one = panel_jobs.model_agreement(spark, folder).collect()
    other = panel_jobs.model_agreement(spark, folder, "gpt-5-mini", "gpt-5").collect()
    swapped = [(r.BVD_ID, r.year, r.parents_b, r.parents_a, r.parents_agree, r.guos_b, r.guos_a, r.guos_agree) for r in other]
    assert one and sorted(map(str, map(tuple, one))) == sorted(map(str, swapped))


HEADER = "BVD_ID,year,parent_company_name_orbis,GUO,JV\n"


def test_diff_pairs_repeated_records_in_order(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    old = HEADER + "C1,1995,P,G,0\nC1,1995,P,G,1\nC1,1996,,,0\nC1,1997,P,G,0\n"
    new = HEADER + "C1,1997,P,G,n/a\nC1,1995,P,G,0\nC1,1995,P,G,0\nC1,1995,P,G,0\nC1,1996,,,0.0\nC1,1998,P,G,0\n"
    files = spark.createDataFrame([(1, "C1_m_panel.csv", at(1), HEADER + "C1,2000,Oldest,,\n"), (2, "C1_m_panel.csv", at(2), old),
                                   (3, "C2_m_panel.csv", at(9), old), (4, "C3_x_m_panel.csv", at(1), old),
                                   (5, "C3_x_m_panel.csv", at(2), new), (6, "C4_m_panel.csv", at(3), old)], PANEL_FILES)
    refreshed = spark.createDataFrame([(1, "C1_m_panel.csv", at(3), new, "run-1", "v1"),
                                       (2, "C4_m_panel.csv", at(2), HEADER, "run-1", "v1")], REFRESHED_PANELS)
    found = panel_versions.panel_diff(files, refreshed).collect()
    assert {tuple(r)[:7] + (tuple(r.changed_columns),) for r in found if r.BVD_ID == "C1"} == {
        ("C1", "m", "run-1", 4, 1, "changed", 1997, ("JV",)), ("C1", "m", "run-1", 2, 3, "changed", 1995, ("JV",)),
        ("C1", "m", "run-1", None, 4, "added", 1995, ()), ("C1", "m", "run-1", None, 6, "added", 1998, ())}
    # The refreshed file is the older one here, and it held no records.
    assert {(r.BVD_ID, r.run_id, r.change) for r in found if r.BVD_ID != "C1"} == {("C4", None, "added")}


def test_diff_of_all_panels(spark, folder):
    tables, versions = Tables(spark, folder), defaultdict(list)
    for table, refreshed in ((tables.panel_files, 0), (tables.refreshed_panels, 1)):
        for r in table.collect():
            if r.file_name.endswith("_panel.csv"):
                versions[r.file_name].append((r.written_at, refreshed, r.file_id, r.body))
    cell = lambda text: None if text in ("", None, "n/a") else text[:-2] if text.endswith(".0") else text
    expected = defaultdict(int)
    for name, files in versions.items():
        if len(files) > 1:
            sides = []
            for *_, body in sorted(files)[-2:]:
                groups = defaultdict(list)
                for record in csv.DictReader(io.StringIO(body)):
                    record = {c: cell(record.get(c)) for c in PANEL_COLUMNS}
                    groups[record["year"], record["parent_company_name_orbis"], record["GUO"]].append(record)
                sides.append(groups)
            for key in sides[0].keys() | sides[1].keys():
                before, after = sides[0].get(key, []), sides[1].get(key, [])
                expected["changed"] += sum(a != b for a, b in zip(before, after))
                expected["removed"] += max(0, len(before) - len(after))
                expected["added"] += max(0, len(after) - len(before))
    found = {r.change: r["count"] for r in panel_jobs.panel_diff(spark, folder).groupBy("change").count().collect()}
    assert found == dict(expected)
