"""Owners without support, against plain Python over all tables and on small made-up panels."""

import json
from collections import defaultdict

from stakegrid.operators import evidence
from stakegrid.operators.owners import plain_form
from stakegrid.plans import panel_jobs, register_jobs, reply_jobs
from stakegrid.schemas import CONTROL_YEARS, OWNERSHIP_NAMES
from stakegrid.sources.tables import Tables


def test_unsupported_owners_of_all_panels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables, spelled, identity = Tables(spark, folder), defaultdict(set), {}
    for r in tables.ownership_names.collect():
        spelled[r.bvd_id_number].add(r.CompanyName)
        spelled[r.controlling_bvd_id].add(r.Orbis_controlling_name)
    for r in tables.control_years.collect():
        spelled[r.controlling_bvd_id] |= {r.Orbis_controlling_name, r.controlling_firm_name}
    for r in panel_jobs.owner_holdings(spark, folder).collect():
        identity |= dict.fromkeys(r.names, r.owner_id)
    research = {(r.BVD_ID, r.model): (r.log_id, r.text) for r in reply_jobs.first_text_extract(spark, folder).collect()
                if r.stage == "websearch" and r.text is not None}
    register = {r.BVD_ID: [record["parent_company_name_orbis"] for record in json.loads(r.context)]
                for r in register_jobs.company_context_json(spark, folder).collect()}
    years = defaultdict(set)
    for r in reply_jobs.formatted_panel(spark, folder).collect():
        for name in {r.parent_company_name_orbis, r.GUO}:
            if plain_form(name or ""):
                years[r.BVD_ID, r.model, name].add(r.year)
    expected = set()
    for (company, model, name), own in years.items():
        log_id, text = research.get((company, model), (None, None))
        sources = [f" {plain_form(piece)} " for piece in [text, *register.get(company, [])] if piece]
        forms = {plain_form(n) for n in {name} | (spelled[identity[name]] if identity[name] else set()) if n} - {""}
        if not any(f" {form} " in piece for form in forms for piece in sources):
            expected.add((company, model, name, tuple(sorted(own - {None})), log_id))
    found = panel_jobs.unsupported_owners(spark, folder).collect()
    assert {(r.BVD_ID, r.model, r.name, tuple(r.years), r.research_log_id) for r in found} == expected
    assert len(found) == len(expected) and 0 < len(expected) < len(years)


def test_spellings_count_as_whole_words(spark):
    # Made-up owners and research texts.
    panel = spark.createDataFrame(
        [("A", "m", 2001, "Acme Ltd.", "Other Name"), ("A", "m", 2000, "Acme Ltd.", None), ("A", "m", None, "Tata", "--"),
         ("B", "m", 2000, "Acme Ltd.", "Sons Works")], "BVD_ID string, model string, year long, parent_company_name_orbis string, GUO string")
    research = spark.createDataFrame([("A", "m", 7, "Owned by ACME, LTD (since 1999) and Tatavia.")],
                                     "BVD_ID string, model string, research_log_id long, research_text string")
    register = spark.createDataFrame([("A", "Known As"), ("B", "Sons"), ("B", "Works"), ("B", None)], "BVD_ID string, name string")
    control = spark.createDataFrame([(1, "A", "X1", 2000, "Known As", "Other Name", None, None)], CONTROL_YEARS)
    rows = evidence.unsupported_owners(evidence.named_owners(panel), research, register,
                                       spark.createDataFrame([], OWNERSHIP_NAMES), control).collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("A", "m", "Tata", [], 7), ("B", "m", "Acme Ltd.", [2000], None), ("B", "m", "Sons Works", [2000], None)]
