"""Owner identities over all spellings, against plain Python over all tables."""

import re
import tracemalloc
import unicodedata
from collections import Counter, defaultdict

import pyarrow as pa

from stakegrid.operators import owners
from stakegrid.plans import panel_jobs, register_jobs, reply_jobs
from stakegrid.sources.tables import Tables


def plain(name):
    return " ".join(re.sub(r"[\W_]", " ", unicodedata.normalize("NFKC", name or "").lower()).split())


def test_plain_forms():
    assert owners.plain_form("  M/s ＡＣＭＥ_Ltd. (№ 7) ") == "m s acme ltd no 7"
    assert all(owners.plain_form(f"a{chr(c)}B 1") == plain(f"a{chr(c)}B 1") for c in range(128))
    assert owners.plain_form("...") == "" and owners.plain_form("É-É") == "é é"


def test_holdings_of_every_owner(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables, votes = Tables(spark, folder), defaultdict(Counter)
    for r in tables.ownership_names.collect():
        for pair in {(plain(r.CompanyName), r.bvd_id_number), (plain(r.Orbis_controlling_name), r.controlling_bvd_id)}:
            votes[pair[0]][pair[1]] += 1
    for r in tables.control_years.collect():
        for name in {plain(r.Orbis_controlling_name), plain(r.controlling_firm_name)}:
            votes[name][r.controlling_bvd_id] += 1
    exact = {r.name: r.id for r in register_jobs.name_id_dictionary(spark, folder).collect()}

    def identity(name):
        ranked = sorted((-n, i) for i, n in votes.get(plain(name), {}).items() if i)
        return exact.get(name) or (ranked[0][1] if ranked else f"name:{plain(name)}")

    held = defaultdict(lambda: (set(), set(), set()))
    for r in reply_jobs.formatted_panel(spark, folder).collect():
        for name in {r.parent_company_name_orbis, r.GUO}:
            if plain(name):
                names, companies, years = held[identity(name)]
                names.add(name)
                companies.add(r.BVD_ID)
                years |= {r.year} - {None}
    expected = {(i, tuple(sorted(names)), len(companies), min(years, default=None), max(years, default=None))
                for i, (names, companies, years) in held.items()}
    found = {(r.owner_id, tuple(r.names), r.companies, r.from_year, r.to_year)
             for r in panel_jobs.owner_holdings(spark, folder).collect()}
    assert found == expected and any(i.startswith("name:") for i, *_ in found)


def test_plain_forms_of_long_texts_take_little_memory():
    texts = pa.array([None, *["Veljo, Industries! " * 20_000] * 60, ""])
    tracemalloc.start()
    found = owners.plain_forms(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts.nbytes
    assert found[0].as_py() is None and found[61].as_py() == ""
    assert found[60].as_py() == " ".join(["veljo industries"] * 20_000)
