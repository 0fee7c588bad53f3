"""Control graphs against brute-force answers on small made-up registers."""

import random

from stakegrid.operators import graph
from stakegrid.schemas import CONTROL_YEARS


def control(spark, edges):
    return spark.createDataFrame([(i, a, b, y, "n", "n", None, None) for i, (a, b, y) in enumerate(edges)],
                                 CONTROL_YEARS)


def brute_owners(edges, year):
    out = {}
    succ = {}
    for a, b, y in edges:
        if y == year and a and b:
            succ.setdefault(a, set()).add(b)
    for start in succ:
        seen, depth, frontier, d = set(), {}, {start}, 0
        while frontier:
            d += 1
            nxt = set()
            for n in frontier:
                for m in succ.get(n, ()):
                    if m not in seen:
                        seen.add(m)
                        depth[m] = d
                        nxt.add(m)
            frontier = nxt
        terminal = {n for n in seen if n not in succ}
        owners = terminal or {n for n in seen if n in succ and start_reaches(succ, n, n)}
        out[start] = (sorted(owners), min(depth[n] for n in owners))
    return out


def start_reaches(succ, a, target):
    stack, seen = [a], set()
    while stack:
        n = stack.pop()
        for m in succ.get(n, ()):
            if m == target:
                return True
            if m not in seen:
                seen.add(m)
                stack.append(m)
    return False


def test_ultimate_owners_chains_and_cycles(spark):
    edges = [("A", "B", 2000), ("B", "C", 2000), ("A", "D", 2000), ("X", "Y", 2000), ("Y", "X", 2000),
             ("Q", "X", 2000), ("A", "C", 2001), ("", "Z", 2000)]
    got = {(r["BVD_ID"], r["year"]): (list(r["ultimate_ids"]), r["depth"])
           for r in graph.ultimate_owner_chains(control(spark, edges)).collect()}
    assert got[("A", 2000)] == (["C", "D"], 1)
    assert got[("B", 2000)] == (["C"], 1)
    assert got[("Q", 2000)] == (["X", "Y"], 1)
    assert got[("X", 2000)] == (["X", "Y"], 1)
    assert got[("A", 2001)] == (["C"], 1)


def test_ultimate_owners_match_brute_force(spark):
    rng = random.Random(7)
    nodes = [f"N{i}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes), rng.choice([2000, 2001])) for _ in range(60)]
    got = {(r["BVD_ID"], r["year"]): (list(r["ultimate_ids"]), r["depth"])
           for r in graph.ultimate_owner_chains(control(spark, edges)).collect()}
    for year in (2000, 2001):
        for company, expected in brute_owners(edges, year).items():
            assert got[(company, year)] == expected


def test_companies_between_owner_and_owned_are_not_paired(spark, monkeypatch):
    stored, keep = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, purpose: stored.append(keep(df, purpose)) or stored[-1])
    chain = [f"N{i:02d}" for i in range(13)]
    edges = [(a, b, 2001) for a, b in zip(chain, chain[1:])]
    got = {r["BVD_ID"]: (r["ultimate_ids"], r["depth"]) for r in graph.ultimate_owner_chains(control(spark, edges)).collect()}
    assert got == {a: (["N12"], 12 - i) for i, a in enumerate(chain[:-1])}
    # The links, twice, and one row for each company; all pairs would be 78 rows more.
    assert sum(df.count() for df in stored) <= 3 * len(edges)


def test_a_large_cycle_is_stored_once(spark, monkeypatch):
    ring = [f"R{i:03d}" for i in range(200)]
    edges = [(a, b, 2000) for a, b in zip(ring, ring[1:] + ring[:1])]
    edges += [("A", "B", 2000), ("B", "R007", 2000), ("C", "B", 2000), ("C", "END", 2000), ("S", "S", 2000), ("R000", "END", 2001)]
    stored, materialize = [], graph.materialize

    def counted(df, purpose):
        table = materialize(df, purpose)
        stored.append(table.count())
        return table

    monkeypatch.setattr(graph, "materialize", counted)
    got = {(r["BVD_ID"], r["year"]): (list(r["ultimate_ids"]), r["depth"])
           for r in graph.ultimate_owner_chains(control(spark, edges)).collect()}
    assert max(stored) <= len(edges) and len(stored) < 25
    assert got == {(company, year): answer for year in (2000, 2001) for company, answer in brute_owners(edges, year).items()}
    assert got[("A", 2000)] == (ring, 2) and got[("C", 2000)] == (["END"], 1) and got[("S", 2000)] == (["S"], 1)


def test_business_groups_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"N{i:02d}" for i in range(30)]
    edges = [(rng.choice(nodes), rng.choice(nodes), 2000) for _ in range(25)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["BVD_ID"]: (r["group_id"], r["group_size"])
           for r in graph.business_groups(control(spark, edges)).collect()}
    assert got == expected
