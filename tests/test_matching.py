"""Name matching against brute force, and held-out accuracy of the learned models."""

import datetime as dt
import json
import random
import unicodedata
from fractions import Fraction

from pyspark.sql import functions as F

from stakegrid.operators import matching, risk
from stakegrid.schemas import CONTROL_YEARS, FIRM_YEARS, RESPONSE_LOG
from tests.test_replies import envelope

WORDS = ["alpha", "beta", "steel", "power", "textiles", "holdings", "india", "global", "motors", "agro",
         "chem", "finance", "ltd", "pvt", "limited", "group", "sons", "trading", "café", "énergie"]


def tokens(name):
    text = unicodedata.normalize("NFKC", name).lower()
    return set("".join(c if c.isalnum() else " " for c in text).split())


def made_up_names(rng, n):
    # Company names are invented for the test.
    out = set()
    while len(out) < n:
        words = rng.sample(WORDS, rng.randint(1, 5))
        name = " ".join(w.upper() if rng.random() < 0.2 else w.title() for w in words)
        out.add(name + rng.choice(["", ".", " ", ",  "]))
    return sorted(out)


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(11)
    left = made_up_names(rng, 60)
    right = made_up_names(rng, 80)
    ids = {r: f"ID{i}" for i, r in enumerate(right)}
    expected = set()
    for a in left:
        for b in right:
            ta, tb = tokens(a), tokens(b)
            if ta and tb and a != b and Fraction(len(ta & tb), len(ta | tb)) >= Fraction(4, 5):
                expected.add((a, b, ids[b], len(ta & tb) / len(ta | tb)))
    got = matching.similar_pairs(spark.createDataFrame([(a,) for a in left], "name string"),
                                 spark.createDataFrame(list(ids.items()), "name string, id string"))
    rows = {(r["name"], r["candidate"], r["candidate_id"], r["similarity"]) for r in got.collect()}
    assert rows == expected
    assert expected


def made_up_stem(rng):
    # An invented word standing in for a company's distinctive name.
    return "".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)).title()


def test_learned_resolution_resolves_held_out_variants(spark):
    rng = random.Random(5)
    variants = {}
    for i in range(120):
        core = " ".join([made_up_stem(rng)] + rng.sample(WORDS[:12], rng.randint(1, 2)))
        variants[f"C{i:03d}"] = [core, f"M/s {core}", core.upper() + " LTD", core + " Limited"]
    dictionary = [(names[j], cid) for cid, names in variants.items() for j in (0, 1, 2)]
    ids = sorted(variants)
    train_ids, test_ids = ids[:80], ids[80:]
    resolved = [(variants[c][0], c) for c in train_ids]
    unresolved = [(variants[c][3],) for c in test_ids]
    d = spark.createDataFrame(dictionary, "name string, id string")
    out, _ = matching.learned_resolution(spark.createDataFrame(unresolved, "name string"),
                                         spark.createDataFrame(resolved, "name string, id string"), d,
                                         min_confidence=0.0)
    truth = {variants[c][3]: c for c in test_ids}
    got = {r["name"]: r["BVD_ID"] for r in out.collect()}
    correct = sum(got.get(n) == c for n, c in truth.items())
    assert correct / len(truth) >= 0.8
    assert all(0.0 <= r["confidence"] <= 1.0 for r in out.collect())


def test_risk_model_learns_a_separable_rejection_rule(spark):
    # Made-up registers: companies with '*' in the ID always get a rejected reply.
    ids = [f"IN{'*' if i % 2 else ''}{i:04d}" for i in range(200)]
    firms = spark.createDataFrame([(i, b, "", None, 2000, f"Name {i}", "", "", "", "") for i, b in enumerate(ids)],
                                  FIRM_YEARS)
    control = spark.createDataFrame([(i, b, "P", 2000, "Parent", "Parent", None, None) for i, b in enumerate(ids)],
                                    CONTROL_YEARS)
    good = json.dumps([{c: "x" for c in ("year", "company_name", "company_international_name",
                                         "establishment_year", "parent_company_name_orbis",
                                         "parent_company_country", "JV", "GUO", "GUO_country",
                                         "parent_company_ownership_years", "sources")}])
    log = spark.createDataFrame([(i, f"{b}_gpt-5_json.json", dt.datetime(2026, 1, 1),
                                  envelope("```bad```" if "*" in b else good)) for i, b in enumerate(ids)],
                                RESPONSE_LOG)
    features = risk.company_features(firms, control)
    labelled = risk.rejection_labels(log).join(features, "BVD_ID")
    last_digit = F.substring("BVD_ID", -1, 1).cast("int")
    train = labelled.where(last_digit < 6)
    test = labelled.where(last_digit >= 6)
    scored = risk.score(risk.fit_risk_model(train), test).collect()
    hits = sum((r["risk"] >= 0.5) == (r["label"] == 1.0) for r in scored)
    assert len(scored) > 50 and hits / len(scored) >= 0.95
