"""Passages shared with benchmark items, against a plain search for every window."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from stakegrid.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected_overlap(docs, tests, window=10):
    """Per document: its number of words, the words inside shared windows and the items that have one."""
    windows = {}
    for item, text in tests:
        own = words(text)
        if item is not None and own:
            for i in range(max(1, len(own) - window + 1)):
                windows.setdefault(tuple(own[i:i + window]), set()).add(item)
    sizes, found = {len(w) for w in windows}, []
    for doc, text in docs:
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                holders = windows.get(tuple(own[i:i + size]))
                if holders:
                    hit |= set(range(i, i + size))
                    items |= holders
        found.append((doc, len(own), len(hit), tuple(sorted(items))))
    return found


def test_every_document_of_the_table(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        tables = {name: [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/{name}.parquet").select(key, "text").collect()]
                  for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))}
        expected = {(doc, n, hit, len(items), hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest(), hit > 0)
                    for doc, n, hit, items in expected_overlap(tables["documents"], tables["benchmark"])}
        assert {tuple(r) for r in jobs.benchmark_overlap(spark, f"{data_dir}/{folder}").collect()} == expected
        assert any(r[5] for r in expected)


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_odd_texts_and_many_parts(spark, part_bytes):
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(["a", "B", "é", "7", "x-y", "日本"]) for _ in range(n))
    tests = [(i, some(draw.choice([1, 2, 9, 10, 11, 30]))) for i in range(12)]
    tests += [(3, tests[3][1]), (90, None), (None, some(12)), (91, ""), (92, "?!"), (93, tests[5][1].upper())]
    docs = [(i, some(draw.choice([0, 1, 5, 40, 400]))) for i in range(40)]
    docs += [(50, None), (51, "..."), (52, docs[7][1]), (52, docs[7][1]), (None, some(300)), (53, " ".join(t or "" for _, t in tests)),
             (54, some(60_000))]
    found = decontamination.find_tests(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(tests, "item_id long, text string"),
        window=10, part_bytes=part_bytes)
    rows = found.select("doc_id", F.col("matches")[0]["n_words"], decontamination.covered_words(),
                        F.array_sort(decontamination.found_items())).collect()
    assert sorted(((*r[:3], tuple(r[3])) for r in rows), key=str) == sorted(expected_overlap(docs, tests), key=str)


def test_longest_passages_and_removal(spark):
    # The texts are made up for the test.
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, f"Start: {item}; and then {item[:48]}!", "keeps"), (2, item[:40], "short"), (3, None, None)],
                                 "doc_id long, text string, Matches string")
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    passages = decontamination.find_tests(docs, tests, keep=["doc_id"]).where("doc_id = 1").first().matches[0].passages
    assert [tuple(p) for p in passages] == [(1, 12), (15, 10)]
    kept = decontamination.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}
    none = tests.where("false")
    assert decontamination.drop_contaminated(docs, none).count() == 3
    assert decontamination.drop_contaminated(docs.where("false"), tests).count() == 0
