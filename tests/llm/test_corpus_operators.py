"""Operators over a whole corpus against brute force: similarity, neighbours, curve order and mixing."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stakegrid.llm import hilbert_shards, jobs, mixing, ngram_join, permutation_index


def made_up_texts():
    """Chains of edited copies around one text, exact copies, a shared passage and odd rows."""
    draw = np.random.default_rng(1)
    word = lambda n: [f"w{i}" for i in draw.integers(0, 5_000, n)]
    base, passage, texts = word(120), word(60), [None, "", "a b", "A  b", "b a", "one"]
    for _ in range(120):
        copy = list(base)
        for place in draw.integers(0, 120, draw.integers(1, 5)):
            copy[place] = word(1)[0]
        texts.append(" ".join(copy))
    texts += [" ".join(word(40) + passage + word(40)) for _ in range(60)] + [" ".join(base)] * 20
    return texts + [" ".join(word(3_000))] * 2


def brute_force_groups(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i:i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(len(own), g) for own, g in zip(sets, group)]


def test_similar_groups_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    for block_nodes, block_shingles in ((4_096, 2_000_000), (16, 2_000)):  # whole groups, and many blocks
        monkeypatch.setattr(ngram_join, "BLOCK_NODES", block_nodes)
        monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block_shingles)
        rows = sorted(ngram_join.similar_groups(docs, words=4, percent=85).collect())
        assert [(row.n_shingles, row.component_id) for row in rows] == brute_force_groups(texts, 4, 85)


def test_common_keys_are_counted_without_gathering_them(spark, capsys):
    nodes = spark.createDataFrame([(i, [1, 10 + i // 2, 100 + i]) for i in range(6)], "id long, firsts array<long>")
    shared = ngram_join._shared_keys(nodes)
    assert sorted((row.id, row.key, row._rows) for row in shared.collect()) == sorted(
        [(i, 1, 6) for i in range(6)] + [(i, 10 + i // 2, 2) for i in range(6)])
    shared.explain()
    assert "Window" not in capsys.readouterr().out


def test_similar_groups_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.similar_groups(docs).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    near, other = " ".join(f"w{i}" for i in range(100)), "quite another text of seven words"
    rows = [(7, near)] * 3 + [(5, near + " end"), (None, near), (8, other), (8, other), (8, "same id but new words here")]
    rows += [(None, "a text without any id")] * 4 + [(3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = ngram_join.keep_one_of_each(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [
        (5, near + " end"), (8, other), (8, "same id but new words here"), (None, "a text without any id"),
        (3, None), (3, None)]))


def test_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(3_000, 32))
    rows[10] = rows[20]
    data = [(i, row.tolist()) for i, row in enumerate(rows)]
    data += [(9_000, None), (9_020, [0.0] * 32), (9_040, [float("nan")] * 32), (9_060, [None] * 32), (None, [1.0] * 32)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    monkeypatch.setattr(permutation_index, "BLOCK_VECTORS", 1_000)
    found = permutation_index.nearest(vectors, F.col("vec_id") % 20 == 0, 10).toPandas()
    hits = []
    for query, own in found.groupby("query_id"):
        score = rows @ rows[query]
        score[query] = -np.inf
        assert list(own.sort_values("rank").score) == sorted(own.score, reverse=True) and len(own) == 10
        hits.append(len(set(np.argsort(-score)[:10]) & set(own.vec_id)) / 10)
    assert len(hits) == 150 and np.mean(hits) >= 0.9


def test_inverted_files_give_the_footrule_distance(monkeypatch):
    monkeypatch.setattr(permutation_index, "LISTED_PIVOTS", 5)
    draw = np.random.default_rng(6)
    rows, pivots = draw.normal(size=(50, 8)), draw.normal(size=(12, 8))
    lists = permutation_index.nearest_pivots(rows, pivots)
    files = permutation_index.inverted_files(lists, len(pivots))
    assert sum(len(posted) for posted, _ in files) == lists.size
    for own in lists:
        expected = [sum(abs(place - list(other).index(pivot)) if pivot in other else 5 for place, pivot in enumerate(own))
                    for other in lists]
        assert list(permutation_index.footrule_distances(own, files, len(rows))) == expected


@pytest.mark.parametrize("size", [500, 2_000, 16_000])
def test_recall_at_every_size(size):
    draw = np.random.default_rng(size)
    rows = draw.normal(size=(size, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    asked, ids = np.arange(0, size, size // 100), np.arange(size)
    pivots = rows[draw.permutation(size)[:permutation_index.PIVOTS]]
    _, found, _ = permutation_index.search_block(rows[asked], asked, rows, ids, pivots, 20)
    scores = rows[asked] @ rows.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(true, found.reshape(-1, 20))]) >= 0.9


def test_neighbours_in_a_large_block():
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(8_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for copies in (0, 2_700):  # all distinct, and a third of them equal
        rows[draw.permutation(8_000)[:copies]] = rows[0]
        ids, pivots = draw.permutation(8_000), np.unique(rows, axis=0)
        pivots = pivots[draw.permutation(len(pivots))[:permutation_index.PIVOTS]]
        asked = np.arange(0, 8_000, 40)
        query_ids, found, _ = permutation_index.search_block(rows[asked], ids[asked], rows, ids, pivots, 20)
        hits = []
        for at in asked:
            score = (rows * rows[at]).sum(axis=1)
            score[at] = -np.inf
            true, own = ids[np.lexsort((ids, -score))[:20]], found[query_ids == ids[at]]
            hits.append(len(set(true) & set(own)) / 20)
            if copies and (rows[at] == rows[0]).all():
                assert list(own) == list(true)
        assert np.mean(hits) >= 0.9


def test_hilbert_curve_steps_to_a_neighbour(spark):
    cells = spark.range(8 ** 3).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).alias(f"x{i}") for i in range(3)])
    rows = cells.withColumn("at", hilbert_shards.hilbert_index([F.col(f"x{i}") for i in range(3)], 3)).orderBy("at").collect()
    assert [row["at"] for row in rows] == list(range(8 ** 3))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 9 == 0 else f"src{i % 7}", i % 50 or None) for i in range(1_003)] + [(5, "src5", 5)] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    cut = hilbert_shards.shard_in_curve_order(table, ["source", "size"], "doc_id", 40)
    found = cut.toPandas().groupby("shard").slot.agg(lambda slots: sorted(slots))
    assert len(found) == 40 and sum(map(len, found)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in found) and set(map(len, found)) == {25, 26}
    assert hilbert_shards.shard_in_curve_order(table.limit(0), ["source", "size"], "doc_id", 40).count() == 0


def test_mix_reaches_its_targets(spark):
    words = {"a": "red green blue", "b": "uno dos tres"}
    rows = [(i, "a" if i % 5 else "b") for i in range(2_000)]
    rows = [(i, kind, f"{words[kind]} {words[kind]} {i}") for i, kind in rows] + [(9_999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    mix = mixing.fit_mix(docs, weights={"a": 1, "b": 1}, least_rate=1.0)
    tokens = mixing.mix_documents(docs, mix).groupBy("lang").count().toPandas().set_index("lang")["count"]
    assert tokens["a"] == 1_600 and abs(tokens["b"] - 1_600) < 80
    assert mixing.document_rates(docs, mix).where("copies < 1").count() == 0
    assert mixing.document_rates(docs.limit(0), mixing.fit_mix(docs.limit(0))).count() == 0


def test_rare_domains_and_repeated_texts_are_learned(spark):
    rows = [("a", f"red green {i}") for i in range(6_000)] + [("b", f"uno dos {i}") for i in range(3)]
    rows += [("c", "same words")] * 5_000 + [("c", f"eins zwei {i}") for i in range(50)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    classifier = mixing.learn_domains(docs, "lang")
    assert classifier.domains == ["a", "b", "c"] and {"uno", "eins", "same", "red"} <= set(classifier.index)
    _, odds = classifier.posteriors(pa.array(["red green", "uno dos uno dos", "eins zwei"]))
    assert list(odds.argmax(axis=1)) == [0, 1, 2]
    with pytest.raises(ValueError, match="unknown domains"):
        mixing.fit_mix(docs, weights={"a": 1, "d": 1})


def test_shards_keep_columns_of_any_name(spark, data_dir):
    """Sizes, checksums and the equal row counts of all documents, and helper names as columns of the input."""
    docs = {row.doc_id: (row.text or "").encode() for row in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    rows = jobs.document_shards(spark, f"{data_dir}/sf0.01").collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in docs.items()}
    places = Counter(row.shard for row in rows)
    assert set(places) == set(range(40)) and max(places.values()) - min(places.values()) <= 1
    assert {(row.shard, row.slot) for row in rows} == {(shard, i) for shard, n in places.items() for i in range(n)}
    named = spark.range(50).select("id", *[(F.col("id") * 2).alias(name) for name in ("_row", "_curve", "_part", "whole", "curve", "slot")])
    cut = hilbert_shards.shard_in_curve_order(named, ["_row", "whole"], "id", 4)
    assert cut.columns == ["id", "_row", "_curve", "_part", "whole", "curve", "shard", "slot"]
    assert all(r._row == r._curve == r._part == r.whole == r.curve == 2 * r.id for r in cut.collect())
