"""All stages of the corpus pipeline on small tables with odd rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(4)
    # Words, texts and the key below are made up for the test.
    words = {lang: ["".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(600)]
             for lang, letters in (("en", "etaoinshr"), ("de", "enisratdö"))}
    prose = lambda lang, n: " ".join(draw.choice(words[lang]) + ("." if i % 12 == 11 else "") for i in range(n))
    docs = [(i, prose("de" if i % 5 == 0 else "en", draw.randint(60, 200)), "de" if i % 5 == 0 else "en") for i in range(150)]
    junk = [(i, "$$ ## buy buy buy\n" * draw.randint(1, 40), "en") for i in range(150, 200)]
    long = prose("en", 60_000)
    odd = [(200, docs[3][1], "en"), (201, docs[3][1] + " end", "en"), (3, docs[3][1], "en"), (202, None, "en"), (203, "", None),
           (204, long, "en"), (205, long + " more", "en"), (206, docs[8][1] + " password = hunter2hunter2", None), (None, prose("de", 90), "de")]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, lang, "web", len(text or "")) for i, text, lang in docs + junk + odd]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 150), 0) for i in range(200) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], COLUMNS).schema]
        kept[name] = docs.collect()
    ids = {name: sorted(-1 if row.doc_id is None else row.doc_id for row in rows) for name, rows in kept.items()}
    good = set(ids["quality rules"])
    # Clean documents stay; junk and texts without words go.
    assert len(good & set(range(150))) >= 145 and not good & {*range(150, 200), 202, 203}
    one_of_each = ids["near copies"]
    assert len(one_of_each) == len(set(one_of_each)) and not {200, 201, 205} & set(one_of_each)
    assert {3, 204, -1} <= set(one_of_each)
    texts = " ".join(row.text for row in kept["secrets"])
    assert "hunter2hunter2" not in texts and ids["secrets"] == one_of_each
    assert set(ids["language mix"]) == set(one_of_each)

    rows = corpus_pipeline.run(spark, folder).collect()
    assert {-1 if row.doc_id is None else row.doc_id for row in rows} == set(one_of_each)
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows)


def test_empty_tables(spark, folder, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
