"""Round trips of the file formats and the stored tables."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakegrid.plans.store import append_replies, compact_panels, read_panels, read_replies, write_panels
from stakegrid.schemas import OWNERSHIP_NAMES, PANEL_COLUMNS, PANEL_FILES, STORED_REPLY
from stakegrid.sources import csv_files, stata

# Deliberately awkward text, made up for the test.
ODD_TEXT = ["plain", "with, comma", 'with "quotes"', "line\nbreak", " lead and trail ", "", None,
            "Café Ünïcode", "IN*123", "cr\rlf"]


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    rows = [(i, t, t, t, t) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, OWNERSHIP_NAMES)
    path = f"{scratch}/names"
    csv_files.write_csv(df.repartition(3), path)
    back = {r["src_row"]: r["CompanyName"] for r in csv_files.read_csv(spark, path, OWNERSHIP_NAMES).collect()}
    expected = {i: (None if t == "" else t) for i, t in enumerate(ODD_TEXT)}
    assert back == expected


def test_panel_text_is_aligned_by_header(spark):
    new = "BVD_ID,year,JV,sources\nA,1995,1.0,\"u1, u2\"\nA,1996,n/a,\"multi\nline\"\n\n"
    old = "year,BVD_ID,GUO\n1997.0,B,NA\n"
    empty = "BVD_ID,year\n"
    files = spark.createDataFrame([(1, "A_m_panel.csv", dt.datetime(2026, 1, 1), new),
                                   (2, "B_m_panel.csv", dt.datetime(2026, 1, 1), old),
                                   (3, "C_m_panel.csv", dt.datetime(2026, 1, 1), empty)], PANEL_FILES)
    text = {(r["file_name"], r["line"]): r for r in csv_files.panel_union(files).collect()}
    assert len(text) == 3
    assert text[("A_m_panel.csv", 1)]["sources"] == "u1, u2"
    assert text[("A_m_panel.csv", 2)]["sources"] == "multi\nline"
    assert text[("B_m_panel.csv", 1)]["year"] == "1997.0" and text[("B_m_panel.csv", 1)]["GUO"] == "NA"
    typed = {(r["file_id"], r["line"]): r for r in csv_files.typed_panel_rows(files).collect()}
    assert typed[(1, 1)]["JV"] == 1 and typed[(1, 2)]["JV"] is None
    assert typed[(2, 1)]["year"] == 1997 and typed[(2, 1)]["GUO"] is None


def test_parsed_panel_records_leave_in_pieces():
    body = "year,sources\n" + "".join(f"{n},{'x' * 1000}\n" for n in range(3000))
    files = pa.record_batch({"file_id": [7, 8, 9], "body": [body, None, body]})
    schema = to_arrow_schema(StructType.fromDDL("file_id long, line long, header array<string>, fields array<string>"))
    pieces = list(csv_files._split_records(iter([files]), schema))
    assert len(pieces) > 1 and max(piece.nbytes for piece in pieces) < 2 * csv_files.PIECE_CHARS
    rows = pa.Table.from_batches(pieces)
    assert rows["file_id"].to_pylist() == [7] * 3000 + [9] * 3000
    assert rows["line"].to_pylist() == [*range(1, 3001)] * 2
    assert [fields[0] for fields in rows["fields"].to_pylist()] == [str(n) for n in range(3000)] * 2


def test_panel_files_are_parsed_without_python_workers_and_read_as_the_csv_module_does(spark):
    # Awkward panel texts, made up for the test.
    bodies = ["a,b\n1,2\n", "a,b\r\n\r\n,\r\n\"\"\n", 'a\n"x ""y"" \n z",w\rlast,', 'a,b\n"open, to\nthe end', 'a\nin"side,"past"er "x",""""\n',
              "", None, "\n\n", "only,header", '"a ""b""","c\nd"\n,,\n', "a\n\"" + '""\n,' * 50_000 + "\"\n" + "é," * 50_000]
    files = pa.record_batch({"file_id": range(len(bodies)), "body": bodies})
    schema = StructType.fromDDL("file_id long, line long, header array<string>, fields array<string>")
    expected = pa.Table.from_batches(csv_files._split_records(iter([files]), to_arrow_schema(schema))).to_pylist()
    records = csv_files.csv_records(spark.createDataFrame([*enumerate(bodies)], "file_id long, body string"), "file_id")
    assert "InArrow" not in records._jdf.queryExecution().toString()
    assert [row.asDict() for row in records.orderBy("file_id", "line").collect()] == expected


def test_stata_shards_of_wide_rows_hold_fewer_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(stata, "SHARD_BYTES", 20_000)
    df = spark.range(100).select("id", F.repeat(F.lit("x"), F.lit(1000)).alias("sources"),
                                 F.repeat(F.lit("y"), F.lit(3000)).alias("GUO"))
    files = stata.export_stata(df, f"{scratch}/wide", ["id", "sources", "GUO"], ["id"]).collect()
    assert sum(file["rows"] for file in files) == 100 and max(file["rows"] for file in files) < 20


def test_stata_export_and_decode_round_trip(spark, scratch):
    rows = [(f"ID{i}", 1995 + i if i % 3 else None, "Café \"x\"" if i % 2 else None) for i in range(7)]
    df = spark.createDataFrame(rows, "BVD_ID string, year bigint, sources string") \
        .withColumn("k", F.monotonically_increasing_id())
    folder = f"{scratch}/dta"
    manifest = stata.export_stata(df, folder, ["BVD_ID", "year", "sources"], ["BVD_ID"], rows_per_file=3)
    manifest.write.parquet(f"{scratch}/manifest")
    files = spark.read.parquet(f"{scratch}/manifest").collect()
    assert sum(r["rows"] for r in files) == 7 and len(files) >= 2
    decoded = stata.read_stata_files(spark, folder, df.select("BVD_ID", "year", "sources").schema).collect()
    got = sorted((r["BVD_ID"], r["year"], r["sources"]) for r in decoded)
    assert got == sorted((b, y, s if s is not None else "") for b, y, s in rows)
    frame = pd.read_stata(os.path.join(folder, files[0]["file"]))
    assert "index" not in frame.columns


def test_reply_sink_is_idempotent(spark, scratch):
    rows = [(1, "IN*1", "gpt-5", "json", dt.datetime(2026, 1, 1), "{}"),
            (2, "IN2", "gpt-5", "websearch", dt.datetime(2026, 1, 2), "{}")]
    batch = spark.createDataFrame(rows, STORED_REPLY)
    path = f"{scratch}/replies"
    append_replies(batch, path)
    append_replies(batch, path)
    back = sorted(tuple(r) for r in read_replies(spark, path).select(*[f.name for f in STORED_REPLY]).collect())
    assert back == sorted(rows)


def test_panel_store_replaces_only_written_companies(spark, scratch):
    schema = ", ".join(f"{c} {'bigint' if c in ('year', 'establishment_year', 'JV') else 'string'}"
                       for c in PANEL_COLUMNS) + ", model string"

    def rows(company, n, tag):
        base = {c: None for c in PANEL_COLUMNS}
        return [tuple({**base, "BVD_ID": company, "year": 1995 + i, "sources": tag}[c] for c in PANEL_COLUMNS)
                + ("gpt-5",) for i in range(n)]

    path = f"{scratch}/panels"
    write_panels(spark.createDataFrame(rows("A*1", 2, "old") + rows("B", 3, "old"), schema), path)
    write_panels(spark.createDataFrame(rows("A*1", 1, "new"), schema), path)
    got = sorted((r["BVD_ID"], r["sources"]) for r in read_panels(spark, path).collect())
    assert got == [("A*1", "new"), ("B", "old"), ("B", "old"), ("B", "old")]
    compact_panels(spark, path, f"{scratch}/compacted")
    assert sorted((r["BVD_ID"], r["sources"]) for r in read_panels(spark, f"{scratch}/compacted").collect()) == got
    assert spark.read.parquet(f"{scratch}/compacted/rows").select("gen").distinct().count() == 1


def test_a_very_long_field_is_read(spark):
    long = "s" * 200_000
    files = spark.createDataFrame([(1, f"year,sources\n1999,{long}\n")], "file_id long, body string")
    assert [row.sources for row in csv_files.typed_panel_rows(files, "file_id").collect()] == [long]
