"""Streaming jobs equal their batch counterparts after a stop and restart on the same checkpoint."""

from collections import Counter

from pyspark.sql import functions as F

from stakegrid.operators import quality
from stakegrid.plans import reply_jobs
from stakegrid.schemas import RESPONSE_LOG
from stakegrid.sources.tables import Tables
from stakegrid.streaming import replies as streams


def feed(log, source, lo, hi):
    log.where((F.col("log_id") >= lo) & (F.col("log_id") < hi)).coalesce(1).write.mode("append").parquet(source)


def run_in_two_halves(spark, log, scratch, start):
    source = f"{scratch}/source"
    ids = [r["log_id"] for r in log.select("log_id").orderBy("log_id").collect()]
    middle = ids[len(ids) // 2]
    feed(log, source, ids[0], middle)
    stream = spark.readStream.schema(RESPONSE_LOG).option("maxFilesPerTrigger", 1).parquet(source)
    start(stream).awaitTermination()
    feed(log, source, middle, middle + 10**12)
    stream = spark.readStream.schema(RESPONSE_LOG).option("maxFilesPerTrigger", 1).parquet(source)
    start(stream).awaitTermination()


def test_live_panel_equals_batch_panel(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    store, ckpt = f"{scratch}/panel", f"{scratch}/panel-ckpt"
    run_in_two_halves(spark, t.response_log, scratch,
                      lambda s: streams.start_panel_stream(s, t.firm_years, t.ownership_names, store, ckpt))
    live = Counter(tuple(r) for r in streams.read_live_panel(spark, store).collect())
    batch = Counter(tuple(r) for r in reply_jobs.formatted_panel(spark, folder).collect())
    assert live == batch and batch


def test_failure_alerts_judge_every_row(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    out, ckpt = f"{scratch}/alerts", f"{scratch}/alerts-ckpt"
    run_in_two_halves(spark, t.response_log, scratch, lambda s: streams.start_failure_alerts(s, out, ckpt))
    got = Counter((r["log_id"], r["reason"]) for r in spark.read.parquet(out).collect())
    named = quality.with_failure_reason(
        t.response_log.where(F.col("file_name").rlike(r"^([^_]+)_([^_]+)_(websearch|json)\.json$"))
        .withColumn("stage", F.regexp_extract("file_name", r"_(websearch|json)\.json$", 1)))
    want = Counter((r["log_id"], r["reason"]) for r in named.where(F.col("reason").isNotNull()).collect())
    want.update((r["log_id"], "bad_file_name") for r in t.response_log.where(
        ~F.col("file_name").rlike(r"^([^_]+)_([^_]+)_(websearch|json)\.json$")).collect())
    assert got == want and got
