"""Structured Streaming over the reply log: the live panel, hourly spend, failure alerts.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts from the last committed batch.  Sinks are replay-safe: a batch that
runs again after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stakegrid.functions.cells import parse_json
from stakegrid.operators.costs import cost_nano
from stakegrid.operators.names import first_company_names, name_id_dictionary
from stakegrid.operators.panel import format_with_lookups
from stakegrid.operators.quality import judge_each_reply
from stakegrid.operators.replies import envelope_ok, parse_file_names, parse_tables, reply_cells
from stakegrid.schemas import PANEL_COLUMNS, PANEL_SCHEMA, STAGE_STRUCTURE
from stakegrid.plans.store import write_panels
from stakegrid.session import materialize, path_exists

PANEL_OUTPUT = [*PANEL_COLUMNS, "model", "row_pos", "owner_pos"]

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("BVD_ID", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("log_id", T.LongType()), T.StructField("saved_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
LIVE_ROWS_SCHEMA = T.StructType([
    *PANEL_SCHEMA.fields, T.StructField("model", T.StringType()),
    T.StructField("row_pos", T.LongType()), T.StructField("owner_pos", T.LongType()),
    T.StructField("log_id", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def _overwrite_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def start_panel_stream(replies: DataFrame, firm_years: DataFrame, ownership_names: DataFrame,
                       store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep a formatted panel current while reply rows stream in.

    Per batch, the newest structured reply per (company, model) among the
    batch's rows is a candidate; candidates and their formatted rows are
    stored under the batch id.  :func:`read_live_panel` keeps, per key, the
    candidate with the greatest (saved_at, log_id) over all batches, so a late
    row with an older save time never replaces a newer reply.  Every arriving row
    that cannot become panel rows is stored as a reject, whatever its stage.

    The names of companies and owners are looked up as they stand when the stream starts.
    """
    company_names = materialize(first_company_names(firm_years), "company-names")
    dictionary = materialize(name_id_dictionary(ownership_names), "name-dictionary")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_file_names(batch).where(F.col("stage") == STAGE_STRUCTURE)
        latest = (parsed.groupBy("BVD_ID", "model")
                  .agg(F.max_by("log_id", F.struct("saved_at", "log_id")).alias("log_id"),
                       F.max("saved_at").alias("saved_at")))
        bodies = (latest.join(batch.select("log_id", "body"), "log_id")
                  .withColumn("stage", F.lit(STAGE_STRUCTURE)).persist())
        panel = format_with_lookups(reply_cells(parse_tables(bodies), complete_only=True), company_names, dictionary)
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        _overwrite_batch(latest.select("BVD_ID", "model", "log_id", "saved_at", tag), f"{store}/candidates")
        panel_rows = bodies.select("BVD_ID", "model", "log_id").join(panel, ["BVD_ID", "model"])
        _overwrite_batch(panel_rows.select(*PANEL_OUTPUT, "log_id", tag), f"{store}/rows")
        _overwrite_batch(judge_each_reply(batch).withColumn("batch_id", tag), f"{store}/rejects")
        bodies.unpersist()

    return (replies.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_live_panel(spark: SparkSession, store: str) -> DataFrame:
    """The maintained panel: rows of the newest candidate reply of every (company, model)."""
    if not path_exists(spark, f"{store}/candidates"):
        raise FileNotFoundError(f"no panel stream output in {store}")
    candidates = spark.read.schema(CANDIDATES_SCHEMA).parquet(f"{store}/candidates")
    current = (candidates.groupBy("BVD_ID", "model")
               .agg(F.max_by("log_id", F.struct("saved_at", "log_id")).alias("log_id")))
    rows = spark.read.schema(LIVE_ROWS_SCHEMA).parquet(f"{store}/rows")
    return rows.join(current, ["BVD_ID", "model", "log_id"], "left_semi").select(*PANEL_OUTPUT)


def start_cost_stream(replies: DataFrame, model_rates: DataFrame, output: str, checkpoint: str,
                      **trigger) -> StreamingQuery:
    """Calls and spend per model and UTC hour of save time, over every row however late.

    The aggregation state is kept in the checkpoint; with no watermark, late
    rows still update their hour.  State holds one row per model and hour.
    Each batch rewrites the complete result, so a replayed batch changes nothing.
    """
    parsed = parse_file_names(replies).withColumn("_v", parse_json("body"))
    ok = F.coalesce(envelope_ok(F.col("_v")), F.lit(False))
    tokens = {c: F.when(ok, F.try_variant_get("_v", f"$.response.usage.{c}", "bigint"))
              for c in ("input_tokens", "cached_tokens", "output_tokens")}
    rates = model_rates.select("model", "input_rate", "cached_rate", "output_rate", F.lit(True).alias("_rated"))
    priced = (parsed.withColumns({"ok": ok, **tokens}).drop("_v", "body")
              .join(F.broadcast(rates), "model", "left"))
    priced = priced.withColumn("cost_nano", cost_nano(F.col("ok"), F.col("input_tokens"),
                                                      F.col("cached_tokens"), F.col("output_tokens")))
    hourly = (priced.groupBy("model", F.window("saved_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("calls"),
                   F.when(F.max("_rated"), F.coalesce(F.sum("cost_nano"), F.lit(0))).alias("cost_nano"))
              .select("model", F.col("w.start").alias("window_start"), "calls", "cost_nano"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return (hourly.writeStream.outputMode("complete").foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_failure_alerts(replies: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append one alert row per arriving reply file that cannot become panel rows.

    Each row is judged on its own.  The file sink with a checkpoint writes
    every alert exactly once.
    """
    alerts = judge_each_reply(replies).select("log_id", "file_name", "saved_at", "reason")
    return (alerts.writeStream.format("parquet").outputMode("append").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def compact_live_panel(spark: SparkSession, store: str, target: str) -> str:
    """Store the current live panel as a panel store at ``target`` (superseded rows left behind)."""
    return write_panels(read_live_panel(spark, store), target)
