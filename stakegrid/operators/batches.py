"""Model requests as files for an offline batch service, which answers them later at a lower price.

Each line of a file is one request as a JSON object.  The service limits both the number of
requests and the bytes of a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.functions.ordering import with_running_total

REQUEST = "request_id string, model string, prompt string"


def request_lines(requests: DataFrame) -> DataFrame:
    """Add ``line``, the JSON object of each request, and ``bytes``, its length with the line break.

    ``requests`` holds ``BVD_ID``, ``model``, ``stage`` and ``prompt``.  The object's ``request_id`` is the
    name under which the reply is saved.
    """
    named = requests.withColumn("request_id", F.concat_ws("_", "BVD_ID", "model", "stage"))
    lines = named.withColumn("line", F.to_json(F.struct("request_id", "model", "prompt")))
    return lines.withColumn("bytes", F.octet_length("line").cast("bigint") + 1)


def assign_files(lines: DataFrame, most_requests: int, most_bytes: int) -> DataFrame:
    """Add ``file``, the name of the file that each line goes to; null if it exceeds a whole file.

    A line's share of a file is the larger of its shares of the two limits.  Lines of more than half a
    file get their own.  The others are cut wherever their running total passes another half,
    so that the last line still fits, and files are at least half full on average.
    """
    whole = most_requests * most_bytes
    share = F.greatest(F.col("bytes") * most_requests, F.lit(most_bytes).cast("bigint"))
    sized = lines.withColumn("share", F.when(F.col("bytes") <= most_bytes, share))
    small = F.col("share") * 2 <= whole
    placed = with_running_total(sized.withColumns({"small": small, "filled": F.when(small, F.col("share"))}),
                                [F.col("request_id")], "filled", "total")
    shared = F.concat(F.lit("shared-"), F.expr(f"(total - filled) * 2 div {whole}"))
    alone = F.concat(F.lit("single-"), F.sha2("request_id", 256))
    return placed.withColumn("file", F.when(F.col("small"), shared).when(~F.col("small"), alone)).drop(
        "share", "small", "filled", "total")


def write_request_files(assigned: DataFrame, target: str) -> None:
    """Write every line that has a file; each file is one folder ``file=...`` below ``target`` with one part."""
    (assigned.where("file is not null").select("file", "line").repartition("file")
     .write.partitionBy("file").option("lineSep", "\n").option("compression", "none").text(target))


def read_request_files(spark: SparkSession, target: str) -> DataFrame:
    """One row per request in the files: ``request_id``, ``model``, ``prompt``, ``file``, ``line`` from 1 and ``bytes``."""
    # A file has a size limit, so it is read whole, which keeps its lines in order.
    files = spark.read.schema("value string, file string").text(target, wholetext=True)
    lines = files.select("file", F.posexplode(F.split(F.rtrim(F.col("value"), F.lit("\n")), "\n")).alias("place", "text"))
    return lines.select(F.from_json("text", REQUEST).alias("request"), "file", (F.col("place") + 1).cast("bigint").alias("line"),
                        (F.octet_length("text") + 1).cast("bigint").alias("bytes")).select("request.*", "file", "line", "bytes")
