"""Open model calls written as request files for an offline batch service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegrid.operators import batches
from stakegrid.plans.enrich_jobs import research_prompts, structure_prompts
from stakegrid.schemas import DEFAULT_MODEL, STAGE_RESEARCH, STAGE_STRUCTURE
from stakegrid.session import materialize, work_dir

MOST_REQUESTS = 1_000
MOST_BYTES = 10_000_000


def batch_request_files(spark: SparkSession, folder: str, model: str = DEFAULT_MODEL, most_requests: int = MOST_REQUESTS,
                        most_bytes: int = MOST_BYTES, target: str | None = None) -> DataFrame:
    """Write all open research and structuring requests below ``target`` and list them as the files hold them.

    Requests longer than ``most_bytes`` are in no file; they are listed without one.
    """
    target = target or work_dir(spark, "batch-requests")
    of_stage = lambda prompts, stage: prompts.select("BVD_ID", "model", F.lit(stage).alias("stage"), "prompt")
    requests = of_stage(research_prompts(spark, folder, model), STAGE_RESEARCH).unionByName(
        of_stage(structure_prompts(spark, folder, model), STAGE_STRUCTURE))
    # Stored, as both the files and the list of requests without one are made from it.
    assigned = materialize(batches.assign_files(batches.request_lines(requests), most_requests, most_bytes), "requests")
    batches.write_request_files(assigned, target)
    written = batches.read_request_files(spark, target).withColumn("stage", F.substring_index("request_id", "_", -1))
    columns = ["request_id", "BVD_ID", "stage", "file", "line", "bytes", "prompt"]
    too_long = assigned.where("file is null").withColumn("line", F.lit(None).cast("bigint"))
    company = F.expr("left(request_id, length(request_id) - length(model) - length(stage) - 2)")
    return written.withColumn("BVD_ID", company).select(columns).unionByName(too_long.select(columns))
