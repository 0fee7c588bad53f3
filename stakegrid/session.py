"""Session settings and the shared work folder.

Jobs that store intermediate tables or cut lineage write below the folder the
cluster names in ``spark.checkpoint.dir``, which must be storage every
executor can reach.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.speculation": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stakegrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; a local session without one gets a new temporary
    folder.  A cluster session without one is an error, because a folder on
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stakegrid-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the checkpoint root for one job run (not yet created)."""
    return f"{checkpoint_root(spark)}/stakegrid/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A path usable by plain Python file IO (shared mounts on a cluster)."""
    return path[len("file:"):] if path.startswith("file:") else path


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path in it; an error if it is unknown."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(local_path(folder))
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows.  Unlike one made from an empty list, it starts no Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def materialize(df, purpose: str):
    """Write ``df`` once to a new Parquet table below the checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint but computes the plan only
    once, and the table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
