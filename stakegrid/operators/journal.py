"""A journal of single replies: each is saved by the task that received it, before its next call.

Calls are slow and paid, so a reply must outlive the task.  Every reply is a file of its own, named
after its request, on storage that all machines share.  A task that is run again finds the replies
of its earlier attempt there and makes only the calls that are missing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stakegrid.session import file_system

SAVED_REPLY = T.StructType([
    T.StructField("BVD_ID", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
    T.StructField("elapsed_s", T.DoubleType()),
])
# Written into a round whose replies have all reached the reply table.
CLOSED = "_CLOSED"


class Journal:
    """The replies of one round of calls, as files in ``folder``."""

    def __init__(self, folder: str):
        self.files, self.folder = file_system(folder)
        self.files.create_dir(self.folder, recursive=True)

    def _path(self, request: tuple[str, ...]) -> str:
        return f"{self.folder}/{hashlib.sha256(json.dumps(request).encode()).hexdigest()}.json"

    def find(self, *request: str) -> dict[str, Any] | None:
        """The reply saved for a request, if it was answered before."""
        path = self._path(request)
        if self.files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.files.open_input_stream(path) as source:
            return json.loads(source.read())

    def save(self, reply: dict[str, Any], *request: str) -> None:
        """Save a reply.  It appears under its name only when it is complete."""
        path = self._path(request)
        part = f"{self.folder}/.{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as target:
            target.write(json.dumps(reply).encode())
        self.files.move(part, path)


def open_rounds(folder: str) -> list[str]:
    """The rounds below ``folder`` that were not closed, because their run stopped."""
    files, root = file_system(folder)
    rounds = files.get_file_info(fs.FileSelector(root, allow_not_found=True))
    names = sorted(info.base_name for info in rounds if info.type == fs.FileType.Directory)
    return [f"{folder}/{name}" for name in names
            if files.get_file_info(f"{root}/{name}/{CLOSED}").type == fs.FileType.NotFound]


def close_round(folder: str) -> None:
    files, root = file_system(folder)
    files.create_dir(root, recursive=True)
    files.open_output_stream(f"{root}/{CLOSED}").close()


def saved_replies(spark: SparkSession, rounds: list[str]) -> DataFrame:
    """All replies of the given rounds."""
    return spark.read.schema(SAVED_REPLY).option("pathGlobFilter", "*.json").json(rounds)
