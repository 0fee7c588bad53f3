"""Token-id files in Simple-8b coding.

A 64-bit word holds a 4-bit selector and 60 bits of values; the selector says how
many values of how many bits follow.  Values over 60 bits are kept in full in front
of the words, and an escape word refers to them.  Documents are gathered into blocks;
each block knows how many ids the file holds before it and where its documents end, so
blocks are read independently and decoded with a few array operations.

The files are Parquet files with one row per block.  Spark commits them, so a task
that is repeated after the loss of an executor leaves no partial file.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakegrid.llm.bpe import LibraryCodec, share_codec
from stakegrid.llm.text import map_batches, slices

# Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
LIMITS = np.array([1 << int(b) for b in BITS[1:]], dtype=np.uint64)
# The narrowest selector of each small value, to look up instead of searching.
NEED = (np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right") + 1).astype(np.uint8)

BLOCK_IDS = 1 << 17


# No word reaches from one lane of values into the next, so all lanes are walked through at once.
LANE = 1_024


def _word_starts(selector: np.ndarray) -> np.ndarray:
    """The places where words begin, given the selector that a word at each place would have."""
    following = np.append(np.arange(len(selector)) + COUNTS[selector], len(selector))
    at = np.arange(0, len(selector), LANE)
    ends = np.minimum(at + LANE, len(selector))
    starts = np.zeros(len(selector), dtype=bool)
    while len(at):
        starts[at] = True
        at = following[at]
        at, ends = at[at < ends], ends[at < ends]
    return np.flatnonzero(starts)


def pack(values: np.ndarray) -> bytes:
    """Code unsigned 64-bit integers as Simple-8b words."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    size = len(values)
    # The narrowest selector that each value fits; 16 for values that need the escape.
    need = (NEED[values] if size and values.max() < len(NEED)
            else (np.searchsorted(LIMITS, values, side="right") + 1).astype(np.uint8))
    escapes = values[need == 16]
    selector = np.where(need == 16, 0, 15).astype(np.uint8)
    place = np.arange(size) % LANE
    widest, span = need, 1  # widest[i]: the largest need among the span values from i on
    for s in range(14, 0, -1):
        count = int(COUNTS[s])
        if count > size:
            break
        while span * 2 <= count:
            widest = np.maximum(widest[:-span], widest[span:])
            span *= 2
        over = widest if span == count else np.maximum(widest[:size - count + 1], widest[count - span:])
        selector[:size - count + 1][(over <= s) & (place[:size - count + 1] <= LANE - count)] = s
    starts = _word_starts(selector)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == 0:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
        elif s > 1:
            part = values[starts[rows][:, None] + np.arange(COUNTS[s])]
            part <<= (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
            words[rows] |= np.bitwise_or.reduce(part, axis=1)
    head = np.array([len(escapes)], dtype="<u8")
    return head.tobytes() + escapes.astype("<u8").tobytes() + words.astype("<u8").tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The integers that ``pack`` coded."""
    raw = np.frombuffer(data, dtype="<u8")
    escapes, words = raw[1:1 + int(raw[0])], raw[1 + int(raw[0]):]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    values = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    for s in np.unique(selectors):
        rows = np.flatnonzero(selectors == s)
        first = ends[rows] - COUNTS[s]
        if s == 0:
            values[first] = escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
        elif s > 1:
            shifts = (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
            part = (words[rows][:, None] >> shifts) & np.uint64((1 << int(BITS[s])) - 1)
            values[first[:, None] + np.arange(COUNTS[s])] = part
    return values


# Texts are encoded in large parts here; beside the ids a task keeps little else.
PART_BYTES = 16 << 20


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every whole text and write the ids below ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document.  A null text counts as empty and a null id comes
    first.  The rows are dealt out by ranges of ``doc_id``; ``part`` numbers the ranges.
    """
    codec = share_codec(docs.sparkSession, LibraryCodec, tokenizer_file)
    schema = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                        ("payload", pa.binary())])

    def encode(batches):
        encode_batch = codec().encode_batch
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, PART_BYTES):
            ids, ends = encode_batch(batch["text"], PART_BYTES)
            ids = np.insert(ids, ends, end_id)
            ends += np.arange(1, len(ends) + 1)
            doc_ids, row, first = batch["doc_id"], 0, 0
            while row < len(ends):
                # Whole documents up to the size of a block, one at least.
                until = max(row + 1, int(np.searchsorted(ends, first + BLOCK_IDS, side="right")))
                last = int(ends[until - 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([before]), pa.array([last - first]),
                    pa.array([doc_ids[row:until].to_pylist()], pa.list_(pa.int64())),
                    pa.array([ends[row:until] - first], pa.list_(pa.int64())),
                    pa.array([pack(ids[first:last])], pa.binary())], schema=schema)
                row, before, first = until, before + last - first, last

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part int, ids_before long, n_ids long, doc_ids array<long>, "
                         "doc_ends array<long>, payload binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks below ``path``, each with ``start``, the ids of all files before it."""
    blocks = spark.read.parquet(path)
    # One row per file, whatever the number of documents.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return (blocks.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("offset") + F.col("ids_before")).drop("offset"))


def document_checksums(blocks: DataFrame) -> DataFrame:
    """Decode every block; per document its place, its number of ids and their crc32."""

    def start():
        def convert(batch):
            doc_ids, starts, counts, sums = [], [], [], []
            for row in batch.to_pylist():
                ids = unpack(row["payload"]).astype("<u4")
                first = 0
                for doc_id, end in zip(row["doc_ids"], row["doc_ends"]):
                    doc_ids.append(doc_id)
                    starts.append(row["start"] + first)
                    counts.append(end - first)
                    sums.append(zlib.crc32(ids[first:end].tobytes()))
                    first = end
            return {"doc_id": doc_ids, "start": starts, "n_tokens": counts, "ids_crc32": sums}

        return convert

    return map_batches(blocks.select("start", "doc_ids", "doc_ends", "payload"), start,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")
