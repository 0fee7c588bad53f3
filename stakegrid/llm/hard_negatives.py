"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

Components are scaled to whole numbers.  For each anchor and each group of eight dimensions a
table holds the sums of all 256 subsets of the anchor's components.  The candidates' components
are cut into bit planes, and eight dimensions of a plane form a byte: an index into the table.
Adding the looked-up sums and doubling from plane to plane gives the whole inner product.

Anchors meet all candidates in blocks of bounded size.  The candidates of a block are held as
bytes while the anchors stream past them, so no task needs more than a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.llm.vectors import finite_vectors, matrix
from stakegrid.session import materialize

GROUP = 8
BLOCK_CANDIDATES = 8_192
BLOCK_ANCHORS = 65_536
# Anchors whose tables are held at a time; they fit a processor's cache.
TABLE_ANCHORS = 32
# Larger components could take a score beyond 64 bits.
LARGEST = float(1 << 18)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The bits of whole numbers as bytes (plane, group of eight dimensions, row), highest plane first.

    The first plane holds the signs: it counts negatively, as in two's complement.
    """
    planes = 1 + max(int(rows.max(initial=0)), int(-rows.min(initial=0)) - 1, 0).bit_length()
    return np.stack([np.packbits((rows >> plane) & 1, axis=1, bitorder="little").T.copy()
                     for plane in reversed(range(planes))])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the chosen components of every anchor."""
    groups = -(-anchors.shape[1] // GROUP)
    padded = np.zeros((groups * GROUP, len(anchors)), dtype=anchors.dtype)
    padded[:anchors.shape[1]] = anchors.T
    padded = padded.reshape(groups, GROUP, len(anchors))
    sums = np.zeros((groups, 1 << GROUP, len(anchors)), dtype=anchors.dtype)
    for bit in range(GROUP):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[:, bit, None]
    return sums


def exact_scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of the candidates in ``planes`` (rows) with anchors (columns), in whole numbers."""
    # Half the range is left for the doubling.
    small = np.abs(anchors).sum(axis=1).max(initial=0) << len(planes) < 1 << 31
    sums = subset_sums(anchors.astype(np.int32 if small else np.int64))
    scores = np.zeros((planes.shape[2], len(anchors)), dtype=sums.dtype)
    looked_up = np.empty_like(scores)
    for number, plane in enumerate(planes):
        scores <<= 1
        for table, index in zip(sums, plane):
            np.take(table, index, axis=0, out=looked_up)
            scores += looked_up
        if number == 0:
            np.negative(scores, out=scores)
    return scores


def first_rows(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, best first; ties go to the earlier row."""
    if len(rows) > k:
        own = scores[rows]
        rows = rows[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return rows[np.argsort(-scores[rows], kind="stable")][:k]


# Of one anchor: its row, the candidates' scores, ids and labels; returns result columns.
Choose = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]


def _search(candidates: DataFrame, anchors: DataFrame, scale: int, choose: Choose, schema: str) -> DataFrame:
    """Score every anchor against every candidate and return what ``choose`` picks in each block."""
    counts = [max(1, math.ceil(df.count() / size)) for df, size in ((candidates, BLOCK_CANDIDATES), (anchors, BLOCK_ANCHORS))]
    own = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(13)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    extra = [c for c in anchors.columns if c not in candidates.columns]
    held = candidates.withColumns({"turn": F.lit(0), "block": own(counts[0])}).withColumn("part", every(counts[1]))
    passing = anchors.withColumns({"turn": F.lit(1), "part": own(counts[1])}).withColumn("block", every(counts[0]))
    order = ["block", "part", "turn"]
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, planes, ids, labels = None, [], None, None, None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in order])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
            found = []
            for first, end in zip(cuts, cuts[1:]):
                block, part, turn = keys[:, first].tolist()
                if cell != (block, part):
                    cell, waiting, planes = (block, part), [], None
                rows = batch.slice(first, end - first)
                if turn == 0:
                    waiting.append(rows.select(["vec_id", "label", "embedding"]))
                    continue
                if waiting:
                    table = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    ids, kept = np.unique(table["vec_id"].to_numpy(), return_index=True)
                    planes = bit_planes(np.floor(matrix(table["embedding"]) * scale).astype(np.int64)[kept])
                    labels, waiting = table["label"].to_numpy()[kept], []
                if planes is None:
                    continue
                whole = np.floor(matrix(rows["embedding"]) * scale).astype(np.int64)
                described = rows.select(["vec_id", "label", *extra]).to_pylist()
                for start in range(0, len(whole), TABLE_ANCHORS):
                    scores = exact_scores(planes, whole[start:start + TABLE_ANCHORS]).T.astype(np.int64)
                    found += [choose(anchor, own, ids, labels) for anchor, own in zip(described[start:], scores)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)], names=names)

    # Repeated ids stand side by side in one order, so that each search keeps the same row of them.
    return (held.unionByName(passing, allowMissingColumns=True).repartition("block", "part")
            .sortWithinPartitions(*order, "vec_id", "label", "embedding").mapInArrow(run, schema))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other labels
    whose score lies between the given shares of the positive's score.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id`` and both scores.  Higher scores come first, ties go to the smaller id.  With fewer rows than
    asked for, all are returned.  Rows without id or label, and vectors that :func:`finite_vectors` leaves out, take
    no part.  Rows with the same id count as one, the least of them in order of label and vector.
    """
    usable = finite_vectors(rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
                            .where("vec_id is not null and label is not null"), limit=LARGEST)
    anchors = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    def same_label(anchor, scores, ids, labels):
        near = first_rows(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives)
        return [np.full(len(near), anchor["vec_id"]), ids[near], scores[near]]

    def other_labels(anchor, scores, ids, labels):
        found = [[np.zeros(0, dtype=np.int64)]] * 5
        others = np.flatnonzero(labels != anchor["label"])
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            fitting = (least_percent * score <= 100 * scores[others]) & (100 * scores[others] <= most_percent * score)
            near = first_rows(scores, others[fitting], negatives)
            columns = [np.full(len(near), value) for value in (anchor["vec_id"], positive["positive_id"], score)]
            found = [[*old, new] for old, new in zip(found, [*columns, ids[near], scores[near]])]
        return [np.concatenate(column) for column in found]

    def ranked(found: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = _search(usable, anchors, scale, same_label, "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # Stored, as the second search repeats these rows for every block.
    asked = materialize(anchors.join(near, "vec_id"), "anchors")
    found = _search(usable, asked, scale, other_labels,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
