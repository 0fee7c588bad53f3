"""Nearest neighbours by a permutation index.

Every vector is represented by the pivots nearest to it, in order.  Each pivot has an
inverted file of the vectors that list it, with the place it takes in their lists.  A query
reads the files of its own pivots alone, ranks the vectors found there by footrule
distance, and compares the best of them exactly.  Equal vectors are one candidate.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 512
LISTED_PIVOTS = 64
CANDIDATE_SHARE = 0.2
CANDIDATES_PER_RESULT = 5
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 16_384


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without rows that have no direction.

    Left out are rows without an id, and vectors that are null, zero, of another length
    than most, or hold a null or non-finite component.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)
                   & F.exists("embedding", lambda x: x != 0)))
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(length or 0))


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the pivots nearest to each row, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :LISTED_PIVOTS]


def inverted_files(lists: np.ndarray, n_pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot, the rows that list it and its places in their lists."""
    posts = np.argsort(lists, axis=None, kind="stable")
    rows, places = np.divmod(posts, lists.shape[1])
    ends = np.searchsorted(lists.ravel()[posts], np.arange(n_pivots + 1))
    return [(rows[start:end], places[start:end].astype(np.int32)) for start, end in pairwise(ends)]


def footrule_distances(own: np.ndarray, files: list[tuple[np.ndarray, np.ndarray]], n_rows: int) -> np.ndarray:
    """How far the places of a query's ``own`` pivots are from those in each row's list.

    A pivot that a row does not list is as far as the whole list is long.
    """
    distances = np.full(n_rows, len(own) ** 2, dtype=np.int32)
    for place, pivot in enumerate(own):
        rows, places = files[pivot]
        distances[rows] -= len(own) - np.abs(places - place)
    return distances


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows found for each query: query id, row id and inner product."""
    by_id = np.argsort(ids, kind="stable")
    # Adding zero makes negative zeros equal to others in their bytes, too.
    rows, ids = np.ascontiguousarray(rows[by_id] + 0.0), ids[by_id]
    _, heads, owner, sizes = np.unique(rows.view(f"V{rows.strides[0]}").ravel(), return_index=True,
                                       return_inverse=True, return_counts=True)
    members = np.split(np.argsort(owner, kind="stable"), np.cumsum(sizes)[:-1])
    rows, head_ids = rows[heads], ids[heads]
    files = inverted_files(nearest_pivots(rows, pivots), len(pivots))
    keep = max(CANDIDATES_PER_RESULT * k, math.ceil(CANDIDATE_SHARE * len(rows)))
    found = []
    for query, query_id, own_pivots in zip(queries, query_ids, nearest_pivots(queries, pivots)):
        near = np.arange(len(rows))
        if keep < len(rows):
            footrule = footrule_distances(own_pivots, files, len(rows))
            near = np.flatnonzero(footrule <= np.partition(footrule, keep - 1)[keep - 1])
        # Summed row by row, so that equal vectors get exactly equal scores.
        score = (rows[near] * query).sum(axis=1)
        # Rows with the query's own id drop out below, so there is room for them here.
        room = k + int(np.searchsorted(ids, query_id, "right") - np.searchsorted(ids, query_id))
        best = np.lexsort((head_ids[near], -score))[:room]
        copies = [members[i][:room] for i in near[best]]
        score = np.repeat(score[best], list(map(len, copies)))
        own = ids[np.concatenate(copies)]
        score, own = score[own != query_id], own[own != query_id]
        best = np.lexsort((own, -score))[:k]
        found.append((np.full(len(best), query_id), own[best], score[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` nearest vectors found for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product;
    ties go to the smaller id and a query never finds its own id.  With fewer
    candidates than ``k`` all are returned.  Every vector is indexed; only the pivots, the
    distinct vectors with the smallest hashes, are a sample, of ``pivots`` rows.
    Vectors and queries meet in blocks of bounded size.
    """
    rows = usable_vectors(vectors)
    hashed = rows.select("embedding", F.xxhash64("embedding").alias("order"))
    last = hashed.select("order").distinct().orderBy("order").limit(pivots).agg(F.max("order")).first()[0]
    chosen = hashed.where(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).orderBy("order").toArrow()
    points = np.array(chosen["embedding"].to_pylist(), dtype=float)
    counts = rows.agg(F.count("*"), F.count_if(is_query)).first()
    n_blocks, n_groups = (max(1, math.ceil(n / size)) for n, size in zip(counts, (BLOCK_VECTORS, BLOCK_QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.withColumn("block", block(n_blocks)).withColumn("part", every(n_groups))
    asked = rows.where(is_query).withColumn("part", block(n_groups)).withColumn("block", every(n_blocks))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(queries: pa.Table, table: pa.Table) -> pa.Table:
        ids = [part["vec_id"].to_numpy() for part in (queries, table)]
        found = ([], [], [])
        if queries.num_rows and table.num_rows:
            found = search_block(matrix(queries), ids[0], matrix(table), ids[1], points, k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    found = (asked.groupBy("block", "part").cogroup(data.groupBy("block", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
