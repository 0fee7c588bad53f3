"""Similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets reaches a limit.  The
join is exact and returns groups of linked documents, in these steps:

1. Documents with equal sets become one node.
2. Each set is put in one order for all documents, n-grams that many documents share
   last.  Two sets that link must share an n-gram of their first few, so only nodes
   that do meet.
3. N-grams are hashed into groups, and the counts of a set in these groups are a point.
   The sum of the smaller coordinates of two points bounds the overlap of their
   sets.  An R-tree of the points finds the nodes that may link.
4. Nodes that may link, directly or through others, form a cluster.  Only there are the
   sets compared, again through an R-tree, until every member is reached or ruled out.

Large groups are cut into blocks, and each pair of blocks is one piece of work.  A piece
returns just enough links to hold its linked nodes together, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegrid.llm.text import coded_words, free_name, map_batches, parts, slices
from stakegrid.operators.graph import component_stars
from stakegrid.session import materialize

FACTOR = 0x9E3779B97F4A7C15
COUNTER_BITS = 20
COUNTER_PIECES = 64
# A count vector has a power of two of groups, with about this many n-grams or fewer in each.
GROUP_SHINGLES = 16
LEAST_LEVEL = 5
LEAF = 64
BLOCK_NODES = 4_096
BLOCK_SHINGLES = 2_000_000
# One set is compared with others that hold about this many n-grams at a time.
COMPARED_SHINGLES = 200_000


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's n-grams of ``words`` words.

    A text with fewer words has its whole sequence as its only n-gram; one without words, none.
    """
    distinct, codes, ends = coded_words(pc.ascii_lower(texts))
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in distinct], dtype=np.uint64)[codes]
    joined = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for i in range(words):
        joined = joined * np.uint64(FACTOR) + hashes[i:i + len(joined)]
    joined, sets = _mix(joined), []
    for first, last in zip(ends.tolist(), ends[1:].tolist()):
        if last - first >= words:
            sets.append(np.unique(joined[first:last - words + 1]))
        else:
            whole = xxhash.xxh3_64_intdigest(hashes[first:last].tobytes())
            sets.append(np.full(min(last - first, 1), whole, dtype=np.uint64))
    return sets


def shared_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each of a million hash ranges, the magnitude of the number of n-grams in it.

    N-grams that many documents share stand out.  The table has one size for any input, and
    it decides only the order of n-grams, never which documents link.
    """
    size = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in slices(batches):
            joined = np.concatenate(shingle_sets(batch["text"], words))
            total += np.bincount((joined >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=size)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array(range(COUNTER_PIECES), pa.int32()),
            "counts": [part.tobytes() for part in np.split(total, COUNTER_PIECES)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int64) for part in table["counts"])
        return pa.table({"piece": table["piece"][:1], "counts": [total.tobytes()]})

    schema = "piece int, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).toArrow()
    if not found.num_rows:
        return np.zeros(size, dtype=np.uint8)
    pieces = found.sort_by("piece")["counts"].to_pylist()
    return np.frexp(np.concatenate([np.frombuffer(piece, np.int64) for piece in pieces]))[1].astype(np.uint8)


class CountTree:
    """The leaves of an R-tree over count vectors, each with its upper corner and smallest set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.points, self.sizes, self.percent = points, sizes, percent
        pending, leaves = [np.arange(len(points))], []
        while pending:
            rows = pending.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            own = points[rows]
            widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            rows = rows[np.argsort(own[:, widest], kind="stable")]
            pending += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.leaves = leaves
        self.upper = np.stack([points[rows].max(axis=0) for rows in leaves])
        self.least = np.array([sizes[rows].min() for rows in leaves])
        self.open = np.ones(len(points), dtype=bool)
        self.open_leaves = np.ones(len(leaves), dtype=bool)

    def _may_link(self, points: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
        # Overlap * (100 + percent) >= percent * (both sizes) is the Jaccard limit in whole numbers.
        bound = np.minimum(points, self.points[i]).sum(axis=1)
        return (100 + self.percent) * bound >= self.percent * (sizes + self.sizes[i])

    def find(self, i: int) -> np.ndarray:
        """The rows still open whose sets may link with that of row ``i``."""
        near = np.flatnonzero(self.open_leaves)
        near = near[self._may_link(self.upper[near], self.least[near], i)]
        found = []
        for leaf in near.tolist():
            rows = self.leaves[leaf][self.open[self.leaves[leaf]]]
            self.open_leaves[leaf] = bool(len(rows))
            found.append(rows)
        rows = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        return rows[self._may_link(self.points[rows], self.sizes[rows], i)]


def spanning_links(points: np.ndarray, sizes: np.ndarray, percent: int,
                   overlap: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly the rows which all links would connect.

    Rows are reached from one another; a reached row is closed and not found again.
    ``overlap`` gives the true overlaps of one set with others; without it, rows that may
    link count as linked.
    """
    tree, links = CountTree(points, sizes, percent), []
    for start in range(len(points)):
        if not tree.open[start]:
            continue
        tree.open[start] = False
        reached = [start]
        while reached:
            i = reached.pop()
            near = tree.find(i)
            if overlap and len(near):
                near = near[(100 + percent) * overlap(i, near) >= percent * (sizes[near] + sizes[i])]
            tree.open[near] = False
            near = near.tolist()
            links += [(i, j) for j in near]
            reached += near
    return links


def _level(size: int) -> int:
    """The resolution of a set of ``size`` n-grams: its count vector has 2 ** level groups."""
    return max(LEAST_LEVEL, (size // GROUP_SHINGLES).bit_length())


def _count_point(own: np.ndarray, level: int) -> np.ndarray:
    groups = 1 << level
    return np.bincount((own % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.int32)


def _same_groups(points: list[np.ndarray]) -> np.ndarray:
    """Count vectors of several resolutions at the lowest of them; groups are folded together."""
    groups = min(map(len, points))
    return np.stack([point.reshape(-1, groups).sum(axis=0) for point in points])


def _with_cells(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal each group's rows into ``blocks`` blocks and repeat them for every pair of blocks."""
    own = F.pmod(F.xxhash64("id", F.lit(11)), F.col("_blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    return rows.withColumn("_blocks", blocks.cast("long")).withColumn("cell", F.explode(cells)).drop("_blocks")


def _by_group(rows: DataFrame, link: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """The links (a, b) of ids that ``link`` finds in the rows of each ``key`` and ``cell``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(table: pa.Table, last: bool) -> tuple[set, pa.Table | None]:
            keys = np.stack([table[name].to_numpy() for name in ("key", "cell_a", "cell_b")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
            found = set()
            for first, end in zip(cuts, cuts[1:] if last else cuts[1:-1]):
                if end - first > 1:
                    ids = table["id"][first:end].to_numpy()
                    found.update((int(ids[i]), int(ids[j])) for i, j in link(table.slice(first, end - first)))
            return found, None if last else table.slice(cuts[-2])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            found, held = links(held.combine_chunks(), False)
            yield pa.RecordBatch.from_pydict(dict(zip("ab", map(list, zip(*found)))) or {"a": [], "b": []}, schema=schema)
        if held:
            found, _ = links(held.combine_chunks(), True)
            yield pa.RecordBatch.from_pydict(dict(zip("ab", map(list, zip(*found)))) or {"a": [], "b": []}, schema=schema)

    flat = rows.withColumns({"cell_a": F.col("cell.a"), "cell_b": F.col("cell.b")}).drop("cell")
    order = ["key", "cell_a", "cell_b"]
    return (flat.repartition(*order).sortWithinPartitions(*order, "id").mapInArrow(run, "a long, b long")
            .where(F.col("a") != F.col("b")))


def _stars(links: DataFrame) -> DataFrame:
    """``id`` and ``centre``, the smallest id of its component, for every id that has a link."""
    stars = component_stars(links.select(F.lit(0).alias("year"), "a", "b"))
    return (stars.select(F.col("b").alias("id"), F.col("a").alias("centre"))
            .unionByName(stars.select(F.col("a").alias("id"), F.col("a").alias("centre")).distinct()))


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """``id`` and ``key`` of first n-grams that several nodes have, and their number ``_rows``.

    Near copies share many n-grams that nobody else has.  They need to meet only once, so one
    n-gram stands for all that exactly the same nodes share.  Counts and fingerprints of the
    nodes are combined before the shuffle, and a join can split a key that very many share.
    """
    keys = nodes.select("id", F.explode("firsts").alias("key"))
    repeated = keys.groupBy("key").agg(F.count("*").alias("_rows")).where("_rows > 1")
    shared = materialize(keys.join(repeated, "key"), "shared-shingles")
    prints = [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"_print{seed}") for seed in (1, 2)]
    groups = shared.groupBy("key", "_rows").agg(*prints).groupBy("_rows", "_print1", "_print2").agg(F.min("key").alias("key"))
    return shared.join(groups.select("key"), "key")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``percent`` Jaccard similarity connect.

    Returns ``doc_id``, ``n_shingles`` (the size of the set) and ``component_id``, the
    smallest id that links reach.  Letters A to Z count as small ones.  A null text or one
    without words links with nothing.  Rows with the same id count as one document.  A row
    without id gets the group of its equals, and none if it has none.
    """
    levels = docs.sparkSession.sparkContext.broadcast(shared_levels(docs, words))

    def start():
        def convert(batch):
            sizes, keys, levels_of, points, firsts = [], [], [], [], []
            for own in shingle_sets(batch["text"], words):
                size = len(own)
                level = levels.value[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                # All of the set but one less than the least overlap it needs.
                first = size - (percent * size + 99) // 100 + 1 if size else 0
                sizes.append(size)
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if size else None)
                # Of two sets that link, the smaller one also stands at the larger one's level.
                levels_of.append(sorted({_level(size), _level(size * 100 // percent)}))
                points.append(_count_point(own, levels_of[-1][-1]))
                firsts.append(own[np.argsort(level, kind="stable")[:first]].view(np.int64))
            return {"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": keys,
                    "levels": levels_of, "point": points, "firsts": firsts}
        return convert

    described = materialize(map_batches(
        docs.select("doc_id", "text"), start,
        "doc_id long, n_shingles long, set_key binary, levels array<int>, point array<int>, firsts array<long>"), "shingle-sets")
    nodes = materialize(
        described.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("levels").alias("levels"),
             F.first("point").alias("point"), F.first("firsts").alias("firsts")), "shingle-nodes")

    meeting = _with_cells(_shared_keys(nodes), F.ceil(F.col("_rows") / BLOCK_NODES)).drop("_rows")
    meeting = (meeting.join(nodes.select("id", "n", "point", F.explode("levels").alias("level")), "id")
               .withColumn("key", F.xxhash64("key", "level")).drop("level"))

    def may_link(table: pa.Table) -> list[tuple[int, int]]:
        points = _same_groups([point.values.to_numpy() for point in table["point"]])
        sizes = table["n"].to_numpy()
        if len(sizes) == 2:
            enough = (100 + percent) * np.minimum(*points).sum() >= percent * sizes.sum()
            return [(0, 1)] if enough else []
        return spanning_links(points, sizes, percent)

    clusters = materialize(_stars(_by_group(meeting, may_link)), "shingle-clusters")
    weights = (clusters.join(nodes.select("id", "n"), "id").groupBy("centre")
               .agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("_pieces")))
    members = clusters.join(weights, "centre").withColumnRenamed("centre", "key")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(members, "id")

    def do_link(table: pa.Table) -> list[tuple[int, int]]:
        sets = [own for part in parts(table["text"].combine_chunks()) for own in shingle_sets(part, words)]
        sizes = np.array([len(own) for own in sets])

        def overlap_of_few(i: int, others: np.ndarray) -> np.ndarray:
            joined = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
            ends = np.cumsum(sizes[others])
            return np.diff(np.concatenate([[0], np.cumsum(sets[i][at] == joined)[ends - 1]]))

        def overlap(i: int, others: np.ndarray) -> np.ndarray:
            pieces = min(len(others), 1 + int(sizes[others].sum()) // COMPARED_SHINGLES)
            return np.concatenate([overlap_of_few(i, few) for few in np.array_split(others, pieces)])

        level = _level(int(np.median(sizes)))
        return spanning_links(np.stack([_count_point(own, level) for own in sets]), sizes, percent, overlap)

    linked = _by_group(_with_cells(texts, F.col("_pieces")).drop("_pieces"), do_link)
    groups = nodes.select("set_key", "id").join(_stars(linked), "id", "left")
    groups = groups.select("set_key", F.coalesce("centre", "id").alias("component_id"))
    return (described.join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, all columns unchanged.

    That is the row with the smallest id; rows without an id come last.  Of rows that repeat id and
    text, one stays.  All rows without words stay.
    """
    # Id and text name a row, so that the texts need not be stored again with numbers of their own.
    name = free_name(docs, "row_name")
    named = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    groups = similar_groups(named.select(F.col(name).alias("doc_id"), "text"), words, percent)
    ids = named.select(F.col(name).alias("name"), F.col("doc_id").alias("id")).distinct()
    found = (groups.groupBy(F.col("doc_id").alias("name"), "component_id", "n_shingles").agg(F.count("*").alias("copies"))
             .join(ids, "name"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "name", "copies", "n_shingles")).alias("first")
    kept = materialize(found.groupBy("component_id").agg(first)
                       .select(F.col("first.name").alias(name), (F.expr("first.copies > 1 and first.n_shingles > 0")).alias("repeated")),
                       "kept-documents")
    single = named.join(kept.where("not repeated").select(name), name, "left_semi")
    repeated = named.join(kept.where("repeated").select(name), name, "left_semi").dropDuplicates([name])
    return single.unionByName(repeated).select(docs.columns)
