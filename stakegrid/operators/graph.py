"""Control graphs of the register, one graph per year.

Both jobs iterate joins until nothing changes.  Each round is one equi-join
on (year, node) plus an anti-join, stored as a table in the shared checkpoint
folder so lineage stays short however many rounds a deep chain needs.  The
number of rounds follows the graph's depth, not its size; business groups
use the large-star / small-star steps, whose rounds grow with the
logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegrid.operators.register import control_edges
from stakegrid.session import materialize


def _edges(control_years: DataFrame) -> DataFrame:
    return (control_edges(control_years)
            .select("year", F.col("BVD_ID").alias("src"), F.col("parent_BVD_ID").alias("dst"))
            .distinct())


def reachability(edges: DataFrame) -> DataFrame:
    """All (year, src, node, depth): nodes reachable from ``src`` along that year's edges,
    with the fewest edges needed.  Breadth-first, so the first arrival is the shortest."""
    edges = materialize(edges, "edges")
    step = edges.select("year", F.col("src").alias("node"), F.col("dst").alias("next"))
    reach = edges.select("year", "src", F.col("dst").alias("node"), F.lit(1).cast("bigint").alias("depth"))
    reach = materialize(reach, "reach")
    frontier = reach
    while True:
        grown = (frontier.join(step, ["year", "node"])
                 .select("year", "src", F.col("next").alias("node"), (F.col("depth") + 1).alias("depth"))
                 .distinct()
                 .join(reach, ["year", "src", "node"], "left_anti"))
        grown = materialize(grown, "reach-round")
        if grown.isEmpty():
            return reach
        # Every round's frontier is stored, so the union of them stays a cheap scan.
        reach = reach.unionByName(grown)
        frontier = grown


def closed_cycles(edges: DataFrame) -> DataFrame:
    """(year, node, cycle) of the nodes on cycles that no edge leaves; ``cycle`` is the smallest of them.

    Walks from every node that has one outgoing edge, twice as far each round, so that
    a cycle takes as many rounds as its length has binary digits, and one row for each node.
    """
    walks = (edges.groupBy("year", F.col("src").alias("node"))
             .agg(F.count("*").alias("links"), F.min("dst").alias("end")).where(F.col("links") == 1)
             .select("year", "node", "end", F.col("node").alias("least")))
    walks, steps, left = materialize(walks, "walks"), 1, None
    while True:
        onward = walks.select("year", F.col("node").alias("end"), F.col("end").alias("next"), F.col("least").alias("other"))
        walks = materialize(walks.join(onward, ["year", "end"]).select(
            "year", "node", F.col("next").alias("end"), F.least("least", "other").alias("least")), "walks")
        steps, before = 2 * steps, left
        left = walks.count()
        # When no walk ends any more, all are caught in cycles; after as many steps as there are nodes, all stand on one.
        if not left or (left == before and steps >= left):
            break
    on_cycle = walks.select("year", F.col("end").alias("node")).distinct()
    return walks.join(on_cycle, ["year", "node"], "left_semi").select("year", "node", F.col("least").alias("cycle"))


def final_owners(edges: DataFrame) -> DataFrame:
    """All (year, src, node, depth): nodes without an outgoing edge that year that ``src`` reaches,
    with the fewest edges needed.

    Walks from the owners back to what they own, so the nodes between them are never paired.
    """
    has_out = edges.select("year", F.col("src").alias("node"), F.lit(True).alias("is_owned")).distinct()
    links = materialize(edges.withColumnRenamed("dst", "node").join(has_out, ["year", "node"], "left"), "links-by-owner")
    frontier = links.where("is_owned is null").select("year", "src", "node", F.lit(1).cast("bigint").alias("depth"))
    onward = links.where("is_owned").select("year", F.col("node").alias("src"), F.col("src").alias("owned"))
    found = frontier
    while True:
        grown = (frontier.join(onward, ["year", "src"])
                 .select("year", F.col("owned").alias("src"), "node", (F.col("depth") + 1).alias("depth"))
                 .distinct().join(found, ["year", "src", "node"], "left_anti"))
        frontier = materialize(grown, "final-owners")
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)


def cycle_owners(edges: DataFrame) -> DataFrame:
    """Per (year, src) the nodes on cycles that it reaches, in arrays ``ids``, and its distance to each.

    ``edges`` are those of nodes whose every path ends in a cycle.  A cycle that no edge leaves
    counts as one node, whose members are listed only in the result.
    """
    closed = materialize(closed_cycles(edges), "cycles")
    members = closed.groupBy("year", "cycle").agg(F.array_sort(F.collect_list("node")).alias("ids"))
    reach = reachability(edges.join(closed.select("year", F.col("node").alias("src")), ["year", "src"], "left_anti"))
    on_cycle = reach.where(F.col("src") == F.col("node")).select("year", "node").distinct()
    entered = (reach.join(closed, ["year", "node"]).select("year", "src", "cycle", "depth")
               .unionByName(closed.select("year", F.col("node").alias("src"), "cycle", F.lit(1).cast("bigint").alias("depth"))))
    return (reach.join(on_cycle, ["year", "node"], "left_semi").select("year", "src", F.array("node").alias("ids"), "depth")
            .unionByName(entered.join(members, ["year", "cycle"]).select("year", "src", "ids", "depth")))


def ultimate_owner_chains(control_years: DataFrame) -> DataFrame:
    """Per (company, year) with an edge: its ultimate owners and the distance to the nearest.

    Ultimate owners are reachable IDs without an outgoing edge that year; when
    every path ends in a cycle, the reachable IDs on cycles.
    """
    edges = materialize(_edges(control_years), "links")
    final = final_owners(edges)
    owned = (final.groupBy("year", "src")
             .agg(F.array_sort(F.collect_list("node")).alias("ultimate_ids"), F.min("depth").alias("depth")))
    # Whatever these reach has no final owner either, so their links are a graph of their own.
    circling = materialize(edges.join(final.select("year", "src").distinct(), ["year", "src"], "left_anti"), "circling-links")
    caught = (cycle_owners(circling).groupBy("year", "src")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("ultimate_ids"), F.min("depth").alias("depth")))
    return owned.unionByName(caught).select(F.col("src").alias("BVD_ID"), "year", "ultimate_ids", "depth")


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (year, a, b) with a < b, without self loops or repeats."""
    return (edges.where(F.col(a) != F.col(b))
            .select("year", F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Link every node to the smallest node of its closed neighbourhood of larger neighbours' centre."""
    both = (e.select("year", F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(e.select("year", F.col("b").alias("u"), F.col("a").alias("v"))))
    centre = both.groupBy("year", "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u")).join(centre, ["year", "u"])
    return _canonical(larger, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    centre = e.groupBy("year", F.col("b").alias("hi")).agg(F.min("a").alias("m"))
    spokes = (e.withColumnRenamed("b", "hi").join(centre, ["year", "hi"])
              .select("year", F.col("a").alias("x"), "m"))
    hubs = centre.select("year", F.col("hi").alias("x"), "m")
    return _canonical(spokes.unionByName(hubs), "x", "m")


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and combined hash of an edge set, to notice a change without a join."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("year", "a", "b"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (year, a, b) as stars around their smallest nodes.

    Returns (year, a, b) where ``a`` is the smallest node of the component of ``b``.
    Alternates the large-star and small-star steps until the edge set stops changing.
    Rounds grow with the logarithm of the component size in practice.
    """
    edges = materialize(_canonical(edges, "a", "b"), "stars")
    before = _fingerprint(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges)), "stars")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges


def business_groups(control_years: DataFrame) -> DataFrame:
    """Connected components of each year's control links, named by the smallest member ID."""
    e = materialize(_edges(control_years), "links")
    nodes = (e.select("year", F.col("src").alias("node"))
             .unionByName(e.select("year", F.col("dst").alias("node"))).distinct())
    edges = component_stars(e.select("year", F.col("src").alias("a"), F.col("dst").alias("b")))
    # Every node is now a leaf of the star centred on its component's smallest ID.
    centre = edges.select("year", F.col("b").alias("node"), F.col("a").alias("group_id"))
    labels = nodes.join(centre, ["year", "node"], "left").withColumn(
        "group_id", F.coalesce("group_id", "node"))
    sizes = labels.groupBy("year", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["year", "group_id"]).select(
        "year", F.col("node").alias("BVD_ID"), "group_id", "group_size")
