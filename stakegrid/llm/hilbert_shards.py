"""Shards cut from documents in Hilbert-curve order.

Several columns are quantised, each into the same number of steps with about as many
rows, and the curve visits the cells of that grid so that neighbours on the curve are
neighbours in every column.  Files written in this order cover a small range of each
column, so a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakegrid.llm.text import free_name
from stakegrid.session import materialize

BITS = 5
PREFIX_BYTES = 7


def numeric_rank(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a number of the same order.

    Text is read as the number that its bytes spell after the prefix that all values share.
    """
    texts = [name for name in columns if dict(df.dtypes)[name] == "string"]
    ends = df.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in texts for f in (F.min, F.max)]).first() if texts else {}
    numbers = []
    for name in columns:
        if name not in texts:
            numbers.append(F.col(name).cast("double"))
            continue
        shared = len(os.path.commonprefix([ends[f"min_{name}"] or "", ends[f"max_{name}"] or ""]))
        start = F.encode(F.substring(F.col(name), shared + 1, PREFIX_BYTES), "UTF-8")
        digits = F.rpad(F.substring(F.hex(start), 1, 2 * PREFIX_BYTES), 2 * PREFIX_BYTES, "0")
        numbers.append(F.conv(digits, 16, 10).cast("double"))
    return numbers


def grid_steps(df: DataFrame, columns: Sequence[str], bits: int = BITS) -> list[Column]:
    """The step of each column on a grid of ``2 ** bits`` steps with about as many rows each; null is step 0."""
    numbers = numeric_rank(df, columns)
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(number, shares).alias(f"c{i}") for i, number in enumerate(numbers)]).first()
    steps = []
    for number, own in zip(numbers, cuts):
        limits = F.array(*[F.lit(float(cut)) for cut in sorted(set(own or []))]).cast("array<double>")
        steps.append(F.coalesce(F.size(F.filter(limits, lambda cut: cut < number)), F.lit(0)))
    return steps


def hilbert_index(steps: Sequence[Column], bits: int = BITS) -> Column:
    """The place of a grid cell on the Hilbert curve.

    From the highest bit down, each coordinate with that bit set inverts the lower bits of
    the first one, and each without it swaps them with the first.  The Gray code of
    the result, its bits interleaved, is the index.
    """
    axes = range(len(steps))
    at = F.array(*[step.cast("long") for step in steps])
    turns = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in axes])

    def turn(at: Column, step: Column) -> Column:
        low, own = step["bit"] - 1, F.get(at, step["axis"])
        swapped = at[0].bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(step["bit"]) != 0
        return F.transform(at, lambda value, i: (
            F.when(is_set, F.when(i == 0, value.bitwiseXOR(low)).otherwise(value))
            .when((i == 0) | (i == step["axis"]), F.when(step["axis"] == 0, value).otherwise(value.bitwiseXOR(swapped)))
            .otherwise(value)))

    turned = F.aggregate(turns, at, turn)
    gray = F.transform(turned, lambda _, i: F.aggregate(
        F.slice(turned, F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)))

    def interleave(gray: Column) -> Column:
        last = gray[len(steps) - 1]
        parity = F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            parity = parity.bitwiseXOR(F.when(last.bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0))
        index = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for i in axes:
                bit = F.shiftright(gray[i].bitwiseXOR(parity), b).bitwiseAND(1)
                index = F.shiftleft(index, 1).bitwiseOR(bit)
        return index

    return F.transform(F.array(gray), interleave)[0]


def shard_in_curve_order(df: DataFrame, dimensions: Sequence[str], key: str, shards: int) -> DataFrame:
    """Store ``df`` in curve order and cut it into runs whose row counts differ by one at most.

    Adds ``shard`` from 0 and ``slot``, the gapless place of a row in its shard from 0.
    ``key`` orders the rows of one cell; rows that are equal in it as well get their
    places in no fixed order.  Nulls come first.  An empty table stays empty.  Columns that are
    already called ``shard`` or ``slot`` are replaced, all others stay.  The rows are written
    once, as files that each hold a short piece of the curve.
    """
    index = hilbert_index(grid_steps(df, dimensions))
    # The row travels as one value, so that its columns can have any names.
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    whole, curve, tie = (free_name(df, name) for name in ("whole", "curve", "tie"))
    placed = (df.select(F.struct(*kept).alias(whole), index.alias(curve), F.col(key).alias(tie))
              .repartitionByRange(curve, tie).sortWithinPartitions(curve, tie)
              .select(F.col(whole).alias("whole"), F.monotonically_increasing_id().alias("_row")))
    stored = materialize(placed, "hilbert-shards")
    # The upper bits of that id number the written partition, the lower 33 the row in it.
    part, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, whatever the number of rows.
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    place = F.col("_offset") + row
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"(_place * {shards}) div _total")
    start = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (stored.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("_place", place).withColumn("shard", shard)
            .select("whole.*", F.col("shard").cast("int").alias("shard"), (F.col("_place") - start).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, with its rows in curve order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
