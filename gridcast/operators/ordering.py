"""Order-dependent helpers that stay distributed.

A window with no partition puts a whole table in one task, and a window
partitioned by a hot key puts that key in one task. These helpers split the
work into ordered segments instead and carry a small per-segment summary
across segment boundaries.

Segments must be the same every time a plan is evaluated: a segment id read
from the physical partitioning (``spark_partition_id``) can differ between
two branches of one plan once adaptive execution coalesces partitions, so it
is either materialized with ``checkpoint`` before it is reused, or derived
from the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import checkpoint_root


def ordinal(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` ranking each row by ``order`` within each ``by`` group.

    The rows are range-partitioned on (by, order), so a large group is split
    over several segments. Each segment numbers its rows locally; the counts
    of earlier segments of the same group, a table of at most
    segments x groups rows, give the offset. The numbered rows are
    checkpointed to the shared folder so that the counts and the rows they
    are joined back to come from one evaluation. Rows must be unique in
    (by, order) for the numbering to be deterministic.
    """
    keys = [*by, *order]
    checkpoint_root(df.sparkSession)
    seg = df.repartitionByRange(*keys).withColumn("_seg", F.spark_partition_id())
    local = seg.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_seg", *by).orderBy(*keys))
    ).checkpoint(eager=True)
    counts = local.groupBy("_seg", *by).agg(F.max("_local").alias("_n"))
    w = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    if not by:
        # One row per segment: small, and bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, ["_seg", *by], "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_seg", "_local", "_offset")


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    segment: Column,
    filled_flag_prefix: str | None = None,
) -> DataFrame:
    """Replace each NULL in ``columns`` by the latest earlier non-NULL of its ``by`` group.

    "Earlier" follows ``order``; leading gaps stay NULL. ``segment`` is a
    column that never decreases along ``order`` within a group (for example
    the day of a time ordered by time); each (group, segment) fills its own
    rows in one window task, and the last value of every earlier segment of
    the group comes from a summary table with one row per segment. A busy
    group is thereby spread over as many tasks as it has segments.
    """
    keys = [*by, *order]
    seg = df.withColumn("_seg", segment)
    w_local = Window.partitionBy(*by, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = seg
    for c in columns:
        local = local.withColumn(f"_fill_{c}", F.last(c, ignorenulls=True).over(w_local))
    order_struct = F.struct(*[F.col(k) for k in keys])
    tails = seg.groupBy(*by, "_seg").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_tail_{c}") for c in columns]
    )
    w_carry = Window.partitionBy(*by).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        *by, "_seg", *[F.last(f"_tail_{c}", ignorenulls=True).over(w_carry).alias(f"_carry_{c}") for c in columns]
    )
    out = local.join(carry, [*by, "_seg"], "left")
    for c in columns:
        filled = F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.col(f"_carry_{c}"))
        if filled_flag_prefix is not None:
            out = out.withColumn(f"{filled_flag_prefix}{c}", F.col(c).isNull() & filled.isNotNull())
        out = out.withColumn(c, filled)
    return out.drop("_seg", *[f"_fill_{c}" for c in columns], *[f"_carry_{c}" for c in columns])
