"""Consecutive numbering that stays balanced when one group is huge.

``row_number()`` over a window partitioned by the group puts a whole group in
one task; a course followed by a third of all students would then be sorted by
a single task.  Here rows are range-partitioned on (group, order), so a hot
group spreads over several partitions; each partition numbers its rows
locally, and the per-partition counts (at most partitions x groups rows) give
every slice its offset.

The slice of a row depends on sampled range bounds, which depend on the order
rows arrive in; the sliced rows are therefore checkpointed (to the session's
checkpoint folder) once, so the local numbers and the counts read the same
slices, also when a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feuillet.session import checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sliced(ranged: DataFrame) -> DataFrame:
    checkpoint_dir(ranged.sparkSession)
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                  name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... within each group in ``order``.

    ``order`` must make rows of a group distinct (end it with a key) so the
    numbering is deterministic.
    """
    group = list(group)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(g) for g in group] + order_cols
    ranged = _sliced(df.repartitionByRange(_partitions(df, partitions), *keys))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*order_cols)))
    counts = ranged.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *group,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, on=["_slice", *group], how="inner")
    return (joined.withColumn(name, (F.col("_local") + F.col("_offset") + (start - 1)).cast("int"))
            .drop("_slice", "_local", "_offset"))


def number_all(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Global consecutive numbering from ``start`` (a long), without a single-task window."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _sliced(df.repartitionByRange(_partitions(df, partitions), *order_cols))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order_cols)))
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is bounded by the partition count.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), on="_slice", how="inner")
    return (joined.withColumn(name, (F.col("_local") + F.col("_offset") + F.lit(start - 1))
                              .cast("bigint"))
            .drop("_slice", "_local", "_offset"))
