"""Joins on a key that one value may dominate.

A course followed by a third of all students makes ``sheets JOIN roster ON
cours_id`` put a third of the output in one task.  Here the keys whose big
side exceeds a row budget are found with one aggregation; their big-side rows
are spread over several salts by a hash of another column, and their
small-side rows are copied once per salt.  Keys under the budget keep salt 0
and are joined as usual.

The hot-key table is broadcast: each of its keys holds more than
``rows_per_task`` rows, so it has at most ``rows / rows_per_task`` entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default number of big-side rows a key may bring to one task before it is spread.
ROWS_PER_TASK = 200_000


def hot_keys(big: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the number of salts they need."""
    rows_per_task = rows_per_task or ROWS_PER_TASK
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") > rows_per_task)
            .select(key, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_spread")))


def spread_join(big: DataFrame, small: DataFrame, key: str, spread_by: str,
                rows_per_task: int | None = None) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``key`` with hot keys spread over tasks.

    ``spread_by`` is a column of ``big`` whose hash chooses the salt (any column
    with many values within a key, such as the student number).
    """
    hot = F.broadcast(hot_keys(big, key, rows_per_task))
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.when(F.col("_spread").isNotNull(),
                                              F.pmod(F.xxhash64(spread_by), F.col("_spread")))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop("_spread"))
    copied_small = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_spread"), F.lit(1)) - 1)))
                    .drop("_spread"))
    return salted_big.join(copied_small, [key, "_salt"], "inner").drop("_salt")
