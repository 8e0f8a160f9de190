"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import cut


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every end of the links (a, b).

    In turn, every id passes its smallest neighbour to its larger neighbours and
    then to its smaller ones, until each component is a star around its smallest
    id.  The number of turns grows with the logarithm of the longest path.  Both
    steps are aggregations and key joins, so an id with very many links is
    combined before the shuffle and split by adaptive joins.
    """
    # Always a > b.
    links = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        count = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == state or not count[0]:
            break
        state = count
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")) \
            .select("id", F.least("id", "near").alias("least"))
        # Larger neighbours of an id move to its smallest neighbour.
        large = links.withColumnRenamed("b", "id").join(least, "id").select("a", F.col("least").alias("b")).distinct()
        # Then an id and its smaller neighbours gather at the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = cut(small.union(least.select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
