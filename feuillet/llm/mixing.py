"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix by weight, at most ``max_repeats`` times its
own size; what a full source cannot take is shared among the others by weight.
Within a source every document has the same expected number of copies.  The
documents stand in one line, sorted by size; the running sum of expected copies,
shifted by one random offset per source, emits a document once for each integer
it crosses.  Neighbours are alike in size, so the words taken stay close to the
target.

The line is never sorted as a whole: documents fall into strata of a source,
a size class and a hash, whose counts give each stratum its place in the line,
and only the rows inside a stratum are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import numbered, read_table, words

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order, repeating


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   budget: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources rank by code point, null last.  The windows below run over sources,
    not documents.  A source is full when its cap divided by its weight lies
    under the common level at which the budget is used up.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(rank, F.lit(len(weights))) + 1)
    fill = everything.orderBy("_fill", "_rank")
    return (
        sizes.withColumns({"_rank": rank, "_weight": weight, "_cap": F.col("source_size") * F.lit(float(max_repeats))})
        .withColumn("_fill", F.col("_cap") / F.col("_weight"))
        .withColumns({
            "_full": F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "_open": F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing)),
            "_budget": F.sum("source_size").over(everything) * F.lit(float(budget))})
        .withColumn("_level", (F.col("_budget") - F.col("_full")) / F.col("_open"))
        .withColumn("_level", F.min(F.when(F.col("_fill") >= F.col("_level"),
                                           F.struct("_fill", "_rank", "_level"))).over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("_weight")), F.col("_cap")))
        .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5,
                max_repeats: float = 2.0, seed: int = 1, spread: int = 16) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has doc_id, source and size; any other columns are left out.  The
    result has one row per input row: doc_id, source, size, source_size, target
    (of the source) and copies.  A null source is a source of its own, a null
    size counts as 0, and an empty table gives an empty result.  The same seed
    and rows give the same copies.  ``spread`` is the number of hash strata in
    each size class of a source.
    """
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1) * 4),
        "_part": F.pmod(F.xxhash64("doc_id"), F.lit(spread))})
    rows = rows.withColumn("_stratum", F.xxhash64(F.col("source").isNull(), "source", "_class", "_part"))
    strata = rows.groupBy("_stratum", "source", "_class", "_part").agg(
        F.count("*").alias("_rows"), F.sum("size").alias("_size"))
    targets = source_targets(strata.groupBy("source").agg(F.sum("_size").alias("source_size")),
                             weights, budget, max_repeats)
    line = Window.partitionBy("source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        strata.withColumn("_before", F.coalesce(F.sum("_rows").over(line), F.lit(0))).alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("_stratum", "_before", "source_size", "target",
                F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"),
                (F.pmod(F.xxhash64(F.lit(seed), F.col("s.source")), F.lit(1 << 20)) / F.lit(1 << 20)).alias("_offset")))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_stratum").orderBy("size", "doc_id"))
    crossed = F.floor(F.col("_offset") + F.col("_rate") * F.col("_place")) \
        - F.floor(F.col("_offset") + F.col("_rate") * (F.col("_place") - 1))
    return (rows.join(placed, "_stratum").withColumn("_place", place)
            .select("doc_id", "source", "size", "source_size", "target", crossed.alias("copies")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it.

    ``docs`` is a stored table.  Sizes are words of ``text``.  Every row counts for
    itself, also without a doc_id or with that of another.
    """
    rows = numbered(docs)
    copies = mix_sources(rows.select(F.col("_row").alias("doc_id"), "source", F.size(words(F.col("text"))).alias("size")), **options) \
        .where("copies > 0").select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))) \
        .select(*docs.columns)
