"""Quality classifier that weighs a document together with the site it comes from.

A logistic regression on text measures gives each document its own evidence.
Sites are graded in levels (host, then a section of the host): the mean evidence
of a site's documents is its posterior, drawn toward its parent's when the site
has few documents, and the top level toward the mean of the whole corpus.  How
strongly is estimated from how much sites really differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import cut, read_table
from .quality_rules import measure

FEATURES = ("_length", "word_length", "symbol_ratio", "shout_ratio", "stop_ratio", "dup_line_ratio", "repeat_ratio")


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def document_evidence(docs: DataFrame, labels: DataFrame, levels: Sequence[str], rows: int = 20_000) -> DataFrame:
    """doc_id, the site levels and ``evidence``, the classifier's probability that the text is good.

    It is fitted on at most ``rows`` labelled documents, chosen by hash.  If the
    labels do not hold both kinds, every document has the evidence 0.5.
    """
    measured = measure(docs.select("doc_id", "text", *levels)).drop("text") \
        .withColumn("_length", F.log1p("n_words"))
    measured = cut(VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(measured)
                   .select("doc_id", *levels, "_features"))
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    sample = measured.select("doc_id", "_features").join(known, "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    if len(sample.select("label").distinct().take(2)) < 2:
        return measured.select("doc_id", *levels, F.lit(0.5).alias("evidence"))
    model = LogisticRegression(featuresCol="_features", maxIter=50, regParam=1e-3).fit(sample)
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_p")
    return model.transform(measured).select("doc_id", *levels, vector_to_array("_p")[1].alias("evidence"))


def site_posteriors(evidence: DataFrame, levels: Sequence[str]) -> DataFrame:
    """One row per lowest-level site with ``posterior`` and the corpus-wide ``prior``.

    All figures come from one aggregation by site.  At each level the weight of
    the parent, in documents, is m(1 - m) / v - 1 with m the overall mean and v
    the variance between sites beyond what sampling explains.
    """
    sites = cut(evidence.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = min(max((good or 0.0) / (n or 1), 1e-6), 1 - 1e-6)
    posterior, out = F.lit(mean), sites
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        level = sites.groupBy(*keys).agg(F.sum("n").alias("_n"), F.sum("good").alias("_good"))
        share = F.col("_good") / F.col("_n")
        k, spread, inner = level.agg(F.count("*"), F.sum(F.col("_n") * (share - mean) ** 2),
                                     F.sum(F.col("_n") ** 2)).first()
        room = (n or 1) - (inner or 0) / (n or 1)
        between = ((spread or 0.0) - (k - 1) * mean * (1 - mean)) / room if room > 0 else 0.0
        weight = max(mean * (1 - mean) / between - 1, 1.0) if between > 1e-9 else 1e6
        renamed = level.select(*[F.col(c).alias(f"_{c}") for c in keys], "_n", "_good")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        out = out.withColumn("_parent", posterior).join(renamed, same)
        out = out.withColumn("posterior", (F.col("_good") + weight * F.col("_parent")) / (F.col("_n") + weight)) \
            .drop("_parent", "_n", "_good", *[f"_{c}" for c in keys])
        posterior = F.col("posterior")
    return out.select(*levels, "posterior", F.lit(mean).alias("prior"))


def classify_quality(docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"),
                     rows: int = 20_000) -> DataFrame:
    """doc_id, evidence, site_posterior, score and kept (score of at least 0.5) of every document.

    The score adds the site's log-odds against the corpus to those of the
    document.  Null site names form sites of their own; a null text is empty.
    """
    evidence = document_evidence(docs, labels, levels, rows)
    sites = site_posteriors(evidence, levels).select(*[F.col(c).alias(f"_{c}") for c in levels], "posterior", "prior")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]
    odds = _logit(F.col("evidence")) + _logit(F.col("posterior")) - _logit(F.col("prior"))
    return evidence.join(sites, same).withColumn("score", 1 / (1 + F.exp(-odds))).select(
        "doc_id", "evidence", F.col("posterior").alias("site_posterior"), "score", (F.col("score") >= 0.5).alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document by its text, its source and the language section of that source."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
