"""URL filter: host and path rules first, then a model of the address itself.

The model is a logistic regression on hashed character trigrams of host and
path, fitted on a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table

# What is decided, and the host and path prefix it holds for.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """From behind the first ``://`` to the path, query or fragment; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """From behind the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), F.col("host")), F.lit("." + domain)) \
            & F.startswith(F.col("path"), F.lit(slash + prefix))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _trigrams(pages: DataFrame, size: int) -> DataFrame:
    address = F.concat(F.lit("^"), F.col("host"), F.lower("path"), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length("_address") - 2, F.lit(1))),
                        lambda i: F.substring(F.col("_address"), i, F.lit(3)))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=size, binary=True).transform(
        pages.withColumn("_address", address).withColumn("_grams", grams)).drop("_address", "_grams")


def fit_url_model(labelled: DataFrame, features: int = 1 << 14, rows: int = 10_000):
    """Fit on at most ``rows`` of a labelled table (host, path, blocked boolean), chosen by hash.

    Without examples of both kinds there is nothing to learn and the result is None.
    """
    sample = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")) \
        .orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(rows)
    if len(sample.select("label").distinct().take(2)) < 2:
        return None
    return LogisticRegression(featuresCol="_features", maxIter=30, regParam=1e-3).fit(_trigrams(sample, features))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str]] = RULES,
               features: int = 1 << 14, rows: int = 10_000) -> DataFrame:
    """page_id, host, path, rule, verdict and blocking_score of every row of ``pages`` (page_id, url).

    A rule decides where one fits, and the model elsewhere.  ``labelled`` holds
    url and blocked; if it is left out, the pages that a rule decides are the
    examples, so the model carries the rules' view over to other hosts.  With
    nothing to learn from, what no rule blocks is allowed.  A null url or one
    without ``://`` has an empty host and path.
    """
    parsed = lambda df: df.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    judged = parsed(pages.select("page_id", "url")).withColumn("_rule", fitting_rule(rules))
    if labelled is None:
        examples = judged.where("_rule IS NOT NULL").withColumn("blocked", F.col("_rule.verdict") == "block")
    else:
        examples = parsed(labelled.select("url", "blocked")).where("blocked IS NOT NULL")
    model = fit_url_model(examples, features, rows)
    if model is None:
        scored = judged.withColumn("blocking_score", F.lit(0.0))
    else:
        model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_p")
        scored = model.transform(_trigrams(judged, features)) \
            .withColumn("blocking_score", vector_to_array("_p")[1])
    by_model = F.when(F.col("blocking_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "_rule.rule",
                         F.coalesce("_rule.verdict", by_model).alias("verdict"), "blocking_score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, folder, "pages"))
