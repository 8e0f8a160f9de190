"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before kept.  All but the last return the columns
of the table ``documents`` (doc_id, text, lang, source, n_chars).  A stage tells rows
apart by their place in the stored table, so rows that share a doc_id, or have none,
are documents of their own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.llm.bpe import encode_documents
from feuillet.llm.corpus import numbered, read_table
from feuillet.llm.mixing import repeat_documents
from feuillet.llm.near_duplicates import near_duplicates
from feuillet.llm.quality_rules import keep_good
from feuillet.llm.repeated_passages import remove_repeats
from feuillet.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    rows = numbered(docs)
    kept = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that occur earlier; a text of nothing else goes."""
    rows = numbered(docs)
    left = remove_repeats(rows.select(F.col("_row").alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias("_row"), "text").where("text <> ''")
    return rows.drop("text", "n_chars").join(left, "_row") \
        .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights; a document may come twice."""
    return repeat_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids and the text that they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, file).select("doc_id", "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, with a table in the shared folder after each."""
    docs = read_table(spark, folder, "documents")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
