"""What the corpus operators share: table reads, native word arrays, cut lineages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, runs free of ASCII white space; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def numbered(docs: DataFrame) -> DataFrame:
    """A stored table with a number of its own for each row in ``_row``, whatever its ids.

    The number is the row's place in the table's files, so every read gives the same.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def cut(df: DataFrame) -> DataFrame:
    """The same rows, read back from the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Regroup batches that are sorted by an integer key, so that no key is torn apart.

    Yields tables and the row range of each key in them.  Only the rows of the
    last, unfinished key wait for the next batch.
    """
    def ranges(table: pa.Table) -> list[tuple[int, int]]:
        cuts = np.flatnonzero(np.diff(table[key].to_numpy())) + 1
        return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(table)]))

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        if waiting and keys[0] != waiting[0].column(key)[0].as_py():
            table = pa.Table.from_batches(waiting)
            yield table, ranges(table)
            waiting = []
        whole = int((keys != keys[-1]).sum())
        if whole:
            table = pa.Table.from_batches([*waiting, batch.slice(0, whole)])
            yield table, ranges(table)
            waiting = []
        waiting.append(batch.slice(whole))
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, ranges(table)
