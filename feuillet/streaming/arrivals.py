"""Sheet statuses kept current as returned files arrive.

Receipts are read as a stream.  Each micro-batch decodes its own files once
and merges them into a state table holding, per run folder and file name,
the latest receipt (greatest recu_le, then fichier_id) with its decoded
flags.  The merge is order-free, so files arriving late, early or twice give
the same final state; statuses are labelled from that state against the
expected sheets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.operators import returns as RT
from feuillet.operators import scheduling as S
from feuillet.plans.manifest import manifest
from feuillet.session import checkpoint_dir
from feuillet.sources import catalog
from feuillet.sources.tables import stream_table
from feuillet.term import COLLECT_FIRST, COLLECT_LAST

FILE_KEY = ["date_jour", "session", "nom_fichier"]
STATE_COLUMNS = ["nom_fichier", "recu_le", "fichier_id", "taille", "readable", "has_lines",
                 "date_jour", "session"]
STATE_SCHEMA = ("nom_fichier string, recu_le timestamp, fichier_id bigint, taille bigint, "
                "readable boolean, has_lines boolean, date_jour date, session string")


def _state_path(root: str) -> str:
    return os.path.join(root, "state", "latest_receipts")


def read_state(spark: SparkSession, root: str) -> DataFrame:
    path = _state_path(root)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*STATE_COLUMNS)


class ReceiptMerger:
    """foreachBatch handler merging a batch of receipts into the latest-receipt state."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            decoded = RT.decoded_states(batch.select("fichier_id", "taille"), batch)
            incoming = (batch.select(*FILE_KEY, "recu_le", "fichier_id", "taille")
                        .join(decoded.select("fichier_id", "readable", "has_lines"),
                              "fichier_id", "left"))
            touched = incoming.select("date_jour", "session").distinct()
            stored = read_state(spark, self.root).join(touched, ["date_jour", "session"],
                                                       "left_semi")
            both = stored.unionByName(incoming.select(*STATE_COLUMNS))
            best = F.max(F.struct("recu_le", "fichier_id", "taille", "readable", "has_lines"))
            merged = both.groupBy(*FILE_KEY).agg(best.alias("w")).select(
                *FILE_KEY, "w.recu_le", "w.fichier_id", "w.taille", "w.readable", "w.has_lines")
            # Stage before overwriting the partitions it was read from.
            checkpoint_dir(spark)
            merged = merged.select(*STATE_COLUMNS).checkpoint(eager=True)
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date_jour", "session").parquet(_state_path(self.root)))
        finally:
            batch.unpersist()


def file_arrival_stream(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                        last: str = COLLECT_LAST, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Statuses of the collected runs' sheets once every receipt available now is read.

    The state keeps the receipts of all dates, so later calls may ask for other runs.
    """
    root = root or catalog.source_root(spark, tables_dir) + "-arrivals"
    m = manifest(spark, tables_dir, first, last)
    runs = S.run_calendar(spark, first, last).select("date_jour", "session")
    query = (stream_table(spark, tables_dir, "fichier_recu", max_files).writeStream
             .foreachBatch(ReceiptMerger(root))
             .option("checkpointLocation", os.path.join(root, "_checkpoints", "receipts"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state = read_state(spark, root).join(runs, ["date_jour", "session"], "left_semi")
    return RT.label_files(m.expected, state).select(*FILE_KEY, "cours_id", "enseignant_id",
                                                    "status")
