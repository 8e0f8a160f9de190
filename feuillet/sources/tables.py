"""Typed reads of the school's tables.

Each table has a declared schema.  A read checks the stored column types
against it and fails on a missing column or another type rather than reading
nulls; only the declared columns are selected, so a scan never reads more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                     T.TimestampType(), T.BinaryType())

# Declared columns of every input table, in order.
SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "etudiant": [("numero_et", S), ("nom", S), ("prenom", S), ("filiere", S), ("niveau", S)],
    "enseignant": [("id", L), ("nom", S), ("prenom", S)],
    "cours": [("id", L), ("intitule", S), ("section", S), ("horaire", S), ("session", S),
              ("enseignant_id", L)],
    "planning": [("id", L), ("cours_id", L), ("jour_semaine", S), ("heure_debut", S),
                 ("heure_fin", S)],
    "inscription": [("id_etudiant", S), ("cours_id", L), ("date_inscription", D)],
    "etudiant_import": [("numero_et", S), ("nom", S), ("prenom", S), ("filiere", S),
                        ("niveau", S), ("lot", S), ("recu_le", TS)],
    "demande_run": [("demande_id", L), ("demande_le", TS), ("tache", S), ("date_txt", S),
                    ("session_txt", S)],
    "emargement_raw": [("id", L), ("date_jour", D), ("session", S), ("cours_id", L),
                       ("etudiant_nom", S), ("etudiant_prenom", S), ("present", S),
                       ("remarque", S), ("fichier_source", S), ("ingested_at", TS),
                       ("sheet_row", I), ("numero_et_raw", S)],
    "fichier_recu": [("fichier_id", L), ("chemin", S), ("date_jour", D), ("session", S),
                     ("nom_fichier", S), ("taille", L), ("recu_le", TS), ("contenu", B)],
}

# Incoming records of the other master tables: their columns, then the receipt time.
for _name in ("enseignant", "cours", "planning", "inscription"):
    SCHEMAS[f"{_name}_import"] = [*SCHEMAS[_name], ("recu_le", TS)]

MASTER_TABLES = ("etudiant", "enseignant", "cours", "planning", "inscription")


def struct_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, enforcing its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return enforce_schema(df, name)


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for column, dtype in SCHEMAS[name]:
        if column not in stored:
            problems.append(f"{column}: missing")
        elif stored[column] != dtype:
            problems.append(f"{column}: {stored[column].simpleString()} instead of "
                            f"{dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[c for c, _ in SCHEMAS[name]])


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A table as a stream of appended Parquet files, with its declared schema.

    A table stored as a folder is watched as such; a table stored as a single
    file is watched through its folder, filtered to that file name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(struct_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)


class Tables:
    """Lazy, typed access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
