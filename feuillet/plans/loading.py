"""Load master data: typed scans, layer bootstrap and insert-if-absent loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.sources import catalog
from feuillet.sources.tables import MASTER_TABLES, SCHEMAS, Tables

STUDENT = ["numero_et", "nom", "prenom", "filiere", "niveau"]
STUDENT_VALUES = ["nom", "prenom", "filiere", "niveau"]
# Keys of the master tables, parents before the tables that refer to them.
MASTER_KEYS = {"enseignant": ["id"], "etudiant": ["numero_et"], "cours": ["id"], "planning": ["id"],
               "inscription": ["id_etudiant", "cours_id"]}


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: list[str],
                     order: list) -> DataFrame:
    """Incoming rows whose key is not stored, one per key (first in ``order``).

    The choice per key is an aggregation of the smallest ``order`` struct, so
    no window holds a key's rows; the stored side is only an anti-join.
    """
    values = [c for c in target.columns if c not in key]
    ranked = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ranked, *[F.col(c) for c in values])).alias("w")
    chosen = incoming.groupBy(*key).agg(best).select(*key, *[F.col(f"w.{c}").alias(c)
                                                            for c in values])
    return chosen.join(target.select(*key), key, "left_anti").select(*target.columns)


def insert_if_absent_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student table after adding incoming records of new numbers (no validation)."""
    t = Tables(spark, tables_dir)
    new = insert_if_absent(t.etudiant, t.etudiant_import, ["numero_et"],
                           [F.col("recu_le"), *[F.col(c) for c in STUDENT_VALUES]])
    return t.etudiant.unionByName(new)


def rejected_imports(incoming: DataFrame) -> DataFrame:
    """Incoming rows missing a mandatory value, one row per missing column."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in STUDENT_VALUES])
    return incoming.select("numero_et", "lot", "recu_le",
                           F.explode(F.array_compact(names)).alias("column_name"))


def load_master_tables(t: Tables, root: str) -> None:
    """Store the rows of the five master tables whose key the ``ref`` layer lacks; a stored row stays as it is."""
    from feuillet.session import checkpoint_dir
    checkpoint_dir(t.spark)
    for name, key in MASTER_KEYS.items():
        given = getattr(t, name)
        stored = catalog.read_layer(t.spark, f"ref.{name}", root).select(*[F.col(k).alias(f"_{k}") for k in key])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        # Stage: the rows depend on the table they are added to.
        catalog.append(given.join(stored, same, "left_anti").checkpoint(), f"ref.{name}", root)


def master_data_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the master tables, then an import batch into the student table: reject rows
    missing a mandatory value, add only new numbers (the stored row wins), log the
    rejects, and return the student table after the load."""
    from feuillet.plans import runlog
    t = Tables(spark, tables_dir)
    root = root or catalog.source_root(spark, tables_dir)
    catalog.bootstrap(spark, root)
    load_master_tables(t, root)
    stored = catalog.read_layer(spark, "ref.etudiant", root)
    incoming = t.etudiant_import
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in STUDENT_VALUES])
    new = insert_if_absent(stored, incoming.where(complete), ["numero_et"],
                           [F.col("recu_le"), *[F.col(c) for c in STUDENT_VALUES]])
    rejects = rejected_imports(incoming).select(
        F.lit("load").alias("task_id"), F.lit(None).cast("date").alias("date_jour"),
        F.lit(None).cast("string").alias("session"), F.lit(None).cast("bigint").alias("cours_id"),
        F.lit(None).cast("bigint").alias("enseignant_id"), F.lit("warning").alias("status"),
        F.lit("rejected").alias("status_fichier"),
        F.concat(F.lit("student "), F.col("numero_et"), F.lit(" of batch "), F.col("lot"),
                 F.lit(" rejected: "), F.col("column_name"), F.lit(" is missing")).alias("message"))
    new = new.checkpoint(eager=True)
    catalog.append(new, "ref.etudiant", root)
    runlog.append_events(spark, rejects, root=root)
    return catalog.read_layer(spark, "ref.etudiant", root)


def import_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming records that differ from the stored student of the same number."""
    t = Tables(spark, tables_dir)
    stored = t.etudiant.select("numero_et", *[F.col(c).alias(f"_s_{c}") for c in STUDENT_VALUES])
    incoming = t.etudiant_import.select(*STUDENT).distinct()
    j = incoming.join(stored, "numero_et", "inner")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")) | F.col(c).isNull(), F.lit(c))
        for c in STUDENT_VALUES]))
    return (j.select(*STUDENT, diffs.alias("colonnes"))
            .where(F.size("colonnes") > 0))


def ref_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the five master tables with their declared types and count what was read."""
    t = Tables(spark, tables_dir)
    counts = [getattr(t, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(SCHEMAS[name])).alias("n_columns"))
        for name in MASTER_TABLES]
    out = reduce(lambda a, b: a.unionByName(b), counts)
    return out.select("table_name", F.col("n_rows").cast("bigint"),
                      F.col("n_columns").cast("int"))


def layer_bootstrap(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create the four layers and twelve tables if absent; safe to repeat.

    The master tables of ``tables_dir`` are checked against their declared
    types first, since they are the ones the layers will hold.
    """
    t = Tables(spark, tables_dir)
    for name in (*MASTER_TABLES, "emargement_raw"):
        getattr(t, name)
    return catalog.bootstrap(spark, root or catalog.source_root(spark, tables_dir))


# Reference SQL (DuckDB, over the tables registered as views under their names).
_NEW_STUDENTS = """SELECT DISTINCT ON (numero_et) numero_et, nom, prenom, filiere, niveau
  FROM etudiant_import {where}
  ORDER BY numero_et, recu_le, nom NULLS FIRST, prenom NULLS FIRST, filiere NULLS FIRST,
    niveau NULLS FIRST"""

INSERT_IF_ABSENT_STUDENTS_SQL = f"""SELECT numero_et, nom, prenom, filiere, niveau FROM etudiant
UNION ALL
SELECT * FROM ({_NEW_STUDENTS.format(where='')})
WHERE numero_et NOT IN (SELECT numero_et FROM etudiant)"""

MASTER_DATA_LOAD_SQL = f"""SELECT numero_et, nom, prenom, filiere, niveau FROM etudiant
UNION ALL
SELECT * FROM ({_NEW_STUDENTS.format(where='WHERE nom IS NOT NULL AND prenom IS NOT NULL AND filiere IS NOT NULL AND niveau IS NOT NULL')})
WHERE numero_et NOT IN (SELECT numero_et FROM etudiant)"""

IMPORT_CHANGES_SQL = """WITH incoming AS (SELECT DISTINCT numero_et, nom, prenom, filiere, niveau
  FROM etudiant_import),
compared AS (SELECT i.*, list_filter([
    CASE WHEN i.nom IS NULL OR i.nom IS DISTINCT FROM s.nom THEN 'nom' END,
    CASE WHEN i.prenom IS NULL OR i.prenom IS DISTINCT FROM s.prenom THEN 'prenom' END,
    CASE WHEN i.filiere IS NULL OR i.filiere IS DISTINCT FROM s.filiere THEN 'filiere' END,
    CASE WHEN i.niveau IS NULL OR i.niveau IS DISTINCT FROM s.niveau THEN 'niveau' END],
    lambda x: x IS NOT NULL) AS colonnes
  FROM incoming i JOIN etudiant s ON s.numero_et = i.numero_et)
SELECT * FROM compared WHERE len(colonnes) > 0"""

REF_TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, CAST({len(SCHEMAS[name])} AS INT)"
    f" AS n_columns FROM {name}" for name in MASTER_TABLES)

LAYER_BOOTSTRAP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.layer}' AS layer, '{t.name}' AS table_name, CAST({len(t.columns)} AS INT)"
    f" AS n_columns" for t in catalog.TABLES)
