"""Data-quality checks that return the offending rows.

Parquet tables enforce no key, check or not-null constraint, so the
constraints of the attendance schema run as jobs.  Each check is one pass
per table; results of all tables are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.sources.tables import Tables

# Mandatory columns per table.
REQUIRED = {
    "etudiant": ["numero_et", "nom", "prenom", "filiere", "niveau"],
    "enseignant": ["id", "nom", "prenom"],
    "cours": ["id", "intitule", "section", "horaire", "session", "enseignant_id"],
    "planning": ["id", "cours_id", "jour_semaine", "heure_debut", "heure_fin"],
    "inscription": ["id_etudiant", "cours_id", "date_inscription"],
    "emargement_raw": ["id", "date_jour", "session", "cours_id", "ingested_at"],
    "etudiant_import": ["numero_et", "nom", "prenom", "filiere", "niveau"],
}
# First stored column of each table, used to point at an offending row.
FIRST_COLUMN = {"etudiant": "numero_et", "enseignant": "id", "cours": "id", "planning": "id",
                "inscription": "id_etudiant", "emargement_raw": "id",
                "etudiant_import": "numero_et"}
# Declared keys (the import batch is checked on the key it will be loaded on).
KEYS = {
    "etudiant": ["numero_et"],
    "enseignant": ["id"],
    "cours": ["id"],
    "planning": ["id"],
    "inscription": ["id_etudiant", "cours_id"],
    "emargement_raw": ["id"],
    "etudiant_import": ["numero_et"],
}
# References: (child table, column, parent table, parent column).
LINKS = [
    ("cours", "enseignant_id", "enseignant", "id"),
    ("planning", "cours_id", "cours", "id"),
    ("inscription", "id_etudiant", "etudiant", "numero_et"),
    ("inscription", "cours_id", "cours", "id"),
    ("emargement_raw", "cours_id", "cours", "id"),
]
# Columns holding a half-day session.
SESSION_COLUMNS = [("cours", "session"), ("emargement_raw", "session"),
                   ("fichier_recu", "session"), ("demande_run", "session_txt")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def missing_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per row and mandatory column holding null."""
    first = df.columns[0]
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(first).cast("string").alias("row_ref"),
                      F.explode(F.array_compact(names)).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "row_ref", "column_name"))


def repeated_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row (null keys ignored)."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .select(F.lit(table).alias("table_name"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                    "n"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            link: str) -> DataFrame:
    """Distinct non-null child values with no parent, with the child rows carrying them.

    Child rows are counted before the join, so a value that most of them carry
    meets the parents as one row.
    """
    parents = parent.select(F.col(parent_column).alias(column))
    return (child.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .join(parents, column, "left_anti")
            .select(F.lit(link).alias("lien"), F.col(column).cast("string").alias("valeur"), "n"))


def bad_sessions(df: DataFrame, table: str, column: str) -> DataFrame:
    ok = F.coalesce(F.col(column).isin(*C.SESSIONS), F.lit(False))
    return (df.where(~ok).groupBy(F.col(column).alias("valeur"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "valeur", "n"))


def required_value_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in the mandatory columns of the master tables, bronze and the import batch."""
    t = Tables(spark, tables_dir)
    return _union([missing_values(getattr(t, name), name, cols) for name, cols in REQUIRED.items()])


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys occurring more than once in each table that declares one."""
    t = Tables(spark, tables_dir)
    return _union([repeated_keys(getattr(t, name), name, key) for name, key in KEYS.items()])


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References with no parent row; a null reference passes."""
    t = Tables(spark, tables_dir)
    return _union([orphans(getattr(t, c), col, getattr(t, p), pcol, f"{c}.{col}")
                   for c, col, p, pcol in LINKS])


def session_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session values other than the two half-days (null included), per table."""
    t = Tables(spark, tables_dir)
    return _union([bad_sessions(getattr(t, name), name, col) for name, col in SESSION_COLUMNS])


# Reference SQL (DuckDB, over the tables registered as views under their names).
REQUIRED_VALUE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({FIRST_COLUMN[t]} AS VARCHAR)"
    f" AS row_ref, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, cols in REQUIRED.items() for c in cols)

UNIQUE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in key)})"
    f" AS key_value, count(*) AS n FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in key)}"
    f" GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for t, key in KEYS.items())

FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS lien, CAST({col} AS VARCHAR) AS valeur, count(*) AS n FROM {c}"
    f" WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
    f" GROUP BY {col}"
    for c, col, p, pcol in LINKS)

SESSION_DOMAIN_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {col} AS valeur, count(*) AS n FROM {t}"
    f" WHERE {col} IS NULL OR {col} NOT IN ('matin', 'apres-midi') GROUP BY {col}"
    for t, col in SESSION_COLUMNS)
