"""Names and labels printed on sheets, computed over the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators import scheduling as S
from feuillet.plans import sqlparts as Q
from feuillet.sources.tables import Tables


def filename_token(spark: SparkSession, tables_dir: str, limit: int = 70) -> DataFrame:
    """Each course title made safe for a file name."""
    c = Tables(spark, tables_dir).cours
    return c.select(F.col("id").alias("cours_id"), C.filename_token("intitule", limit).alias("token"))


def sheet_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet file name of each course with a teacher."""
    t = Tables(spark, tables_dir)
    return S.course_file_names(t.cours, t.enseignant)


def clock_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and minute labels of each slot's start and end."""
    p = Tables(spark, tables_dir).planning
    return p.select(F.col("id").alias("planning_id"), C.clock_label("heure_debut").alias("debut"),
                    C.clock_label("heure_fin").alias("fin"))


def slot_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end labels of each slot joined by an en dash."""
    p = Tables(spark, tables_dir).planning
    return p.select(F.col("id").alias("planning_id"),
                    C.slot_label("heure_debut", "heure_fin").alias("creneau"))


def display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each teacher's display name, given name first, outer blanks removed."""
    e = Tables(spark, tables_dir).enseignant
    return e.select("id", C.display_name("prenom", "nom").alias("nom_affiche"))


# Reference SQL (DuckDB, over the tables registered as views under their names).
FILENAME_TOKEN_SQL = f"SELECT id AS cours_id, {Q.token('intitule', 70)} AS token FROM cours"

SHEET_FILE_NAME_SQL = f"WITH {Q.NAMES} SELECT cours_id, file_name FROM names"

CLOCK_LABEL_SQL = """SELECT id AS planning_id, coalesce(substring(heure_debut, 1, 5), '') AS debut,
  coalesce(substring(heure_fin, 1, 5), '') AS fin FROM planning"""

SLOT_LABEL_SQL = """SELECT id AS planning_id, coalesce(substring(heure_debut, 1, 5), '') || '–'
  || coalesce(substring(heure_fin, 1, 5), '') AS creneau FROM planning"""

DISPLAY_NAME_SQL = f"SELECT id, {Q.display('prenom', 'nom')} AS nom_affiche FROM enseignant"
