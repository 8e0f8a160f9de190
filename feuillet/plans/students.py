"""Students' records over time: their versions, and records that are one student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators import attendance as A
from feuillet.operators import rosters as R
from feuillet.plans import sqlparts as Q
from feuillet.plans.loading import STUDENT, STUDENT_VALUES
from feuillet.plans.reference_load import REFERENCE_DATA_LOAD_SQL, append_new, loads
from feuillet.session import checkpoint_dir
from feuillet.sources import catalog
from feuillet.sources.tables import Tables

DAY = 86_400_000_000  # microseconds


def student_versions(etudiant: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every version of the stored students: version (from 1), the record, valide_du and valide_au.

    Complete incoming records of the same number apply in order of receipt; one that
    equals the version in force changes nothing.
    """
    record = F.min(F.struct(*STUDENT_VALUES)).alias("r")
    first = etudiant.groupBy("numero_et").agg(record).withColumn("valide_du", F.lit(None).cast("timestamp"))
    later = (incoming.dropna(subset=STUDENT_VALUES).join(etudiant.select("numero_et"), "numero_et", "left_semi")
             .groupBy("numero_et", F.col("recu_le").alias("valide_du")).agg(record))
    order = Window.partitionBy("numero_et").orderBy(F.col("valide_du").asc_nulls_first())
    changed = (first.unionByName(later).withColumn("_before", F.lag("r").over(order))
               .where(F.col("valide_du").isNull() | ~F.col("r").eqNullSafe(F.col("_before"))))
    return changed.select("numero_et", F.row_number().over(order).alias("version"), "r.*", "valide_du",
                          F.lead("valide_du").over(order).alias("valide_au"))


def student_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every version of each student's record, and count their attendance while it was in force."""
    t = Tables(spark, tables_dir)
    root = root or catalog.source_root(spark, tables_dir)
    checkpoint_dir(spark)
    versions = student_versions(t.etudiant, t.etudiant_import).checkpoint()
    stored = catalog.read_layer(spark, "ref.etudiant_versions", root)
    same = F.struct(*STUDENT, "valide_du")
    catalog.append(versions.withColumn("_k", same).join(stored.select(same.alias("_k")), "_k", "left_anti").checkpoint(),
                   "ref.etudiant_versions", root)
    # One row per student and day before the facts meet the versions.
    present = F.col("present")
    days = A.student_facts(t.emargement_raw, R.course_rosters(t.inscription, t.etudiant)).groupBy("numero_et", "date_jour").agg(
        F.count_if(present).alias("_p"), F.count_if(~present).alias("_a"), F.count_if(present.isNull()).alias("_i"))
    at = F.unix_date("date_jour").cast("bigint") * DAY
    within = (F.coalesce(at >= F.unix_micros("valide_du"), F.lit(True)) & F.coalesce(at < F.unix_micros("valide_au"), F.lit(True)))
    counted = versions.join(days, "numero_et").where(within).groupBy("numero_et", "version").agg(
        *[F.sum(c).alias(c) for c in ("_p", "_a", "_i")])
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("bigint").alias(name)
    return versions.join(counted, ["numero_et", "version"], "left").select(
        "numero_et", "version", *STUDENT_VALUES, "valide_du", "valide_au",
        count("_p", "nb_presents"), count("_a", "nb_absents"), count("_i", "nb_inconnus"))


def merged_students(etudiant: DataFrame) -> DataFrame:
    """One record per student: the trimmed, upper-cased number, all numbers as stored and the record that stays.

    Blank numbers name nobody and are left out.
    """
    form = F.upper(C.strip_blanks("numero_et"))
    best = F.min(F.struct(F.col("numero_et") != form, "numero_et", *STUDENT_VALUES)).alias("r")
    return (etudiant.where(form != "").groupBy(form.alias("_form"))
            .agg(F.array_sort(F.collect_set("numero_et")).alias("numeros"), best)
            .select(F.col("_form").alias("numero_et"), "numeros", *[F.col(f"r.{c}").alias(c) for c in STUDENT_VALUES]))


def student_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge student records whose numbers differ only in case or outer spaces, after loading the import batches.

    The merged students and their enrolments, one per student and course, are stored
    in a warehouse of their own, so the loaded tables stay as they were typed.  Returns
    each student whose records or number changed.
    """
    t = Tables(spark, tables_dir)
    root = root or catalog.source_root(spark, tables_dir) + "-merged"
    loaded = loads(t, ("enseignant", "etudiant", "cours", "inscription"))
    students, enrolments = (getattr(t, name).union(loaded[name][2]) for name in ("etudiant", "inscription"))
    merged = merged_students(students).checkpoint()
    form = F.upper(C.strip_blanks("id_etudiant"))
    # Blank numbers keep their own form, so their enrolments stay as they are.
    moved = enrolments.withColumn("_to", F.when(form != "", form).otherwise(F.col("id_etudiant")))
    places = moved.groupBy(F.col("_to").alias("id_etudiant"), "cours_id").agg(
        F.min("date_inscription").alias("date_inscription"), F.count_distinct("id_etudiant").alias("_numbers")).checkpoint()
    blank = students.where(F.upper(C.strip_blanks("numero_et")) == "").select(*STUDENT)
    append_new(merged.select(*STUDENT).union(blank), "etudiant", ["numero_et"], root)
    append_new(places.select("id_etudiant", "cours_id", "date_inscription"), "inscription", ["id_etudiant", "cours_id"], root)
    per_student = places.groupBy(F.col("id_etudiant").alias("numero_et")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_numbers") > 1).alias("_doubles"))
    changed = merged.where((F.size("numeros") > 1) | (F.col("numeros")[0] != F.col("numero_et")))
    return changed.join(per_student, "numero_et", "left").select(
        "numero_et", "numeros", *STUDENT_VALUES, F.coalesce("_n", F.lit(0)).alias("nb_inscriptions"),
        F.coalesce("_doubles", F.lit(0)).alias("nb_doubles"))


# Reference SQL (DuckDB, over the tables registered as views under their names).
_SAME = "(nom, prenom, filiere, niveau)"
STUDENT_HISTORY_SQL = f"""WITH {Q.facts_ctes()},
given AS (SELECT numero_et, nom, prenom, filiere, niveau, NULL::TIMESTAMPTZ AS du FROM etudiant
  UNION SELECT DISTINCT ON (numero_et, recu_le) numero_et, nom, prenom, filiere, niveau, recu_le FROM etudiant_import
  WHERE nom IS NOT NULL AND prenom IS NOT NULL AND filiere IS NOT NULL AND niveau IS NOT NULL
    AND numero_et IN (SELECT numero_et FROM etudiant) ORDER BY numero_et, recu_le, nom, prenom, filiere, niveau),
steps AS (SELECT *, lag(ROW{_SAME}) OVER (PARTITION BY numero_et ORDER BY du NULLS FIRST) AS old FROM given),
v AS (SELECT numero_et, CAST(row_number() OVER w AS INT) AS version, nom, prenom, filiere, niveau, du AS valide_du,
    lead(du) OVER w AS valide_au FROM steps WHERE du IS NULL OR ROW{_SAME} IS DISTINCT FROM old
  WINDOW w AS (PARTITION BY numero_et ORDER BY du NULLS FIRST))
SELECT v.*, count(*) FILTER (f.present) AS nb_presents, count(*) FILTER (NOT f.present) AS nb_absents,
  count(*) FILTER (f.numero_et IS NOT NULL AND f.present IS NULL) AS nb_inconnus
FROM v LEFT JOIN facts f ON f.numero_et = v.numero_et AND (v.valide_du IS NULL OR CAST(f.date_jour AS TIMESTAMPTZ) >= v.valide_du)
  AND (v.valide_au IS NULL OR CAST(f.date_jour AS TIMESTAMPTZ) < v.valide_au)
GROUP BY ALL"""

_FORM = f"upper({Q.strip('{0}')})".replace("{0}", "%s")
STUDENT_MERGE_SQL = REFERENCE_DATA_LOAD_SQL[:REFERENCE_DATA_LOAD_SQL.index("\nSELECT * FROM enseignant_out")] + f""",
s AS (SELECT *, {_FORM % 'numero_et'} AS form FROM (SELECT numero_et, nom, prenom, filiere, niveau FROM etudiant
  UNION ALL SELECT numero_et, nom, prenom, filiere, niveau FROM etudiant_new)),
e AS (SELECT {_FORM % 'id_etudiant'} AS form, cours_id, count(DISTINCT id_etudiant) AS n FROM (
  SELECT id_etudiant, cours_id FROM inscription UNION ALL SELECT id_etudiant, cours_id FROM inscription_new) GROUP BY ALL),
m AS (SELECT form AS numero_et, list_sort(list(DISTINCT numero_et)) AS numeros,
  min(ROW(numero_et <> form, numero_et, nom, prenom, filiere, niveau)) AS r FROM s WHERE form <> '' GROUP BY ALL)
SELECT numero_et, numeros, r[3] AS nom, r[4] AS prenom, r[5] AS filiere, r[6] AS niveau,
  (SELECT count(*) FROM e WHERE e.form = m.numero_et) AS nb_inscriptions,
  (SELECT count(*) FROM e WHERE e.form = m.numero_et AND e.n > 1) AS nb_doubles
FROM m WHERE len(numeros) > 1 OR numeros[1] <> numero_et"""
