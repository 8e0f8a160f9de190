"""Attendance reports computed from the bronze sign-in lines and the rosters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators import attendance as A
from feuillet.operators import rosters as R
from feuillet.operators.proposals import propose_students
from feuillet.operators.returns import teacher_return_rates
from feuillet.plans import sqlparts as Q
from feuillet.plans.manifest import manifest, manifest_of_runs
from feuillet.sources.tables import Tables
from feuillet.term import PAST_LAST, TERM_FIRST

SHEET_KEY = ["date_jour", "session", "cours_id"]
FACT_COLUMNS = ["numero_et", "date_jour", "session", "cours_id", "present", "filiere", "niveau"]


def _facts(t: Tables, details: DataFrame | None = None) -> DataFrame:
    return A.student_facts(t.emargement_raw, R.course_rosters(t.inscription, t.etudiant), details)


def student_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One presence value per enrolled student and returned sheet (latest ingestion)."""
    return _facts(Tables(spark, tables_dir)).select(*FACT_COLUMNS)


def course_attendance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled and present students of each returned sheet, with the rate."""
    return A.course_rates(_facts(Tables(spark, tables_dir)))


def student_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student number of every bronze line, matched within its course's roster."""
    t = Tables(spark, tables_dir)
    rosters = R.course_rosters(t.inscription, t.etudiant)
    return A.resolve_students(t.emargement_raw, rosters).select("id", "cours_id", "numero_et")


def presence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw mark read as present, absent or unknown, with the raw text kept."""
    b = Tables(spark, tables_dir).emargement_raw
    return b.select("id", C.presence_flag("present").alias("present"),
                    F.col("present").alias("present_raw"))


def french_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French weekday of each date on which lines were returned."""
    b = Tables(spark, tables_dir).emargement_raw
    return b.select("date_jour").distinct().select("date_jour",
                                                   C.french_weekday("date_jour").alias("jour"))


def repeated_absences(spark: SparkSession, tables_dir: str, seuil: int = 3) -> DataFrame:
    """Days on which a student's consecutive absences reach the threshold."""
    return A.absence_streaks(_facts(Tables(spark, tables_dir)), seuil).select(
        "numero_et", "date_jour", "nb_absences_consecutives", "seuil")


def attendance_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present, absent and unknown counts and the rate by programme and level, with subtotals."""
    facts = _facts(Tables(spark, tables_dir))
    out = A.breakdown(facts, ["filiere", "niveau"], ["filiere_total", "niveau_total"])
    return out.select("filiere", "niveau", "filiere_total", "niveau_total", "nb_presents",
                      "nb_absents", "nb_inconnus", "taux_presence")


def _course_term(facts: DataFrame) -> DataFrame:
    agg = facts.groupBy("cours_id").agg(F.count_if(F.col("present")).alias("partie"),
                                        F.count(F.lit(1)).alias("total"))
    return agg.select("cours_id", "partie", "total", C.percentage("partie", "total").alias("taux"))


def percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's term attendance as an exact two-decimal percentage."""
    return _course_term(_facts(Tables(spark, tables_dir)))


def lowest_attendance_courses(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k courses with the lowest term attendance, ties broken by size then id."""
    ranked = _course_term(_facts(Tables(spark, tables_dir)))
    order = [F.col("taux").asc(), F.col("total").desc(), F.col("cours_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    # At most k rows remain, so this window is tiny.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rang"),
                      "cours_id", "taux", "total")


def _term_students(facts: DataFrame) -> DataFrame:
    agg = facts.groupBy("numero_et").agg(
        F.min("filiere").alias("filiere"), F.min("niveau").alias("niveau"),
        F.count_if(F.col("present")).alias("nb_presents"),
        F.count_if(~F.col("present")).alias("nb_absents"),
        F.count_if(F.col("present").isNull()).alias("nb_inconnus"))
    total = F.col("nb_presents") + F.col("nb_absents") + F.col("nb_inconnus")
    return agg.select("numero_et", "filiere", "niveau", "nb_presents", "nb_absents",
                      "nb_inconnus", C.percentage("nb_presents", total).alias("taux_presence"))


def student_term_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's attendance over the whole term."""
    return _term_students(_facts(Tables(spark, tables_dir)))


def _past_return_rates(spark: SparkSession, tables_dir: str, first: str, last: str) -> DataFrame:
    m = manifest(spark, tables_dir, first, last)
    received = m.tables.emargement_raw.select(*SHEET_KEY)
    return teacher_return_rates(m.expected, received)


def teacher_return_rate(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                        last: str = PAST_LAST) -> DataFrame:
    """Per teacher and past run: sheets expected, sheets that reached bronze, the rate."""
    return _past_return_rates(spark, tables_dir, first, last)


def teacher_term_return(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                        last: str = PAST_LAST) -> DataFrame:
    """Each teacher's sheet return rate over all past runs of the term."""
    per_run = _past_return_rates(spark, tables_dir, first, last)
    agg = per_run.groupBy("enseignant_id").agg(F.sum("nb_attendus").alias("nb_attendus"),
                                               F.sum("nb_recus").alias("nb_recus"))
    names = Tables(spark, tables_dir).enseignant.select(
        F.col("id").alias("enseignant_id"), C.display_name("prenom", "nom").alias("nom_affiche"))
    return (agg.join(names, "enseignant_id", "left")
            .select("enseignant_id", "nom_affiche", F.col("nb_attendus").cast("bigint"),
                    F.col("nb_recus").cast("bigint"),
                    C.percentage("nb_recus", "nb_attendus").alias("taux_retour")))


def sheet_return_calendar(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                          last: str = PAST_LAST, days: int = 7) -> DataFrame:
    """Per teacher and week: sheets expected, returned within ``days`` days, later, and never."""
    m = manifest(spark, tables_dir, first, last)
    returned = m.tables.emargement_raw.groupBy(*SHEET_KEY).agg(F.min("ingested_at").alias("_first"))
    delay = F.datediff(C.utc_date("_first"), F.col("date_jour"))
    count = lambda which: F.count(F.when(which, 1)).cast("int")
    weeks = (m.expected.join(returned, SHEET_KEY, "left")
             .groupBy("enseignant_id", F.trunc("date_jour", "week").alias("semaine"))
             .agg(F.count("*").cast("int").alias("nb_attendus"), count(delay <= days).alias("nb_a_temps"),
                  count(delay > days).alias("nb_en_retard"), count(delay.isNull()).alias("nb_jamais")))
    names = m.tables.enseignant.select(
        F.col("id").alias("enseignant_id"), C.display_name("prenom", "nom").alias("nom_affiche"))
    return weeks.join(names, "enseignant_id", "left").select(
        "enseignant_id", "semaine", "nom_affiche", "nb_attendus", "nb_a_temps", "nb_en_retard", "nb_jamais")


def late_sheets(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Sheets whose first ingestion came more than ``days`` days after the class."""
    b = Tables(spark, tables_dir).emargement_raw
    first = b.groupBy(*SHEET_KEY).agg(F.min("ingested_at").alias("premiere_ingestion"))
    delay = F.datediff(C.utc_date("premiere_ingestion"), F.col("date_jour")).cast("int")
    return (first.select(*SHEET_KEY, "premiere_ingestion", delay.alias("retard_jours"))
            .where(F.col("retard_jours") > days))


def sheet_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose presence changed between a sheet's first and latest ingestion."""
    t = Tables(spark, tables_dir)
    rosters = R.course_rosters(t.inscription, t.etudiant)
    b = t.emargement_raw
    several = (b.groupBy(*SHEET_KEY).agg(F.countDistinct("ingested_at").alias("_n"))
               .where("_n >= 2").select(*SHEET_KEY))
    rows = b.join(several, SHEET_KEY, "left_semi")
    key = ["numero_et", *SHEET_KEY]
    before = A.facts_from_lines(A.earliest_ingestion(rows), rosters).select(
        *key, F.col("present").alias("avant"))
    after = A.facts_from_lines(A.latest_ingestion(rows), rosters).select(
        *key, F.col("present").alias("apres"))
    return (before.join(after, key, "inner")
            .where(~F.col("avant").eqNullSafe(F.col("apres")))
            .select("date_jour", "session", "cours_id", "numero_et", "avant", "apres"))


def unresolved_lines_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course, silver lines whose student could not be identified."""
    t = Tables(spark, tables_dir)
    silver = A.silver_rows(t.emargement_raw, R.course_rosters(t.inscription, t.etudiant),
                           t.etudiant)
    agg = silver.groupBy("cours_id").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.count_if(F.col("numero_et").isNull()).alias("nb_non_resolues"))
    return agg.select("cours_id", "nb_lignes", "nb_non_resolues",
                      C.percentage("nb_non_resolues", "nb_lignes").alias("part"))


def unresolved_line_proposals(spark: SparkSession, tables_dir: str, edits: int = 3) -> DataFrame:
    """For each sheet line without a student, the closest name among the enrolled who are not on that sheet."""
    t = Tables(spark, tables_dir)
    return propose_students(t.emargement_raw, R.course_rosters(t.inscription, t.etudiant), edits)


def late_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts on sheets dated before the student's enrolment in the course."""
    t = Tables(spark, tables_dir)
    enrol = t.inscription.select(F.col("id_etudiant").alias("numero_et"), "cours_id",
                                 "date_inscription")
    return (_facts(t).join(enrol, ["numero_et", "cours_id"], "inner")
            .where(F.col("date_inscription") > F.col("date_jour"))
            .select("numero_et", "date_jour", "session", "cours_id", "date_inscription",
                    "present"))


def attendance_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance by weekday and session with totals per weekday, per session and overall."""
    facts = _facts(Tables(spark, tables_dir)).withColumn("jour", C.french_weekday("date_jour"))
    agg = facts.cube("jour", "session").agg(
        F.grouping("jour").cast("boolean").alias("jour_total"),
        F.grouping("session").cast("boolean").alias("session_total"),
        F.count(F.lit(1)).alias("nb_faits"), F.count_if(F.col("present")).alias("nb_presents"))
    return agg.select("jour", "session", "jour_total", "session_total", "nb_faits",
                      "nb_presents", C.percentage("nb_presents", "nb_faits").alias("taux_presence"))


def weekly_programme_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance week by week (weeks start on Monday) for each programme."""
    facts = _facts(Tables(spark, tables_dir))
    week = F.to_date(F.date_trunc("week", F.col("date_jour").cast("timestamp")))
    agg = facts.groupBy(week.alias("semaine"), "filiere").agg(
        F.count(F.lit(1)).alias("nb_faits"), F.count_if(F.col("present")).alias("nb_presents"),
        F.count_if(~F.col("present")).alias("nb_absents"))
    return agg.select("semaine", "filiere", "nb_faits", "nb_presents", "nb_absents",
                      C.percentage("nb_presents", "nb_faits").alias("taux_presence"))


def course_weekly_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance of each course week by week (weeks start on Monday)."""
    facts = _facts(Tables(spark, tables_dir))
    week = F.to_date(F.date_trunc("week", F.col("date_jour").cast("timestamp")))
    agg = facts.groupBy("cours_id", week.alias("semaine")).agg(
        F.count(F.lit(1)).alias("nb_faits"), F.count_if(F.col("present")).alias("nb_presents"),
        F.count_if(~F.col("present")).alias("nb_absents"))
    return agg.select("cours_id", "semaine", "nb_faits", "nb_presents", "nb_absents",
                      C.percentage("nb_presents", "nb_faits").alias("taux_presence"))


def pending_sheets(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                   last: str = PAST_LAST) -> DataFrame:
    """Expected sheets of past runs with no line in bronze, per teacher: a reminder list."""
    m = manifest(spark, tables_dir, first, last)
    received = m.tables.emargement_raw.select(*SHEET_KEY)
    names = m.tables.enseignant.select(F.col("id").alias("enseignant_id"),
                                       C.display_name("prenom", "nom").alias("nom_affiche"))
    return (m.expected.join(received, SHEET_KEY, "left_anti")
            .join(names, "enseignant_id", "left")
            .select("enseignant_id", "nom_affiche", "date_jour", "session", "cours_id",
                    "file_name"))


def bronze_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze without rows that copy another row exactly except for the id.

    Few rows are copies, so they are dealt out before they are grouped: a task that
    grouped what it reads would hold nearly all of it in memory.
    """
    b = Tables(spark, tables_dir).emargement_raw
    others = [c for c in b.columns if c != "id"]
    kept = b.repartition(*others).groupBy(*others).agg(F.min("id").alias("id"))
    return kept.select(*b.columns)


def return_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per teacher: sheets returned, mean and greatest hours from class day to bronze."""
    t = Tables(spark, tables_dir)
    first = t.emargement_raw.groupBy(*SHEET_KEY).agg(F.min("ingested_at").alias("first_at"))
    hours = ((F.unix_micros("first_at") - F.unix_date("date_jour").cast("bigint") * 86_400_000_000)
             / F.lit(3_600_000_000.0))
    courses = t.cours.select(F.col("id").alias("cours_id"), "enseignant_id")
    per_sheet = first.join(courses, "cours_id", "inner").select("enseignant_id",
                                                               hours.alias("h"))
    return per_sheet.groupBy("enseignant_id").agg(
        F.count(F.lit(1)).alias("nb_feuilles"), F.avg("h").alias("delai_moyen_heures"),
        F.max("h").alias("delai_max_heures"))


def approx_distinct_attendees(spark: SparkSession, tables_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Per programme: exact fact count and an estimate (HyperLogLog++) of distinct attendees."""
    facts = _facts(Tables(spark, tables_dir))
    return facts.groupBy("filiere").agg(
        F.count(F.lit(1)).alias("nb_faits"),
        F.approx_count_distinct(F.when(F.col("present"), F.col("numero_et")), rsd)
        .cast("double").alias("nb_etudiants_estime"))


def attendance_rate_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per programme: median and 90th percentile of students' term rates (sketch-based)."""
    students = _term_students(_facts(Tables(spark, tables_dir)))
    q = F.percentile_approx(F.col("taux_presence").cast("double"), [0.5, 0.9], accuracy)
    agg = students.groupBy("filiere").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("filiere", "n", F.col("q")[0].alias("mediane"), F.col("q")[1].alias("p90"))


def slot_minutes(debut: str, fin: str) -> Column:
    """Whole minutes between two times as printed; 0 unless both are clock times in order."""
    def clock(c: str) -> Column:
        label = F.substring(c, 1, 5)
        return F.when(label.rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$"),
                      F.substring(label, 1, 2).cast("int") * 60 + F.substring(label, 4, 2).cast("int"))
    return F.coalesce(F.greatest(clock(fin) - clock(debut), F.lit(0)), F.lit(0))


def sheet_minutes(sheets: DataFrame) -> DataFrame:
    """The length (``_minutes``) of the slot printed on each sheet."""
    return sheets.select(*SHEET_KEY, F.when(F.col("heure_debut").isNotNull() & F.col("heure_fin").isNotNull(),
                                            slot_minutes("heure_debut", "heure_fin")).alias("_minutes"))


def certificates(facts: DataFrame) -> DataFrame:
    """Class time per student and course, from facts with the length of their sheet's slot."""
    timed = facts.withColumn("_minutes", F.coalesce("_minutes", F.lit(0)))
    total = lambda mark, name: F.coalesce(F.sum(F.when(mark, F.col("_minutes"))), F.lit(0)).cast("bigint").alias(name)
    present = F.col("present")
    return timed.groupBy("numero_et", "cours_id").agg(
        F.count(F.lit(1)).alias("nb_seances"), F.count_if(F.col("_minutes") == 0).alias("nb_sans_duree"),
        total(present, "minutes_presentes"), total(~present, "minutes_absentes"), total(present.isNull(), "minutes_inconnues"))


def attendance_certificates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class time held, attended and missed by each student in every course over the term."""
    t = Tables(spark, tables_dir)
    sheets = manifest_of_runs(t, t.emargement_raw.select("date_jour", "session").distinct()).sheets
    return certificates(_facts(t, sheet_minutes(sheets)))


# Reference SQL (DuckDB, over the tables registered as views under their names).
_FACTS = Q.facts_ctes()
_TOTAL = "(nb_presents + nb_absents + nb_inconnus)"

STUDENT_ATTENDANCE_SQL = f"""WITH {_FACTS}
SELECT numero_et, date_jour, session, cours_id, present, filiere, niveau FROM facts"""

COURSE_ATTENDANCE_RATE_SQL = f"""WITH {_FACTS},
agg AS (SELECT cours_id, date_jour, session, CAST(count(*) AS INT) AS nb_inscrits,
  CAST(count(*) FILTER (WHERE present) AS INT) AS nb_presents FROM facts GROUP BY ALL)
SELECT *, {Q.percent('nb_presents', 'nb_inscrits')} AS taux_presence FROM agg"""

STUDENT_RESOLUTION_SQL = f"""WITH {Q.facts_ctes(pick='max')},
everyone AS (SELECT b.id, b.cours_id, CASE WHEN coalesce(upper({Q.strip('b.numero_et_raw')}), '') <> ''
      THEN r1.numero_et ELSE r2.numero_et END AS numero_et
  FROM emargement_raw b
  LEFT JOIN (SELECT DISTINCT cours_id, numero_et FROM uroster) r1
    ON r1.cours_id = b.cours_id AND r1.numero_et = upper({Q.strip('b.numero_et_raw')})
  LEFT JOIN byname r2 ON r2.cours_id = b.cours_id AND r2.n1 = {Q.norm('b.etudiant_nom')}
    AND r2.n2 = {Q.norm('b.etudiant_prenom')})
SELECT id, cours_id, numero_et FROM everyone"""

PRESENCE_FLAG_SQL = f"""SELECT id, {Q.presence('present')} AS present, present AS present_raw
FROM emargement_raw"""

FRENCH_WEEKDAY_SQL = f"""SELECT date_jour, {Q.weekday('date_jour')} AS jour
FROM (SELECT DISTINCT date_jour FROM emargement_raw)"""

REPEATED_ABSENCES_SQL = f"""WITH {_FACTS}, {Q.streak_ctes(3)}
SELECT numero_et, date_jour, nb_absences_consecutives, seuil FROM alerts"""

ATTENDANCE_BREAKDOWN_SQL = f"""WITH {_FACTS},
agg AS (SELECT filiere, niveau, grouping(filiere) = 1 AS filiere_total,
  grouping(niveau) = 1 AS niveau_total, count(*) FILTER (WHERE present) AS nb_presents,
  count(*) FILTER (WHERE NOT present) AS nb_absents,
  count(*) FILTER (WHERE present IS NULL) AS nb_inconnus
  FROM facts GROUP BY ROLLUP (filiere, niveau))
SELECT filiere, niveau, filiere_total, niveau_total, nb_presents, nb_absents, nb_inconnus,
  {Q.percent('nb_presents', _TOTAL)} AS taux_presence FROM agg"""

_COURSE_TERM = """course_term AS (SELECT cours_id, count(*) FILTER (WHERE present) AS partie,
  count(*) AS total FROM facts GROUP BY cours_id)"""

PERCENTAGE_SQL = f"""WITH {_FACTS}, {_COURSE_TERM}
SELECT cours_id, partie, total, {Q.percent('partie', 'total')} AS taux FROM course_term"""

LOWEST_ATTENDANCE_COURSES_SQL = f"""WITH {_FACTS}, {_COURSE_TERM},
rated AS (SELECT cours_id, total, {Q.percent('partie', 'total')} AS taux FROM course_term)
SELECT CAST(row_number() OVER (ORDER BY taux, total DESC, cours_id) AS INT) AS rang, cours_id, taux,
  total FROM rated ORDER BY taux, total DESC, cours_id LIMIT 20"""

_STUDENT_TERM = """student_term AS (SELECT numero_et, min(filiere) AS filiere, min(niveau) AS niveau,
  count(*) FILTER (WHERE present) AS nb_presents, count(*) FILTER (WHERE NOT present) AS nb_absents,
  count(*) FILTER (WHERE present IS NULL) AS nb_inconnus FROM facts GROUP BY numero_et)"""

STUDENT_TERM_ATTENDANCE_SQL = f"""WITH {_FACTS}, {_STUDENT_TERM}
SELECT numero_et, filiere, niveau, nb_presents, nb_absents, nb_inconnus,
  {Q.percent('nb_presents', _TOTAL)} AS taux_presence FROM student_term"""

_RETURNS = f"""{Q.manifest_ctes(TERM_FIRST, PAST_LAST)},
got AS (SELECT DISTINCT date_jour, session, cours_id FROM emargement_raw),
per_run AS (SELECT x.enseignant_id, x.date_jour, x.session, CAST(count(*) AS INT) AS nb_attendus,
  CAST(count(g.cours_id) AS INT) AS nb_recus FROM expected x
  LEFT JOIN got g ON g.date_jour = x.date_jour AND g.session = x.session AND g.cours_id = x.cours_id
  GROUP BY ALL)"""

TEACHER_RETURN_RATE_SQL = f"""WITH {_RETURNS}
SELECT enseignant_id, date_jour, session, nb_attendus, nb_recus,
  {Q.percent('nb_recus', 'nb_attendus')} AS taux_retour FROM per_run"""

TEACHER_TERM_RETURN_SQL = f"""WITH {_RETURNS},
term AS (SELECT enseignant_id, CAST(sum(nb_attendus) AS BIGINT) AS nb_attendus,
  CAST(sum(nb_recus) AS BIGINT) AS nb_recus FROM per_run GROUP BY enseignant_id)
SELECT t.enseignant_id, {Q.display('e.prenom', 'e.nom')} AS nom_affiche, t.nb_attendus, t.nb_recus,
  {Q.percent('t.nb_recus', 't.nb_attendus')} AS taux_retour
FROM term t LEFT JOIN enseignant e ON e.id = t.enseignant_id"""

SHEET_RETURN_CALENDAR_SQL = f"""WITH {Q.manifest_ctes(TERM_FIRST, PAST_LAST)},
returned AS (SELECT date_jour, session, cours_id, min(ingested_at) AS first_at
  FROM emargement_raw GROUP BY date_jour, session, cours_id),
delays AS (SELECT x.enseignant_id, CAST(date_trunc('week', x.date_jour) AS DATE) AS semaine,
    CAST(r.first_at AS DATE) - x.date_jour AS days
  FROM expected x LEFT JOIN returned r USING (date_jour, session, cours_id))
SELECT d.enseignant_id, d.semaine, {Q.display('e.prenom', 'e.nom')} AS nom_affiche,
  CAST(count(*) AS INT) AS nb_attendus, CAST(count(*) FILTER (days <= 7) AS INT) AS nb_a_temps,
  CAST(count(*) FILTER (days > 7) AS INT) AS nb_en_retard, CAST(count(*) FILTER (days IS NULL) AS INT) AS nb_jamais
FROM delays d LEFT JOIN enseignant e ON e.id = d.enseignant_id GROUP BY ALL"""

LATE_SHEETS_SQL = """SELECT date_jour, session, cours_id, premiere_ingestion,
  CAST(CAST(premiere_ingestion AS DATE) - date_jour AS INT) AS retard_jours
FROM (SELECT date_jour, session, cours_id, min(ingested_at) AS premiere_ingestion
  FROM emargement_raw GROUP BY date_jour, session, cours_id)
WHERE CAST(premiere_ingestion AS DATE) - date_jour > 7"""

SHEET_CORRECTIONS_SQL = f"""WITH again AS (SELECT date_jour, session, cours_id FROM emargement_raw
  GROUP BY ALL HAVING count(DISTINCT ingested_at) >= 2),
lines AS (SELECT b.* FROM emargement_raw b JOIN again USING (date_jour, session, cours_id)),
{Q.facts_ctes('lines', 'min', '_first')},
{Q.facts_ctes('lines', 'max', '_last', with_rosters=False)}
SELECT a.date_jour, a.session, a.cours_id, a.numero_et, a.present AS avant, b.present AS apres
FROM facts_first a JOIN facts_last b USING (numero_et, date_jour, session, cours_id)
WHERE a.present IS DISTINCT FROM b.present"""

UNRESOLVED_LINES_BY_COURSE_SQL = f"""WITH {_FACTS},
agg AS (SELECT cours_id, count(*) AS nb_lignes, count(*) FILTER (WHERE who IS NULL) AS nb_non_resolues
  FROM resolved GROUP BY cours_id)
SELECT cours_id, nb_lignes, nb_non_resolues, {Q.percent('nb_non_resolues', 'nb_lignes')} AS part
FROM agg"""

LATE_ENROLMENTS_SQL = f"""WITH {_FACTS}
SELECT f.numero_et, f.date_jour, f.session, f.cours_id, i.date_inscription, f.present
FROM facts f JOIN inscription i ON i.id_etudiant = f.numero_et AND i.cours_id = f.cours_id
WHERE i.date_inscription > f.date_jour"""

ATTENDANCE_BY_WEEKDAY_SQL = f"""WITH {_FACTS},
agg AS (SELECT {Q.weekday('date_jour')} AS jour, session, count(*) AS nb_faits,
  count(*) FILTER (WHERE present) AS nb_presents FROM facts GROUP BY ALL),
cubed AS (SELECT jour, session, grouping(jour) = 1 AS jour_total,
  grouping(session) = 1 AS session_total, sum(nb_faits) AS nb_faits,
  sum(nb_presents) AS nb_presents FROM agg GROUP BY CUBE (jour, session))
SELECT jour, session, jour_total, session_total, CAST(nb_faits AS BIGINT) AS nb_faits,
  CAST(nb_presents AS BIGINT) AS nb_presents, {Q.percent('nb_presents', 'nb_faits')} AS taux_presence
FROM cubed"""

WEEKLY_PROGRAMME_TREND_SQL = f"""WITH {_FACTS},
agg AS (SELECT CAST(date_trunc('week', date_jour) AS DATE) AS semaine, filiere, count(*) AS nb_faits,
  count(*) FILTER (WHERE present) AS nb_presents, count(*) FILTER (WHERE NOT present) AS nb_absents
  FROM facts GROUP BY ALL)
SELECT *, {Q.percent('nb_presents', 'nb_faits')} AS taux_presence FROM agg"""

BRONZE_DEDUPLICATION_SQL = """SELECT min(id) AS id, date_jour, session, cours_id, etudiant_nom,
  etudiant_prenom, present, remarque, fichier_source, ingested_at, sheet_row, numero_et_raw
FROM emargement_raw GROUP BY ALL"""

RETURN_DELAYS_SQL = """WITH first AS (SELECT date_jour, session, cours_id, min(ingested_at) AS at
  FROM emargement_raw GROUP BY ALL),
hours AS (SELECT c.enseignant_id,
  (epoch_us(f.at) - CAST(f.date_jour - DATE '1970-01-01' AS BIGINT) * 86400000000) / 3600000000.0 AS h
  FROM first f JOIN cours c ON c.id = f.cours_id)
SELECT enseignant_id, count(*) AS nb_feuilles, avg(h) AS delai_moyen_heures,
  max(h) AS delai_max_heures FROM hours GROUP BY enseignant_id"""

COURSE_WEEKLY_ATTENDANCE_SQL = f"""WITH {_FACTS},
agg AS (SELECT cours_id, CAST(date_trunc('week', date_jour) AS DATE) AS semaine, count(*) AS nb_faits,
  count(*) FILTER (WHERE present) AS nb_presents, count(*) FILTER (WHERE NOT present) AS nb_absents
  FROM facts GROUP BY ALL)
SELECT *, {Q.percent('nb_presents', 'nb_faits')} AS taux_presence FROM agg"""

PENDING_SHEETS_SQL = f"""WITH {Q.manifest_ctes(TERM_FIRST, PAST_LAST)}
SELECT x.enseignant_id, {Q.display('e.prenom', 'e.nom')} AS nom_affiche, x.date_jour, x.session,
  x.cours_id, x.file_name
FROM expected x LEFT JOIN enseignant e ON e.id = x.enseignant_id
WHERE NOT EXISTS (SELECT 1 FROM emargement_raw b WHERE b.date_jour = x.date_jour
  AND b.session = x.session AND b.cours_id = x.cours_id)"""

_CLOCK = "(CASE WHEN regexp_full_match(substring({0}, 1, 5), '([01][0-9]|2[0-3]):[0-5][0-9]') THEN "\
    "CAST(substring({0}, 1, 2) AS INT) * 60 + CAST(substring({0}, 4, 2) AS INT) END)"
ATTENDANCE_CERTIFICATES_SQL = f"""WITH {Q.facts_ctes()},
runs AS (SELECT DISTINCT date_jour, session, {Q.weekday('date_jour')} AS weekday FROM facts), {Q.SLOTS}, {Q.SHEETS},
timed AS (SELECT f.*, coalesce(greatest({_CLOCK.format('s.heure_fin')} - {_CLOCK.format('s.heure_debut')}, 0), 0) AS m
  FROM facts f LEFT JOIN sheets s USING (date_jour, session, cours_id))
SELECT numero_et, cours_id, count(*) AS nb_seances, count(*) FILTER (m = 0) AS nb_sans_duree,
  CAST(coalesce(sum(m) FILTER (present), 0) AS BIGINT) AS minutes_presentes,
  CAST(coalesce(sum(m) FILTER (NOT present), 0) AS BIGINT) AS minutes_absentes,
  CAST(coalesce(sum(m) FILTER (present IS NULL), 0) AS BIGINT) AS minutes_inconnues
FROM timed GROUP BY ALL"""
