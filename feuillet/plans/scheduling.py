"""Timetable and manifest reports over a range of half-day runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators import conflicts as CF
from feuillet.operators import rosters as R
from feuillet.operators import scheduling as S
from feuillet.plans import sqlparts as Q
from feuillet.plans.manifest import manifest
from feuillet.sources.tables import Tables
from feuillet.term import (CALENDAR_LAST, COLLECT_FIRST, COLLECT_LAST, GENERATED_BASE,
                           NEXT_RUN_DATE, NEXT_RUN_SESSION, TERM_FIRST, TERM_LAST)

SHEET_KEY = ["date_jour", "session", "cours_id"]


def run_calendar(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                 last: str = CALENDAR_LAST) -> DataFrame:
    """Half-day runs of a date range: date, session, lower-case weekday, session rank.

    The calendar depends on the dates only; the timetable is read so the job
    runs against the same table folder as the others.
    """
    Tables(spark, tables_dir).planning.schema  # the folder must hold a timetable
    return S.run_calendar(spark, first, last).select("date_jour", "session", "jour", "rang")


def session_day_filter(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                       last: str = "2026-06-28") -> DataFrame:
    """Timetable slots whose weekday text and course session match each run exactly."""
    t = Tables(spark, tables_dir)
    runs = S.run_calendar(spark, first, last)
    return S.matching_slots(runs, t.planning, t.cours, S.run_count(first, last)).select(
        "date_jour", "session", "planning_id", "cours_id")


def scheduled_courses(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                      last: str = TERM_LAST) -> DataFrame:
    """One row per run and scheduled slot of a course with a teacher."""
    m = manifest(spark, tables_dir, first, last)
    return m.slots.select("date_jour", "session", "planning_id", "cours_id", "enseignant_id",
                          "heure_debut", "heure_fin")


def course_projection(spark: SparkSession, tables_dir: str, date_jour: str = NEXT_RUN_DATE,
                      session: str = NEXT_RUN_SESSION) -> DataFrame:
    """The nine printed fields of each matching slot of one run."""
    t = Tables(spark, tables_dir)
    runs = S.run_calendar(spark, date_jour, date_jour).where(F.col("session") == session)
    slots = S.matching_slots(runs, t.planning, t.cours, 2)
    return S.course_projection(slots, t.cours, t.enseignant)


def last_slot_wins(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                   last: str = TERM_LAST) -> DataFrame:
    """One slot per run and course: latest start, then highest slot id; with the slot count."""
    m = manifest(spark, tables_dir, first, last)
    return m.sheets.select("date_jour", "session", "cours_id", "planning_id", "nb_slots")


def course_order(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                 last: str = COLLECT_LAST) -> DataFrame:
    """Ordinal of each scheduled course within its run, by course id."""
    m = manifest(spark, tables_dir, first, last)
    return S.course_order(m.sheets).select("date_jour", "session", "cours_id", "ordinal")


def expected_sheets(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                    last: str = COLLECT_LAST) -> DataFrame:
    """Sheets each run should produce and get back, with their file names."""
    m = manifest(spark, tables_dir, first, last)
    return m.expected.select("date_jour", "session", "cours_id", "enseignant_id", "file_name")


def courses_without_students(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                             last: str = TERM_LAST) -> DataFrame:
    """Scheduled courses that get no sheet because nobody is enrolled."""
    m = manifest(spark, tables_dir, first, last)
    return S.courses_without_students(m.sheets, m.rosters).select(
        "date_jour", "session", "cours_id", "enseignant_id")


def idle_sessions(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                  last: str = CALENDAR_LAST) -> DataFrame:
    """Runs in which no course is scheduled, with their weekday."""
    m = manifest(spark, tables_dir, first, last)
    return S.idle_runs(m.runs, m.slots).select("date_jour", "session",
                                               F.col("weekday").alias("jour"))


def sheet_counts(spark: SparkSession, tables_dir: str, first: str = TERM_FIRST,
                 last: str = CALENDAR_LAST) -> DataFrame:
    """Per run: sheet files and matching slots of courses with students; 0 when idle."""
    m = manifest(spark, tables_dir, first, last)
    return S.sheet_counts(m.runs, m.slots, m.rosters)


def session_rosters(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                    last: str = COLLECT_LAST) -> DataFrame:
    """Every sheet of the runs paired with its roster students (never once per slot)."""
    m = manifest(spark, tables_dir, first, last)
    return R.sheet_lines(m.expected, R.unique_rosters(m.rosters).select("cours_id", "numero_et")).select(
        "date_jour", "session", "cours_id", "numero_et")


def roster_sizes(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                 last: str = COLLECT_LAST) -> DataFrame:
    """Students on each expected sheet."""
    m = manifest(spark, tables_dir, first, last)
    return m.expected.select("date_jour", "session", "cours_id", "nb_lignes")


def sheet_path(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
               last: str = COLLECT_LAST, base: str = GENERATED_BASE) -> DataFrame:
    """Path of every expected sheet: base/date/session/file name."""
    m = manifest(spark, tables_dir, first, last)
    return m.expected.select(*SHEET_KEY, C.sheet_path(base, "date_jour", "session", "file_name")
                             .alias("path"))


def sheet_banner(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST,
                 last: str = COLLECT_LAST) -> DataFrame:
    """The three heading lines of every sheet of the runs; a course without students has none."""
    m = manifest(spark, tables_dir, first, last)
    t = m.tables
    printed = m.sheets.join(m.expected.select(*SHEET_KEY), SHEET_KEY, "left_semi")
    return S.sheet_banner(printed, t.cours, t.enseignant)


def sheet_rows(spark: SparkSession, tables_dir: str, date_jour: str = NEXT_RUN_DATE,
               session: str = NEXT_RUN_SESSION) -> DataFrame:
    """The eight printed cells of every student line of one run's sheets."""
    m = manifest(spark, tables_dir, date_jour, date_jour)
    lines = m.lines.where(F.col("session") == session)
    return R.sheet_cells(lines)


def course_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every course's full roster; enrolment dates are carried, never filtered on."""
    t = Tables(spark, tables_dir)
    return R.course_rosters(t.inscription, t.etudiant)


def roster_lookup(spark: SparkSession, tables_dir: str, cours_id: int = 1) -> DataFrame:
    """The printed fields of one course's students."""
    t = Tables(spark, tables_dir)
    return R.roster_of(R.course_rosters(t.inscription, t.etudiant), cours_id)


def sheet_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's students on consecutive rows from 6 in name order."""
    t = Tables(spark, tables_dir)
    return R.sheet_row_numbers(R.course_rosters(t.inscription, t.etudiant)).select(
        "cours_id", "numero_et", "sheet_row")


def roster_order(spark: SparkSession, tables_dir: str, collation: str | None = None) -> DataFrame:
    """Position of each student in the course by names under a collation, then number."""
    t = Tables(spark, tables_dir)
    return R.roster_positions(R.course_rosters(t.inscription, t.etudiant), collation).select(
        "cours_id", "numero_et", "position")


def namesake_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of a course's students whose names match once case and spacing are ignored."""
    t = Tables(spark, tables_dir)
    return R.namesakes(R.course_rosters(t.inscription, t.etudiant))


def weekday_label_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable slots whose weekday text never matches a run, with a suggestion."""
    return S.weekday_anomalies(Tables(spark, tables_dir).planning)


def duplicate_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses with several slots on the same weekday, sharing one sheet per run."""
    return S.duplicate_slots(Tables(spark, tables_dir).planning)


def timetable_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of courses that meet at the same time and share students or a teacher."""
    t = Tables(spark, tables_dir)
    return CF.timetable_conflicts(CF.weekly_slots(t.planning, t.cours), R.course_rosters(t.inscription, t.etudiant))


# Reference SQL (DuckDB, over the tables registered as views under their names).

_TERM = Q.manifest_ctes(TERM_FIRST, TERM_LAST)
_WEEK = Q.manifest_ctes(COLLECT_FIRST, COLLECT_LAST)
_RUN = Q.manifest_ctes(NEXT_RUN_DATE, NEXT_RUN_DATE)

RUN_CALENDAR_SQL = f"""WITH {Q.runs_cte(TERM_FIRST, CALENDAR_LAST)}
SELECT date_jour, session, lower(weekday) AS jour, CAST(rang AS INT) AS rang FROM runs"""

SESSION_DAY_FILTER_SQL = f"""WITH {Q.runs_cte(COLLECT_FIRST, '2026-06-28')}
SELECT r.date_jour, r.session, p.id AS planning_id, p.cours_id FROM runs r
JOIN planning p ON p.jour_semaine = r.weekday JOIN cours c ON c.id = p.cours_id AND c.session = r.session"""

SCHEDULED_COURSES_SQL = f"""WITH {_TERM}
SELECT date_jour, session, planning_id, cours_id, enseignant_id, heure_debut, heure_fin FROM slots"""

COURSE_PROJECTION_SQL = f"""WITH {Q.runs_cte(NEXT_RUN_DATE, NEXT_RUN_DATE)}
SELECT p.id AS planning_id, c.id AS cours_id, c.intitule, c.section, c.horaire, c.session,
  p.heure_debut, p.heure_fin, coalesce(e.nom, '') AS ens_nom, coalesce(e.prenom, '') AS ens_prenom
FROM runs r JOIN planning p ON p.jour_semaine = r.weekday
JOIN cours c ON c.id = p.cours_id AND c.session = r.session
JOIN enseignant e ON e.id = c.enseignant_id WHERE r.session = '{NEXT_RUN_SESSION}'"""

LAST_SLOT_WINS_SQL = f"""WITH {_TERM}
SELECT date_jour, session, cours_id, planning_id, CAST(nb_slots AS INT) AS nb_slots FROM sheets"""

COURSE_ORDER_SQL = f"""WITH {_WEEK}
SELECT date_jour, session, cours_id, CAST(row_number() OVER (PARTITION BY date_jour, session
  ORDER BY cours_id) AS INT) AS ordinal FROM sheets"""

EXPECTED_SHEETS_SQL = f"""WITH {_WEEK}
SELECT date_jour, session, cours_id, enseignant_id, file_name FROM expected"""

COURSES_WITHOUT_STUDENTS_SQL = f"""WITH {_TERM}
SELECT date_jour, session, cours_id, enseignant_id FROM sheets
WHERE cours_id NOT IN (SELECT cours_id FROM sizes)"""

IDLE_SESSIONS_SQL = f"""WITH {Q.manifest_ctes(TERM_FIRST, CALENDAR_LAST)}
SELECT date_jour, session, weekday AS jour FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM slots s WHERE s.date_jour = r.date_jour AND s.session = r.session)"""

SHEET_COUNTS_SQL = f"""WITH {Q.manifest_ctes(TERM_FIRST, CALENDAR_LAST)},
per_run AS (SELECT date_jour, session, count(DISTINCT cours_id) AS f, count(*) AS n FROM slots
  WHERE cours_id IN (SELECT cours_id FROM sizes) GROUP BY ALL)
SELECT r.date_jour, r.session, CAST(coalesce(p.f, 0) AS BIGINT) AS nb_files,
  CAST(coalesce(p.n, 0) AS BIGINT) AS nb_slots
FROM runs r LEFT JOIN per_run p ON p.date_jour = r.date_jour AND p.session = r.session"""

SESSION_ROSTERS_SQL = f"""WITH {_WEEK}
SELECT x.date_jour, x.session, x.cours_id, u.numero_et FROM expected x JOIN uroster u USING (cours_id)"""

ROSTER_SIZES_SQL = f"""WITH {_WEEK}
SELECT date_jour, session, cours_id, CAST(nb_lignes AS INT) AS nb_lignes FROM expected"""

SHEET_PATH_SQL = f"""WITH {_WEEK}
SELECT date_jour, session, cours_id, '{GENERATED_BASE}/' || strftime(date_jour, '%Y-%m-%d') || '/'
  || session || '/' || file_name AS path FROM expected"""

SHEET_BANNER_SQL = f"""WITH {_WEEK}
SELECT s.date_jour, s.session, s.cours_id, 'Cours : ' || c.intitule AS ligne1,
  'Section : ' || c.section || '  |  Date : ' || strftime(s.date_jour, '%Y-%m-%d')
    || '  |  Session : ' || c.session AS ligne2,
  'Créneau : ' || coalesce(substring(s.heure_debut, 1, 5), '') || '–'
    || coalesce(substring(s.heure_fin, 1, 5), '') || '  (' || c.horaire || ')  |  Enseignant : '
    || {Q.display('e.prenom', 'e.nom')} AS ligne3
FROM sheets s JOIN cours c ON c.id = s.cours_id JOIN enseignant e ON e.id = s.enseignant_id
WHERE EXISTS (SELECT 1 FROM inscription i JOIN etudiant u ON u.numero_et = i.id_etudiant
  WHERE i.cours_id = s.cours_id)"""

_NUMBERED = """numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY cours_id
  ORDER BY nom, prenom, numero_et) AS INT) AS position FROM uroster)"""

SHEET_ROWS_SQL = f"""WITH {_RUN}, {_NUMBERED}
SELECT x.cours_id, n.position + 5 AS sheet_row, n.numero_et, n.nom, n.prenom, n.filiere, n.niveau,
  '' AS present, '' AS signature, '' AS remarque
FROM expected x JOIN numbered n USING (cours_id) WHERE x.session = '{NEXT_RUN_SESSION}'"""

COURSE_ROSTERS_SQL = f"""WITH {Q.ROSTERS}
SELECT cours_id, numero_et, nom, prenom, filiere, niveau, date_inscription FROM rosters"""

ROSTER_LOOKUP_SQL = f"""WITH {Q.ROSTERS}
SELECT numero_et, nom, prenom, filiere, niveau FROM rosters WHERE cours_id = 1"""

SHEET_ROW_NUMBERS_SQL = f"""WITH {Q.ROSTERS}, {_NUMBERED}
SELECT cours_id, numero_et, position + 5 AS sheet_row FROM numbered"""

ROSTER_ORDER_SQL = f"""WITH {Q.ROSTERS}, {_NUMBERED}
SELECT cours_id, numero_et, position FROM numbered"""

NAMESAKE_ROSTERS_SQL = f"""WITH {Q.ROSTERS}
SELECT cours_id, {Q.norm('nom')} AS nom_norm, {Q.norm('prenom')} AS prenom_norm,
  CAST(count(*) AS INT) AS n, list_sort(list(numero_et)) AS numeros
FROM rosters GROUP BY ALL HAVING count(*) >= 2"""

WEEKDAY_LABEL_ANOMALIES_SQL = f"""SELECT id AS planning_id, cours_id, jour_semaine,
  CASE lower({Q.strip('jour_semaine')}) WHEN 'lundi' THEN 'Lundi' WHEN 'mardi' THEN 'Mardi'
    WHEN 'mercredi' THEN 'Mercredi' WHEN 'jeudi' THEN 'Jeudi' WHEN 'vendredi' THEN 'Vendredi'
    WHEN 'samedi' THEN 'Samedi' WHEN 'dimanche' THEN 'Dimanche' END AS suggestion
FROM planning WHERE jour_semaine IS NULL OR jour_semaine NOT IN
  ('Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche')"""

TIMETABLE_CONFLICTS_SQL = f"""WITH {Q.ROSTERS},
s AS (SELECT DISTINCT p.cours_id, c.enseignant_id, p.jour_semaine AS j, p.heure_debut AS d, p.heure_fin AS f
  FROM planning p JOIN cours c ON c.id = p.cours_id WHERE list_contains({Q.DAYS}, p.jour_semaine)),
o AS (SELECT a.cours_id AS a, b.cours_id AS b, coalesce(bool_or(a.enseignant_id = b.enseignant_id), FALSE) AS same, list(a.j) AS js
  FROM s a JOIN s b ON a.j = b.j AND a.cours_id < b.cours_id AND a.d < b.f AND b.d < a.f GROUP BY ALL),
n AS (SELECT o.a, o.b, count(*) AS n FROM o JOIN uroster x ON x.cours_id = o.a
  JOIN uroster y ON y.cours_id = o.b AND y.numero_et = x.numero_et GROUP BY ALL)
SELECT o.a AS cours_a, o.b AS cours_b, coalesce(n.n, 0) AS nb_etudiants, o.same AS meme_enseignant,
  list_filter({Q.DAYS}, lambda d: list_contains(o.js, d)) AS jours
FROM o LEFT JOIN n ON n.a = o.a AND n.b = o.b WHERE n.n > 0 OR o.same"""

DUPLICATE_SLOTS_SQL = """SELECT cours_id, jour_semaine, CAST(count(*) AS INT) AS n,
  list_sort(list(id)) AS planning_ids FROM planning GROUP BY ALL HAVING count(*) >= 2"""
