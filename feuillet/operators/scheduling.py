"""Runs, timetable matching and the manifest of expected sheets.

A *run* is a date and a half-day session.  Jobs take a table of runs rather
than one date, so a whole term is one plan.  The runs table is bounded by the
calendar (two rows per day of the requested range), which is the only side
broadcast explicitly; every data table joins by key and lets adaptive
execution choose broadcast or sort-merge from measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators.sequence import number_within
from feuillet.term import as_date

# Above this many runs the calendar is joined like any other table.
MAX_BROADCAST_RUNS = 200_000

SLOT_COLUMNS = ["date_jour", "session", "planning_id", "cours_id", "enseignant_id",
                "heure_debut", "heure_fin"]
SHEET_KEY = ["date_jour", "session", "cours_id"]
RUN_KEY = ["date_jour", "session"]


def run_calendar(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Every date of [first, last] with both sessions.

    Columns: date_jour, session, jour (lower-case weekday), rang (0 morning,
    1 afternoon), weekday (weekday as the timetable writes it).
    """
    first_d, last_d = as_date(first), as_date(last)
    if last_d < first_d:
        return spark.createDataFrame(
            [], "date_jour date, session string, jour string, rang int, weekday string")
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{first_d.isoformat()}', DATE'{last_d.isoformat()}')) "
        "AS date_jour")
    sessions = F.explode(F.array(*[F.struct(F.lit(s).alias("session"), F.lit(i).alias("rang"))
                                   for i, s in enumerate(C.SESSIONS)]))
    return (days.select("date_jour", sessions.alias("s"))
            .select("date_jour", F.col("s.session").alias("session"),
                    F.lower(C.french_weekday("date_jour")).alias("jour"),
                    F.col("s.rang").cast("int").alias("rang"),
                    C.french_weekday("date_jour").alias("weekday")))


def run_count(first: str | dt.date, last: str | dt.date) -> int:
    """Exact number of runs of a range, known before any job runs."""
    return max(0, ((as_date(last) - as_date(first)).days + 1) * len(C.SESSIONS))


def _small_runs(runs: DataFrame, n_runs: int | None) -> DataFrame:
    if n_runs is not None and n_runs <= MAX_BROADCAST_RUNS:
        return F.broadcast(runs)
    return runs


def matching_slots(runs: DataFrame, planning: DataFrame, cours: DataFrame,
                   n_runs: int | None = None) -> DataFrame:
    """One row per run and timetable slot whose weekday text equals the run's
    French weekday exactly and whose course has the run's session."""
    slots = planning.select(F.col("id").alias("planning_id"), "cours_id", "jour_semaine",
                            "heure_debut", "heure_fin")
    courses = cours.select(F.col("id").alias("cours_id"), F.col("session").alias("cours_session"),
                           "enseignant_id")
    slot_courses = slots.join(courses, "cours_id", "inner")
    r = _small_runs(runs.select("date_jour", "session", "weekday"), n_runs)
    return (slot_courses.join(r, (slot_courses.jour_semaine == r.weekday)
                              & (slot_courses.cours_session == r.session), "inner")
            .select("date_jour", "session", "planning_id", "cours_id", "enseignant_id",
                    "heure_debut", "heure_fin"))


def scheduled_slots(runs: DataFrame, planning: DataFrame, cours: DataFrame,
                    enseignant: DataFrame, n_runs: int | None = None) -> DataFrame:
    """Matching slots whose course has a teacher; repeated slots stay separate rows."""
    teachers = enseignant.select(F.col("id").alias("enseignant_id"))
    return matching_slots(runs, planning, cours.join(teachers, "enseignant_id", "left_semi"), n_runs).select(*SLOT_COLUMNS)


def one_slot_per_sheet(slots: DataFrame) -> DataFrame:
    """Keep, per run and course, the slot with the latest start then highest id.

    Columns: date_jour, session, cours_id, enseignant_id, planning_id,
    heure_debut, heure_fin, nb_slots.
    """
    best = F.max(F.struct("heure_debut", "planning_id", "heure_fin"))
    agg = slots.groupBy(*SHEET_KEY).agg(
        best.alias("s"), F.first("enseignant_id").alias("enseignant_id"),
        F.count(F.lit(1)).cast("int").alias("nb_slots"))
    return agg.select(*SHEET_KEY, "enseignant_id", F.col("s.planning_id").alias("planning_id"),
                      F.col("s.heure_debut").alias("heure_debut"),
                      F.col("s.heure_fin").alias("heure_fin"), "nb_slots")


def course_file_names(cours: DataFrame, enseignant: DataFrame) -> DataFrame:
    """Sheet file name of every course with a teacher: computed once per course."""
    t = enseignant.select(F.col("id").alias("enseignant_id"), F.col("nom").alias("ens_nom"),
                          F.col("prenom").alias("ens_prenom"))
    return (cours.select(F.col("id").alias("cours_id"), "intitule", "enseignant_id")
            .join(t, "enseignant_id", "inner")
            .select("cours_id", C.sheet_file_name("intitule", "ens_nom", "ens_prenom",
                                                  "cours_id").alias("file_name")))


def roster_courses(rosters: DataFrame) -> DataFrame:
    """Courses with a non-empty roster and its size in distinct students.

    Partial aggregation absorbs a hot course; the distinct count is exact.
    """
    return rosters.groupBy("cours_id").agg(
        F.count_distinct("numero_et").cast("int").alias("nb_lignes"))


def expected_sheets(sheets: DataFrame, rosters: DataFrame, cours: DataFrame,
                    enseignant: DataFrame) -> DataFrame:
    """Sheets (one per run and course) whose roster is not empty, with file name
    and roster size.  The same manifest serves generation and collection."""
    sizes = roster_courses(rosters)
    names = course_file_names(cours, enseignant)
    return (sheets.join(sizes, "cours_id", "inner")
            .join(names, "cours_id", "inner"))


def courses_without_students(sheets: DataFrame, rosters: DataFrame) -> DataFrame:
    """Scheduled courses skipped because nobody is enrolled."""
    return sheets.join(roster_courses(rosters), "cours_id", "left_anti")


def idle_runs(runs: DataFrame, slots: DataFrame) -> DataFrame:
    """Runs in which no slot is scheduled."""
    return runs.join(slots.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti")


def course_order(sheets: DataFrame) -> DataFrame:
    """Ordinal of each course within its run, by course id from 1."""
    return number_within(sheets.select(*RUN_KEY, "cours_id"), RUN_KEY, ["cours_id"], "ordinal")


def sheet_counts(runs: DataFrame, slots: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per run: sheet files written and matching slots of courses with students; 0 when idle.

    A short timetable gives many slots over a term, so they are dealt out before a task
    lists the courses of its runs.
    """
    with_students = slots.join(roster_courses(rosters).select("cours_id"), "cours_id", "left_semi").select(
        *RUN_KEY, "cours_id").repartition(*RUN_KEY, "cours_id")
    per_run = with_students.groupBy(*RUN_KEY).agg(
        F.countDistinct("cours_id").alias("nb_files"), F.count(F.lit(1)).alias("nb_slots"))
    return (runs.select(*RUN_KEY).join(per_run, RUN_KEY, "left")
            .select(*RUN_KEY, F.coalesce("nb_files", F.lit(0)).cast("bigint").alias("nb_files"),
                    F.coalesce("nb_slots", F.lit(0)).cast("bigint").alias("nb_slots")))


def course_projection(slots: DataFrame, cours: DataFrame, enseignant: DataFrame) -> DataFrame:
    """The nine fields a sheet prints for each slot, teacher names renamed, null -> ''."""
    c = cours.select(F.col("id").alias("cours_id"), "intitule", "section", "horaire",
                     F.col("session").alias("cours_session"))
    t = enseignant.select(F.col("id").alias("enseignant_id"),
                          F.coalesce("nom", F.lit("")).alias("ens_nom"),
                          F.coalesce("prenom", F.lit("")).alias("ens_prenom"))
    return (slots.join(c, "cours_id", "inner").join(t, "enseignant_id", "inner")
            .select("planning_id", "cours_id", "intitule", "section", "horaire",
                    F.col("cours_session").alias("session"), "heure_debut", "heure_fin",
                    "ens_nom", "ens_prenom"))


def sheet_banner(sheets: DataFrame, cours: DataFrame, enseignant: DataFrame) -> DataFrame:
    """The three heading lines of each sheet (sheets carry the chosen slot's times)."""
    c = cours.select(F.col("id").alias("cours_id"), "intitule", "section", "horaire",
                     F.col("session").alias("cours_session"))
    t = enseignant.select(F.col("id").alias("enseignant_id"), F.col("nom").alias("ens_nom"),
                          F.col("prenom").alias("ens_prenom"))
    j = sheets.join(c, "cours_id", "inner").join(t, "enseignant_id", "inner")
    return j.select(
        *SHEET_KEY,
        F.concat(F.lit("Cours : "), F.col("intitule")).alias("ligne1"),
        F.concat(F.lit("Section : "), F.col("section"), F.lit("  |  Date : "),
                 F.date_format("date_jour", "yyyy-MM-dd"), F.lit("  |  Session : "),
                 F.col("cours_session")).alias("ligne2"),
        F.concat(F.lit("Créneau : "), C.slot_label("heure_debut", "heure_fin"), F.lit("  ("),
                 F.col("horaire"), F.lit(")  |  Enseignant : "),
                 C.display_name("ens_prenom", "ens_nom")).alias("ligne3"))


def weekday_anomalies(planning: DataFrame) -> DataFrame:
    """Slots whose weekday text never equals a French weekday exactly, with the day
    they would match once trimmed and compared without case."""
    exact = F.col("jour_semaine").isin(*C.WEEKDAYS)
    folded = F.lower(C.strip_blanks("jour_semaine"))
    suggestion = F.lit(None).cast("string")
    for day in reversed(C.WEEKDAYS):
        suggestion = F.when(folded == day.lower(), F.lit(day)).otherwise(suggestion)
    return (planning.where(~exact | F.col("jour_semaine").isNull())
            .select(F.col("id").alias("planning_id"), "cours_id", "jour_semaine",
                    suggestion.alias("suggestion")))


def duplicate_slots(planning: DataFrame) -> DataFrame:
    """Courses with several slots on the same weekday text."""
    return (planning.groupBy("cours_id", "jour_semaine")
            .agg(F.count(F.lit(1)).cast("int").alias("n"),
                 F.sort_array(F.collect_list("id")).alias("planning_ids"))
            .where("n >= 2"))

