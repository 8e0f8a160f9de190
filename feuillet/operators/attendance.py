"""From bronze lines to silver rows, student facts, rates and absence alerts.

Skew: one course may be followed by a third of all students, so one sheet can
be huge.  Per-sheet work is done with aggregations (partial aggregation on the
map side) and key joins that adaptive execution may split; no window is ever
partitioned by sheet or course.  The only window runs per student over their
own facts, which the timetable bounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators.rosters import unique_rosters
from feuillet.operators.skew import spread_join
from feuillet.session import checkpoint_dir

SHEET_KEY = ["date_jour", "session", "cours_id"]
FACT_KEY = ["numero_et", "date_jour", "session", "cours_id"]
MAX_COPIED_SHEETS = 1_000_000  # sheets loaded twice that every task gets a list of
MAX_COPIED_NUMBERS = 2_000_000  # numbers, of students or not on the roster, that every task gets a list of


def latest_ingestion(bronze: DataFrame) -> DataFrame:
    """Rows of each sheet's greatest ingested_at only.

    Few sheets are loaded twice.  Those that were are listed first, so that the lines
    need no shuffle to meet them; only a list too long to copy is joined by key.
    """
    dated = bronze.dropna(subset=[*SHEET_KEY, "ingested_at"])
    checkpoint_dir(bronze.sparkSession)
    again = (dated.groupBy(*SHEET_KEY).agg(F.max("ingested_at").alias("_latest"), F.min("ingested_at").alias("_first"))
             .where("_first < _latest").drop("_first").checkpoint())
    if again.count() <= MAX_COPIED_SHEETS:
        again = F.broadcast(again)
    return (dated.join(again, SHEET_KEY, "left")
            .where(F.col("_latest").isNull() | (F.col("ingested_at") == F.col("_latest"))).drop("_latest"))


def earliest_ingestion(bronze: DataFrame) -> DataFrame:
    """Rows of each sheet's smallest ingested_at only."""
    first = bronze.groupBy(*SHEET_KEY).agg(F.min("ingested_at").alias("_first"))
    return (bronze.join(first, SHEET_KEY, "inner")
            .where(F.col("ingested_at") == F.col("_first")).drop("_first"))


def _by_number(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines with a number, as ``_num`` (trimmed, upper-cased), and those without."""
    number = C.strip_blanks("numero_et_raw")
    has_number = F.coalesce(number != "", F.lit(False))
    return lines.where(has_number).withColumn("_num", F.upper(number)), lines.where(~has_number)


def _match_names(lines: DataFrame, members: DataFrame, *more: str) -> DataFrame:
    """Attach ``_match``, the only roster student with the names of a line, and the columns ``more`` of that student."""
    by_name = (members.select("cours_id", C.normalise_name("nom").alias("_nom"),
                              C.normalise_name("prenom").alias("_prenom"), "numero_et", *more)
               .groupBy("cours_id", "_nom", "_prenom")
               .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("numero_et", *more)).alias("_first"))
               .select("cours_id", "_nom", "_prenom",
                       *[F.when(F.col("_n") == 1, F.col(f"_first.{c}")).alias("_match" if c == "numero_et" else c)
                         for c in ("numero_et", *more)]))
    return (lines.withColumn("_nom", C.normalise_name("etudiant_nom"))
            .withColumn("_prenom", C.normalise_name("etudiant_prenom"))
            .join(by_name, ["cours_id", "_nom", "_prenom"], "left").drop("_nom", "_prenom"))


def _match_numbers(lines: DataFrame, members: DataFrame, *more: str) -> DataFrame:
    """Attach ``_match``, the number of a line if it stands on the course's roster, and the student's columns ``more``.

    ``more`` are the same on every roster of a student.  Most numbers are on the roster, so
    only course and number are shuffled, to list the others; the lines stay where they are
    unless that list, or that of the students, is too long to copy.
    """
    roster = members.select("cours_id", F.col("numero_et").alias("_num"))
    checkpoint_dir(lines.sparkSession)
    unknown = (lines.select("cours_id", "_num").distinct().join(roster, ["cours_id", "_num"], "left_anti")
               .withColumn("_unknown", F.lit(True)).checkpoint())
    students = members.groupBy(F.col("numero_et").alias("_num")).agg(*[F.min(c).alias(c) for c in more] or [F.lit(None)])
    if max(unknown.count(), students.count() if more else 0) > MAX_COPIED_NUMBERS:
        by_number = roster.withColumn("_match", F.col("_num"))
        return lines.join(by_number.join(students, "_num") if more else by_number, ["cours_id", "_num"], "left")
    on_roster = F.col("_unknown").isNull() & F.col("cours_id").isNotNull()
    matched = (lines.join(F.broadcast(unknown), ["cours_id", "_num"], "left")
               .withColumn("_match", F.when(on_roster, F.col("_num"))).drop("_unknown"))
    if not more:
        return matched
    return matched.join(F.broadcast(students.withColumnRenamed("_num", "_match")), "_match", "left")


def _resolve(lines: DataFrame, members: DataFrame, *more: str, together: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``numero_et`` and the columns ``more``; lines shuffled for their names come back gathered by ``together``."""
    numbered, named = _by_number(lines)
    by_name = _match_names(named, members, *more)
    if together:
        by_name = by_name.hint("rebalance", *together)
    return _match_numbers(numbered, members, *more).drop("_num").unionByName(by_name).withColumnRenamed("_match", "numero_et")


def resolve_students(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Attach ``numero_et`` to bronze lines by matching within the course's roster.

    A non-blank number (trimmed, upper-cased) must equal a roster number;
    otherwise both names must match after trimming, collapsing inner blanks and
    ignoring case, and the match must be unique.  Unmatched lines keep a null.
    Lines with and without a number meet only their own lookup; both lookups are
    keyed by course and student or names, never by course alone.
    """
    return _resolve(lines, unique_rosters(rosters))


def silver_rows(bronze: DataFrame, rosters: DataFrame, etudiant: DataFrame) -> DataFrame:
    """Cleaned lines of each sheet's latest ingestion, keyed by bronze id.

    Programme and level are attached to the rosters, which are far shorter than the lines.
    """
    students = etudiant.groupBy("numero_et").agg(F.min(F.struct("filiere", "niveau")).alias("s")
                                                 ).select("numero_et", "s.filiere", "s.niveau")
    members = unique_rosters(rosters).select("cours_id", "numero_et", "nom", "prenom").join(students, "numero_et", "left")
    lines = latest_ingestion(bronze).withColumn("nom_complet", C.full_name("etudiant_prenom", "etudiant_nom"))
    return (_resolve(lines, members, "filiere", "niveau", together=("date_jour", "session"))
            .select("id", *SHEET_KEY, "numero_et", "nom_complet",
                    "filiere", "niveau", C.presence_flag("present").alias("present"),
                    F.col("present").alias("present_raw"), "remarque", "fichier_source",
                    "sheet_row"))


def line_order() -> Column:
    """(sheet_row, id) packed exactly into one DECIMAL(38,0): row * 2e19 + (id + 2^63).

    A single fixed-size ordering value lets the last-line-wins aggregation run
    as a hash aggregation instead of sorting every line.
    """
    row = F.col("sheet_row").cast("decimal(38,0)")
    shift = F.lit(Decimal(2) ** 63).cast("decimal(38,0)")
    step = F.lit(Decimal(2) * Decimal(10) ** 19).cast("decimal(38,0)")
    return (row * step + F.col("id").cast("decimal(38,0)") + shift).cast("decimal(38,0)")


def facts_from_lines(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """One presence value per sheet of ``lines`` and student of its course's roster.

    The value is the mark of the student's last line on the sheet (highest
    sheet_row, then id); no line gives null.  The sheet-to-roster join is by
    course; a course whose roster is large is spread over several tasks.
    """
    return _facts(_own_marks(lines, rosters), lines.select(*SHEET_KEY).distinct(), rosters)


def facts_from_silver(silver: DataFrame, rosters: DataFrame) -> DataFrame:
    """The same facts from cleaned lines, whose students and marks are already resolved."""
    return _facts(silver, silver.select(*SHEET_KEY).distinct(), rosters)


def facts_of_versions(lines: DataFrame, rosters: DataFrame, version: list[str]) -> DataFrame:
    """Facts of several versions of each sheet, told apart by the columns ``version`` (never null)."""
    sheet = [*SHEET_KEY, *version]
    return _facts(_own_marks(lines, rosters), lines.select(*sheet).distinct(), rosters, sheet)


def _own_marks(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Lines with the number they state, or that of their names, and the mark.

    Facts keep only numbers of the roster, so stated numbers need no lookup here.
    """
    numbered, named = _by_number(lines)
    return (numbered.withColumnRenamed("_num", "numero_et")
            .unionByName(_match_names(named, unique_rosters(rosters)).withColumnRenamed("_match", "numero_et"))
            .withColumn("present", C.presence_flag("present")))


def _facts(marked: DataFrame, sheets: DataFrame, rosters: DataFrame, sheet: list[str] = SHEET_KEY,
           more: tuple[str, ...] = ()) -> DataFrame:
    marks = (marked.where(F.col("numero_et").isNotNull())
             .groupBy(*sheet, "numero_et")
             .agg(F.max_by("present", line_order()).alias("present")))
    roster = unique_rosters(rosters).select("cours_id", "numero_et", "filiere", "niveau")
    facts = spread_join(roster, sheets, "cours_id", "numero_et")
    return (facts.join(marks, [*sheet, "numero_et"], "left")
            .select("numero_et", *sheet, "present", "filiere", "niveau", *more))


def student_facts(bronze: DataFrame, rosters: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Student attendance facts from each sheet's latest ingestion.

    Marks are gathered for every ingestion of a sheet and only those of its latest are
    asked for, so the lines themselves are never joined.  ``details`` holds further columns
    of each sheet; they join the sheets, which are far fewer than the facts.
    """
    latest = bronze.groupBy(*SHEET_KEY).agg(F.max("ingested_at").alias("ingested_at"))
    more = () if details is None else tuple(c for c in details.columns if c not in SHEET_KEY)
    if more:
        latest = latest.join(details, SHEET_KEY, "left")
    return _facts(_own_marks(bronze, rosters), latest, rosters, [*SHEET_KEY, "ingested_at"], more).drop("ingested_at")


def course_rates(facts: DataFrame) -> DataFrame:
    """Per sheet: enrolled, present and the attendance rate."""
    agg = facts.groupBy("cours_id", "date_jour", "session").agg(
        F.count(F.lit(1)).cast("int").alias("nb_inscrits"),
        F.count_if(F.col("present")).cast("int").alias("nb_presents"))
    return agg.select("cours_id", "date_jour", "session", "nb_inscrits", "nb_presents",
                      C.percentage("nb_presents", "nb_inscrits").alias("taux_presence"))


def absence_streaks(facts: DataFrame, seuil: int = 3) -> DataFrame:
    """Days on which a student's consecutive absences reach ``seuil``.

    Facts are ordered per student by date, morning before afternoon, then
    course; unknown marks are skipped, a presence resets the count.  The count
    at a fact is the absences so far minus the absences counted at the last
    presence: two running aggregates over one per-student window, so the
    facts are shuffled and sorted once.
    """
    known = facts.where(F.col("present").isNotNull()).select(
        "numero_et", "date_jour", C.session_rank("session").alias("_rank"), "cours_id", "present")
    upto = Window.partitionBy("numero_et").orderBy("date_jour", "_rank", "cours_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    absences = known.withColumn("_absent", F.sum((~F.col("present")).cast("int")).over(upto))
    counted = absences.withColumn(
        "_count", F.col("_absent") - F.coalesce(
            F.max(F.when(F.col("present"), F.col("_absent"))).over(upto), F.lit(0)))
    daily = counted.groupBy("numero_et", "date_jour").agg(
        F.max("_count").cast("int").alias("nb_absences_consecutives"))
    return (daily.where(F.col("nb_absences_consecutives") >= seuil)
            .withColumn("seuil", F.lit(seuil).cast("int")))


def breakdown(facts: DataFrame, dims: list[str], flags: list[str]) -> DataFrame:
    """Present / absent / unknown counts and the rate with subtotals (rollup)."""
    agg = facts.rollup(*dims).agg(
        *[F.grouping(d).cast("boolean").alias(f) for d, f in zip(dims, flags)],
        F.count_if(F.col("present")).alias("nb_presents"),
        F.count_if(~F.col("present")).alias("nb_absents"),
        F.count_if(F.col("present").isNull()).alias("nb_inconnus"))
    return agg.select(*dims, *flags, "nb_presents", "nb_absents", "nb_inconnus",
                      C.percentage("nb_presents", F.col("nb_presents") + F.col("nb_absents")
                                   + F.col("nb_inconnus")).alias("taux_presence"))
