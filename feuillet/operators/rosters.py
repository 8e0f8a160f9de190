"""Course rosters and their layout on a sheet.

Rosters are computed once per course and joined to sheets, never per slot.
The numbering of a roster uses the balanced ``number_within`` so a course
followed by a large share of students is not sorted by one task.  The
sheet-to-roster join is on the course: a course with a large roster is spread
over several tasks by student (``operators/skew.py``), its few sheet rows
copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators.sequence import number_within
from feuillet.operators.skew import spread_join

STUDENT_FIELDS = ["numero_et", "nom", "prenom", "filiere", "niveau"]


def course_rosters(inscription: DataFrame, etudiant: DataFrame) -> DataFrame:
    """Enrolments joined to students (exact number match); enrolment dates never filter."""
    return (inscription.join(etudiant, inscription.id_etudiant == etudiant.numero_et, "inner")
            .select("cours_id", *[etudiant[c] for c in STUDENT_FIELDS], "date_inscription"))


def unique_rosters(rosters: DataFrame) -> DataFrame:
    """One row per course and student.

    Enrolments are unique on (student, course) and students on their number;
    should either repeat, the smallest student row is kept so a student is
    never listed twice on a sheet.  The aggregation key includes the student,
    so a course followed by many students is spread over many tasks.
    """
    best = F.min(F.struct("nom", "prenom", "filiere", "niveau", "date_inscription")).alias("s")
    return rosters.groupBy("cours_id", "numero_et").agg(best).select(
        "cours_id", "numero_et", "s.nom", "s.prenom", "s.filiere", "s.niveau",
        "s.date_inscription")


def roster_of(rosters: DataFrame, cours_id: int) -> DataFrame:
    """The five printed fields of one course's students."""
    return rosters.where(F.col("cours_id") == F.lit(cours_id)).select(*STUDENT_FIELDS)


def _ordering(collation: str | None) -> list[Column]:
    if collation:
        return [F.collate(F.col("nom"), collation), F.collate(F.col("prenom"), collation),
                F.col("numero_et")]
    return [F.col("nom"), F.col("prenom"), F.col("numero_et")]


def roster_positions(rosters: DataFrame, collation: str | None = None,
                     name: str = "position", start: int = 1) -> DataFrame:
    """Position of each student within the course by family name, given name
    (under ``collation``, code-point order by default), then number."""
    base = unique_rosters(rosters).select("cours_id", *STUDENT_FIELDS)
    return number_within(base, ["cours_id"], _ordering(collation), name, start=start)


def sheet_row_numbers(rosters: DataFrame) -> DataFrame:
    """Students of each course on consecutive rows from 6 (header on row 5)."""
    return roster_positions(rosters, name="sheet_row", start=6)


def sheet_lines(sheets: DataFrame, numbered_rosters: DataFrame) -> DataFrame:
    """One row per sheet and roster student: the sheet side holds one row per
    run and course, so the result never repeats a student for repeated slots.
    A course whose roster is large is spread over several tasks."""
    return spread_join(numbered_rosters, sheets, "cours_id", "numero_et")


def sheet_cells(lines: DataFrame) -> DataFrame:
    """The eight printed cells of a student line; presence, signature and remark empty."""
    return lines.select("cours_id", "sheet_row", *STUDENT_FIELDS,
                        F.lit("").alias("present"), F.lit("").alias("signature"),
                        F.lit("").alias("remarque"))


def namesakes(rosters: DataFrame) -> DataFrame:
    """Groups of a course's students whose names match once case and spacing are ignored.

    The group is by course and normalised names, so it holds namesakes only.
    """
    norm = rosters.select("cours_id", "numero_et", C.normalise_name("nom").alias("nom_norm"),
                          C.normalise_name("prenom").alias("prenom_norm"))
    return (norm.groupBy("cours_id", "nom_norm", "prenom_norm")
            .agg(F.count(F.lit(1)).cast("int").alias("n"),
                 F.sort_array(F.collect_list("numero_et")).alias("numeros"))
            .where("n >= 2"))
