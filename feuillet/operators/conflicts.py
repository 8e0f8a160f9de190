"""Courses that meet at the same time and share students or a teacher.

Overlapping courses grow with the square of their number, so they are never
paired as such.  Slots meet only within one student's week, or one teacher's,
which the timetable bounds; a course that a third of all students follow brings
a few rows for each of them and is never joined with itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feuillet.functions import columns as C


def weekly_slots(planning: DataFrame, cours: DataFrame) -> DataFrame:
    """Distinct slots of existing courses on an exactly spelled weekday, the day as a bit (Monday 1)."""
    day = reduce(lambda rest, d: F.when(F.col("jour_semaine") == d[1], F.lit(1 << d[0])).otherwise(rest),
                 enumerate(C.WEEKDAYS), F.lit(None).cast("int"))
    courses = cours.select(F.col("id").alias("cours_id"), "enseignant_id").distinct()
    return (planning.select("cours_id", day.alias("jour"), "heure_debut", "heure_fin").where("jour IS NOT NULL").distinct()
            .join(courses, "cours_id"))


def overlapping(slots: DataFrame, person: str) -> DataFrame:
    """Pairs of different courses whose slots overlap in one person's week, with the days as bits."""
    a, b = (slots.select(person, "jour", *[F.col(c).alias(f"{c}_{side}") for c in ("cours_id", "heure_debut", "heure_fin")])
            for side in "ab")
    pairs = a.join(b, [person, "jour"]).where(
        "cours_id_a < cours_id_b AND heure_debut_a < heure_fin_b AND heure_debut_b < heure_fin_a")
    return pairs.groupBy(F.col("cours_id_a").alias("cours_a"), F.col("cours_id_b").alias("cours_b"), person).agg(
        F.bit_or("jour").alias("jours"))


def timetable_conflicts(slots: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per pair of courses with overlapping slots and a common student or teacher.

    Columns: cours_a < cours_b, nb_etudiants on both rosters, meme_enseignant, and
    jours, the weekdays on which they overlap, Monday first.
    """
    members = rosters.select("cours_id", "numero_et").distinct()
    students = overlapping(members.join(slots, "cours_id"), "numero_et").groupBy("cours_a", "cours_b").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or("jours").alias("jours"), F.lit(False).alias("same"))
    teachers = overlapping(slots, "enseignant_id").select("cours_a", "cours_b", F.lit(0).alias("n"), "jours", F.lit(True).alias("same"))
    days = F.array_compact(F.array(*[F.when(F.col("jours").bitwiseAND(1 << i) > 0, F.lit(d)) for i, d in enumerate(C.WEEKDAYS)]))
    return (students.unionByName(teachers).groupBy("cours_a", "cours_b")
            .agg(F.sum("n").alias("nb_etudiants"), F.bool_or("same").alias("meme_enseignant"), F.bit_or("jours").alias("jours"))
            .select("cours_a", "cours_b", "nb_etudiants", "meme_enseignant", days.alias("jours")))
