"""The sheet manifest of a date range, shared by generation and collection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feuillet.functions import columns as C
from feuillet.operators import rosters as R
from feuillet.operators import scheduling as S
from feuillet.sources.tables import Tables


@dataclass
class Manifest:
    """Lazy DataFrames describing the sheets of the runs from ``first`` to ``last``."""

    tables: Tables
    first: str
    last: str

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def n_runs(self) -> int | None:
        """Number of runs, if the dates tell it before any job runs."""
        return S.run_count(self.first, self.last) if self.first else None

    @cached_property
    def runs(self) -> DataFrame:
        return S.run_calendar(self.spark, self.first, self.last)

    @cached_property
    def slots(self) -> DataFrame:
        """Scheduled slots: one row per run and matching slot of a course with a teacher."""
        t = self.tables
        return S.scheduled_slots(self.runs, t.planning, t.cours, t.enseignant, self.n_runs)

    @cached_property
    def sheets(self) -> DataFrame:
        """One row per run and scheduled course, with the slot that wins."""
        return S.one_slot_per_sheet(self.slots)

    @cached_property
    def rosters(self) -> DataFrame:
        return R.course_rosters(self.tables.inscription, self.tables.etudiant)

    @cached_property
    def expected(self) -> DataFrame:
        """Sheets with a non-empty roster, their file name and roster size."""
        t = self.tables
        return S.expected_sheets(self.sheets, self.rosters, t.cours, t.enseignant)

    @cached_property
    def numbered_rosters(self) -> DataFrame:
        """Rosters of the expected courses only, with the row of each student."""
        courses = self.expected.select("cours_id").distinct()
        return R.sheet_row_numbers(self.rosters.join(courses, "cours_id", "left_semi"))

    @cached_property
    def lines(self) -> DataFrame:
        """One row per expected sheet and roster student, with its sheet row."""
        return R.sheet_lines(self.expected.drop("nb_lignes"), self.numbered_rosters)


def manifest(spark: SparkSession, tables_dir: str, first: str, last: str, session: str | None = None) -> Manifest:
    """The runs from ``first`` to ``last``, of one session if it is given."""
    m = Manifest(Tables(spark, tables_dir), first, last)
    if session:
        m.runs = m.runs.where(m.runs.session == session)
    return m


def manifest_of_runs(tables: Tables, runs: DataFrame) -> Manifest:
    """The sheets of any distinct runs (date_jour, session)."""
    m = Manifest(tables, "", "")
    m.runs = runs.select("date_jour", "session", C.french_weekday("date_jour").alias("weekday"))
    return m
