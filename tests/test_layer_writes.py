"""Layer tables are written straight from their plans, and lines meet no lookup they can do without."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feuillet.operators import attendance as A
from feuillet.sources import catalog
from feuillet.sources.tables import SCHEMAS, Tables, struct_of

DAY, NOON = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 12)
ROSTER = "cours_id bigint, numero_et string, nom string, prenom string, filiere string, niveau string, date_inscription date"


def line(i: int, number: str | None, mark: str, hour: int = 0, course: int = 1, name: str = "X", day: int = 0) -> tuple:
    return (i, DAY + dt.timedelta(days=day), "matin", course, name, "P", mark, None, f"f{course}.xlsx",
            NOON + dt.timedelta(hours=hour), 5 + i, number)


@pytest.fixture(scope="module")
def bronze(spark):
    # Made-up lines: sheet 1 was loaded twice, E3 stands only in its first version; E9 is on no roster.
    rows = [line(1, "E1", "O"), line(2, "E3", "O"), line(3, " e1 ", "N", 2), line(4, None, "O", 2, name="b"), line(5, "E9", "O", 2),
            line(6, "E1", "O", course=2)]
    return spark.createDataFrame(rows, struct_of("emargement_raw"))


@pytest.fixture(scope="module")
def rosters(spark):
    people = [("E1", "A"), ("E2", "B"), ("E3", "C")]
    return spark.createDataFrame([(c, n, name, "P", "info", "L1", DAY) for c in (1, 2) for n, name in people], ROSTER)


def test_facts_of_the_latest_ingestion_without_joining_lines(bronze, rosters):
    facts = A.student_facts(bronze, rosters)
    assert {(r.cours_id, r.numero_et): r.present for r in facts.collect()} == {
        (1, "E1"): False, (1, "E2"): True, (1, "E3"): None, (2, "E1"): True, (2, "E2"): None, (2, "E3"): None}
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    # Rosters meet sheets and marks, and lines without a number meet names; nothing else is joined.
    assert plan.count("Join ") == 5


def test_silver_keeps_the_latest_ingestion(spark, bronze, rosters):
    students = spark.createDataFrame([("E1", "A", "P", "info", "L1"), ("E2", "B", "P", "droit", "L2")], struct_of("etudiant"))
    rows = {r.id: (r.numero_et, r.filiere, r.niveau, r.present) for r in A.silver_rows(bronze, rosters, students).collect()}
    assert rows == {3: ("E1", "info", "L1", False), 4: ("E2", "droit", "L2", True), 5: (None, None, None, True),
                    6: ("E1", "info", "L1", True)}


@pytest.mark.parametrize("longest_list", [0, 100])
def test_numbers_are_found_by_short_and_long_lists(spark, bronze, rosters, monkeypatch, longest_list):
    monkeypatch.setattr(A, "MAX_COPIED_NUMBERS", longest_list)
    # A made-up line without a course.
    lines = bronze.union(spark.createDataFrame([line(7, "E1", "O", course=None)], bronze.schema))
    found = {r.id: r.numero_et for r in A.resolve_students(lines, rosters).collect()}
    assert found == {1: "E1", 2: "E3", 3: "E1", 4: "E2", 5: None, 6: "E1", 7: None}
    students = spark.createDataFrame([("E1", "A", "P", "info", "L1")], struct_of("etudiant"))
    rows = {r.id: (r.numero_et, r.filiere, r.niveau) for r in A.silver_rows(lines, rosters, students).collect()}
    assert rows == {3: ("E1", "info", "L1"), 4: ("E2", None, None), 5: (None, None, None), 6: ("E1", "info", "L1")}


@pytest.fixture
def nothing_kept(bronze, monkeypatch):
    """Fails a test that keeps a table of lines or facts beside the one it writes."""
    plain = type(bronze).checkpoint

    def refuse(df, *args, **kwargs):
        raise AssertionError(f"kept: {df.columns}")

    def small_only(df, *args, **kwargs):
        return refuse(df) if "fichier_source" in df.columns else plain(df, *args, **kwargs)

    monkeypatch.setattr(type(bronze), "persist", refuse)
    monkeypatch.setattr(type(bronze), "checkpoint", small_only)


def test_replaced_runs_are_written_once(spark, scratch, nothing_kept):
    root, name = os.path.join(scratch, "replaced"), "gold.retour_feuilles"
    columns = "enseignant_id int, nb_attendus int, nb_recus int, taux_retour int, computed_at timestamp, date_jour date, session string"
    # Made-up session names, which folders hold escaped.
    sessions = ["matin", "après-midi", "50% = a/b c", "kept"]
    rates = lambda names, n: spark.createDataFrame([(n, 1, 1, 100, NOON, DAY, s) for s in names], columns)
    catalog.replace_runs(rates(sessions, 1), name, rates(sessions, 1), root)
    catalog.replace_runs(rates(["matin"], 2), name, rates(sessions[:3], 1), root)
    assert {(r.session, r.enseignant_id) for r in catalog.read_layer(spark, name, root).collect()} == {("matin", 2), ("kept", 1)}


def school(spark, folder: str, bronze, rosters) -> Tables:
    tables = {
        "emargement_raw": bronze,
        "etudiant": rosters.where("cours_id = 1").select("numero_et", "nom", "prenom", "filiere", "niveau"),
        "inscription": rosters.selectExpr("numero_et AS id_etudiant", "cours_id", "date_inscription")}
    for name in ("emargement_raw", "etudiant", "inscription", "cours", "planning", "enseignant"):
        table = tables.get(name, spark.createDataFrame([], struct_of(name)))
        table.select(*[c for c, _ in SCHEMAS[name]]).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)
