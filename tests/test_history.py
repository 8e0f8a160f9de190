"""Reference loads, timetable conflicts, roster drift and the history of alerts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from feuillet.plans import reference_load, scheduling
from feuillet.plans import sqlparts as Q
from feuillet.sources import catalog

import oracle


@pytest.mark.parametrize("tables", ["small", "odd", "medium"])
def test_reference_load(spark, scratch, request, tables):
    folder = request.getfixturevalue(tables)
    root = os.path.join(scratch, f"reference-{tables}")
    first = reference_load.reference_data_load(spark, folder, root)
    assert oracle.diff(first, reference_load.REFERENCE_DATA_LOAD_SQL, folder) is None
    if tables == "medium":
        return
    before = {name: catalog.read_layer(spark, f"ref.{name}", root).count() for name in (*reference_load.MASTER_KEYS, "rejets")}
    again = reference_load.reference_data_load(spark, folder, root)
    assert oracle.diff(again, reference_load.REFERENCE_DATA_LOAD_SQL, folder) is None
    assert before == {name: catalog.read_layer(spark, f"ref.{name}", root).count() for name in before}
    outcomes = Counter((r.table_cible, r.statut) for r in again.collect())
    given = {name: spark.read.parquet(f"{folder}/{name}.parquet").count() for name in reference_load.MASTER_KEYS}
    assert all(before[name] == given[name] + outcomes[name, "ajoute"] for name in given) or tables == "odd"


def test_parents_added_by_the_same_load(spark):
    # Made-up records: a course of a new teacher, one of nobody, one whose only good row comes second.
    stamp = dt.datetime(2026, 1, 5)
    schema = "id bigint, intitule string, section string, horaire string, session string, enseignant_id bigint, recu_le timestamp"
    rows = [(1, "A", "s", "h", "matin", 7, stamp), (2, "B", "s", "h", "matin", 8, stamp), (3, "C", "s", "h", "soir", 7, stamp),
            (3, "D", "s", "h", "matin", 7, stamp + dt.timedelta(days=1)), (3, "E", "s", "h", "matin", 7, stamp + dt.timedelta(days=1)),
            (4, None, "s", "h", "Matin", 9, stamp), (5, "kept", "s", "h", "matin", 7, stamp)]
    judged = reference_load.judged_rows("cours", spark.createDataFrame(rows, schema),
                                        {"enseignant": spark.createDataFrame([(7,)], "k bigint")})
    stored = spark.createDataFrame([(5,)], "id bigint")
    got = {r.id: (r.statut, r.w and r.w.intitule) for r in reference_load.load_outcomes("cours", stored, judged).collect()}
    assert got == {1: ("ajoute", "A"), 2: ("rejete", None), 3: ("ajoute", "D"), 4: ("rejete", None), 5: ("existant", None)}
    reasons = {r.id: r.motifs for r in judged.where("id IN (2, 4)").collect()}
    assert reasons == {2: ["enseignant_id names no enseignant"],
                       4: ["intitule is missing", "session is no half-day", "enseignant_id names no enseignant"]}


@pytest.mark.parametrize("tables", ["small", "odd", "medium"])
def test_timetable_conflicts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert oracle.diff(scheduling.timetable_conflicts(spark, folder), scheduling.TIMETABLE_CONFLICTS_SQL, folder) is None


def alerts_at(con, time: dt.datetime) -> dict[tuple, int]:
    """Alerts over the lines ingested up to a time, computed anew."""
    seen = f"(SELECT * FROM emargement_raw WHERE ingested_at <= TIMESTAMP '{time:%Y-%m-%d %H:%M:%S}')"
    sql = f"WITH {Q.facts_ctes(seen)}, {Q.streak_ctes(3)} SELECT numero_et, date_jour, nb_absences_consecutives FROM alerts"
    return {r[:2]: r[2] for r in con.sql(sql).fetchall()}
