"""Operators on rows built here: a hot group, planted violations, reruns, sketches."""

from __future__ import annotations

import math
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feuillet.operators.sequence import number_all, number_within
from feuillet.plans import attendance, loading, quality, scheduling
from feuillet.sources import catalog

import oracle


def test_numbering_with_one_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.choice("ABCDEFGH") + str(rnd.randint(0, 99)), f"k{i}") for i in range(6000)]
    rows += [(f"g{g}", rnd.choice("AB"), f"k{g}-{i}") for g in range(60) for i in range(5)]
    rows += [("nul", None, "k-null"), ("nul", "A", "k-a")]
    df = spark.createDataFrame(rows, "grp string, name string, key string")
    got = number_within(df, ["grp"], ["name", "key"], "n", start=6, partitions=16).collect()
    expected = {}
    for grp in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == grp),
                         key=lambda r: (r[1] is not None, r[1] or "", r[2]))
        for i, r in enumerate(members):
            expected[r[2]] = 6 + i
    assert {r.key: r.n for r in got} == expected
    total = number_all(df, ["key"], "id", start=101, partitions=8).collect()
    assert sorted(r.id for r in total) == list(range(101, 101 + len(rows)))


def _write(folder, name, rows, schema):
    import pyarrow as pa
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


def test_planted_violations(spark, small, scratch):
    import shutil

    folder = os.path.join(scratch, "planted")
    os.makedirs(folder)
    for name in ("etudiant", "enseignant", "planning", "inscription", "emargement_raw",
                 "etudiant_import", "fichier_recu", "demande_run"):
        shutil.copy(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    cours = pq.read_table(f"{small}/cours.parquet").to_pylist()
    # Made-up bad rows for the test: a repeated id, a null title, an unknown teacher,
    # a session spelled with an accent.
    cours += [dict(cours[0]), {**cours[1], "id": 9_000_001, "intitule": None},
              {**cours[1], "id": 9_000_002, "enseignant_id": 9_999_999},
              {**cours[1], "id": 9_000_003, "session": "après-midi"}]
    _write(folder, "cours", cours, pq.read_schema(f"{small}/cours.parquet"))
    req = {(r.table_name, r.row_ref, r.column_name)
           for r in quality.required_value_check(spark, folder).collect()}
    assert ("cours", "9000001", "intitule") in req
    keys = {(r.table_name, r.key_value, r.n) for r in quality.unique_key_check(spark, folder).collect()}
    assert ("cours", str(cours[0]["id"]), 2) in keys
    links = {(r.lien, r.valeur) for r in quality.foreign_key_check(spark, folder).collect()}
    assert ("cours.enseignant_id", "9999999") in links
    sessions = {(r.table_name, r.valeur) for r in quality.session_domain_check(spark, folder).collect()}
    assert ("cours", "après-midi") in sessions


def test_master_tables_are_stored_once(spark, small, scratch):
    root = os.path.join(scratch, "master-rerun")
    for _ in range(2):
        loading.master_data_load(spark, small, root)
    for name in ("enseignant", "cours", "planning", "inscription"):
        assert catalog.read_layer(spark, f"ref.{name}", root).count() == pq.read_metadata(f"{small}/{name}.parquet").num_rows


def test_sketches_within_their_bounds(spark, medium):
    facts = attendance.student_attendance(spark, medium).toPandas()
    attended = facts[facts.present.eq(True)]
    exact = attended.groupby("filiere").numero_et.nunique()
    for r in attendance.approx_distinct_attendees(spark, medium).collect():
        truth = exact.get(r.filiere, 0)
        assert r.nb_faits == (facts.filiere == r.filiere).sum()
        assert abs(r.nb_etudiants_estime - truth) <= 0.05 * truth
    rates = attendance.student_term_attendance(spark, medium).toPandas()
    for r in attendance.attendance_rate_quantiles(spark, medium).collect():
        values = sorted(float(v) for v in rates[rates.filiere == r.filiere].taux_presence)
        n = len(values)
        assert r.n == n and r.mediane <= r.p90
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.mediane), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_roster_order_under_a_collation(spark, small):
    from feuillet.plans import scheduling
    default = scheduling.roster_order(spark, small).collect()
    french = scheduling.roster_order(spark, small, collation="fr_CI_AI").collect()
    assert {(r.cours_id, r.numero_et) for r in french} == {(r.cours_id, r.numero_et)
                                                            for r in default}
    by_course = {}
    for r in french:
        by_course.setdefault(r.cours_id, []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in by_course.values())


def test_reading_many_touched_runs(spark, scratch):
    import datetime as dt
    root = os.path.join(scratch, "many-runs")
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(1100)]
    rows = [(i, 1, "E1", True, "Data", "L1", dt.datetime(2026, 1, 1), d, s)
            for i, d in enumerate(days) for s in ("matin", "apres-midi")]
    df = spark.createDataFrame(rows, "i long, cours_id long, numero_et string, present boolean, "
                                     "filiere string, niveau string, computed_at timestamp, "
                                     "date_jour date, session string")
    catalog.write_runs(df.drop("i"), "gold.presence_par_etudiant", root)
    for n in (900, 1100):
        touched = df.select("date_jour", "session").where(F.col("date_jour") < days[n // 2])
        got = catalog.read_runs(spark, "gold.presence_par_etudiant", touched, root).count()
        assert got == 2 * (n // 2)


def test_spread_join_equals_plain_join(spark):
    from feuillet.operators.skew import hot_keys, spread_join
    # Made-up roster: one course followed by most students, a few small ones.
    roster = [(1, f"E{i}") for i in range(500)] + [(c, f"E{c}-{i}") for c in range(2, 30)
                                                  for i in range(3)]
    sheets = [(c, d) for c in range(1, 31) for d in range(4)]
    big = spark.createDataFrame(roster, "cours_id long, numero_et string")
    small = spark.createDataFrame(sheets, "cours_id long, run int")
    assert [r.cours_id for r in hot_keys(big, "cours_id", 50).collect()] == [1]
    spread = spread_join(big, small, "cours_id", "numero_et", rows_per_task=50)
    plain = big.join(small, "cours_id")
    assert sorted(map(tuple, spread.select(*plain.columns).collect())) == sorted(
        map(tuple, plain.collect()))


def test_facts_with_hot_courses_spread(spark, small, monkeypatch):
    from feuillet.operators import skew
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    assert skew.hot_keys(spark.read.parquet(f"{small}/inscription.parquet"), "cours_id").count() > 0
    assert oracle.diff(attendance.student_attendance(spark, small),
                       attendance.STUDENT_ATTENDANCE_SQL, small) is None


def test_rows_are_dealt_out_before_they_are_grouped(spark, small):
    for query in (attendance.bronze_deduplication, scheduling.sheet_counts):
        plan = query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression" in plan
