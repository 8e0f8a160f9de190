"""Versions and merged records of students, and attendance certificates."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feuillet.plans import attendance, students
from feuillet.sources import catalog

import oracle


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_student_history(spark, scratch, request, tables):
    folder, root = request.getfixturevalue(tables), os.path.join(scratch, f"history-{tables}")
    assert oracle.diff(students.student_history(spark, folder, root), students.STUDENT_HISTORY_SQL, folder) is None
    size = catalog.read_layer(spark, "ref.etudiant_versions", root).count()
    assert students.student_history(spark, folder, root).count() == size
    assert catalog.read_layer(spark, "ref.etudiant_versions", root).count() == size


@pytest.mark.parametrize("tables", ["small", "odd", "medium"])
def test_student_merge(spark, scratch, request, tables):
    folder, root = request.getfixturevalue(tables), os.path.join(scratch, f"merge-{tables}")
    assert oracle.diff(students.student_merge(spark, folder, root), students.STUDENT_MERGE_SQL, folder) is None
    stored = catalog.read_layer(spark, "ref.etudiant", root)
    again = students.merged_students(stored).where("size(numeros) > 1 OR numeros[0] <> numero_et")
    assert stored.count() > 0 and again.count() == 0


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_attendance_certificates(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert oracle.diff(attendance.attendance_certificates(spark, folder), attendance.ATTENDANCE_CERTIFICATES_SQL, folder) is None


def test_facts_meet_no_sheet_again_for_its_length(spark, small):
    plan = attendance.attendance_certificates(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [line for line in plan if "Join" in line]
    assert "numero_et" in joins[0]  # the last join gives each student their mark


def test_versions_of_one_student(spark):
    # Made-up imports: an incomplete record, two at once, a repeat of what is in force, and a return to the first version.
    at = lambda d: dt.datetime(2026, 2, d)
    given = spark.createDataFrame([("E1", "A", "B", "F", "L1")], "numero_et string, nom string, prenom string, filiere string, niveau string")
    rows = [("E1", "A", "B", None, "L2", at(1)), ("E1", "A", "B", "G", "L1", at(2)), ("E1", "A", "B", "H", "L1", at(2)),
            ("E1", "A", "B", "G", "L1", at(3)), ("E1", "A", "B", "F", "L1", at(4)), ("E2", "A", "B", "F", "L1", at(4))]
    incoming = spark.createDataFrame(rows, "numero_et string, nom string, prenom string, filiere string, niveau string, recu_le timestamp")
    got = [(r.version, r.filiere, r.valide_du, r.valide_au) for r in students.student_versions(given, incoming).orderBy("version").collect()]
    assert got == [(1, "F", None, at(2)), (2, "G", at(2), at(4)), (3, "F", at(4), None)]
