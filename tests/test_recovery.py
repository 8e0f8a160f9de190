"""Stray files against a plain reading of every one of them."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from feuillet.operators.recovery import recognised_sheets

import oracle


def test_courses_that_share_their_headings(spark):
    # Made-up sheets: 40 courses print the same headings, and only their students tell them apart.
    banners = spark.sql("SELECT DATE'2026-06-22' AS date_jour, 'matin' AS session, id AS cours_id, if(id < 40, 'one', '') AS ligne1, if(id < 40, 'two', '') AS ligne2 FROM range(40)")
    rosters = spark.sql("SELECT c.id AS cours_id, concat('E', c.id * 2 + n.id) AS numero_et FROM range(40) c CROSS JOIN range(4) n")
    contents = spark.createDataFrame(
        [(1, 0, True, True, "one", "two", None), *[(1, 6 + i, None, None, None, None, f" e{20 + i} ") for i in range(4)],
         (2, 0, True, True, "one", "other", None), (2, 6, None, None, None, None, "E20")],
        "fichier_id bigint, sheet_row int, readable boolean, has_lines boolean, ligne1 string, ligne2 string, numero_et_raw string")
    found = recognised_sheets(contents, banners, rosters)
    assert [(r.fichier_id, r.cours_id) for r in found.collect()] == [(1, 10)]
    # No file meets every course of its headings.
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_heading = [line for line in plan if "Join" in line and "ligne1" in line]
    assert by_heading and all("cours_id" in line for line in by_heading)
