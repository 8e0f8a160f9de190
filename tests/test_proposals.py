"""Proposed students against a plain comparison of every line with everybody on the roster."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from feuillet.plans import attendance

import oracle


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def whole(nom, prenom) -> str:
    return " ".join(" ".join(x for x in (nom, prenom) if x is not None).split()).upper()


def by_hand(lines, roster, most=3):
    """lines: (id, sheet, numero or None, name); roster: course -> {numero: name}."""
    present = defaultdict(set)
    for _, sheet, numero, _ in lines:
        present[sheet].add(numero)
    out = set()
    for i, sheet, numero, name in lines:
        if numero is None:
            near = defaultdict(list)
            for n, known in roster[sheet[2]].items():
                if name and n not in present[sheet] and abs(len(name) - len(known)) <= most:
                    near[edits(name, known)].append(n)
            best = min((d for d in near if d <= most), default=None)
            found = near[best] if best is not None else []
            out.add((i, found[0] if len(found) == 1 else None, best, len(found)))
    return out


def test_every_line_of_the_term(spark, small):
    con = oracle.duck(small)
    rows = con.sql(f"""SELECT b.id, b.date_jour, b.session, b.cours_id, s.numero_et, etudiant_nom, etudiant_prenom
      FROM emargement_raw b JOIN ({attendance.STUDENT_RESOLUTION_SQL}) s ON s.id = b.id
      QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY b.date_jour, b.session, b.cours_id)""").fetchall()
    roster = defaultdict(dict)
    for c, n, nom, prenom in con.sql("SELECT cours_id, numero_et, nom, prenom FROM inscription JOIN etudiant ON numero_et = id_etudiant").fetchall():
        roster[c][n] = whole(nom, prenom)
    expected = by_hand([(i, (d, s, c), n, whole(nom, prenom)) for i, d, s, c, n, nom, prenom in rows], roster)
    got = [tuple(r) for r in attendance.unresolved_line_proposals(spark, small).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[1] for r in got)
