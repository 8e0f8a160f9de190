"""Workbooks as Spark jobs: render, write to files, and decode returned files.

Rendering streams sorted lines through ``mapInPandas``: lines are hash
partitioned by sheet and sorted by (sheet, row) inside each partition, so a
task holds only the sheet it is currently encoding.  A sheet is one file and
must be encoded by one task; nothing else is gathered per sheet.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feuillet.functions import xlsx
from feuillet.session import mounted_folder, ship_package

SHEET_KEY = ["date_jour", "session", "cours_id"]
LONGEST_NAME = 255  # bytes of a file name

RENDERED_SCHEMA = ("date_jour date, session string, cours_id bigint, file_name string, "
                   "n_lignes int, content binary")
WRITTEN_SCHEMA = "path string, taille bigint"
LINE_FIELDS = ["numero_et_raw", "etudiant_nom", "etudiant_prenom", "filiere_raw", "niveau_raw",
               "present", "signature", "remarque"]
DECODED_SCHEMA = ("fichier_id bigint, sheet_row int, readable boolean, has_lines boolean, ligne1 string, ligne2 string, "
                  + ", ".join(f"{f} string" for f in LINE_FIELDS))
DECODED_FIELDS = ["fichier_id", "sheet_row", "readable", "has_lines", "ligne1", "ligne2", *LINE_FIELDS]
ROWS_PER_BATCH = 10_000  # decoded lines handed on at once


def _render_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    banner: list[str] = []
    file_name = None
    students: list[list[str | None]] = []
    out: list[dict] = []

    def flush():
        if current is not None:
            out.append({"date_jour": current[0], "session": current[1], "cours_id": current[2],
                        "file_name": file_name, "n_lignes": len(students),
                        "content": xlsx.write_workbook(banner, students)})

    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            key = (rec.date_jour, rec.session, rec.cours_id)
            if key != current:
                flush()
                current, banner, file_name, students = key, [], None, []
            if rec.sheet_row == 0:
                banner = [rec.a or "", rec.b or "", rec.c or ""]
                file_name = rec.file_name
            else:
                students.append([rec.a, rec.b, rec.c, rec.d, rec.e, None, None, None])
        if len(out) >= 64:
            yield pd.DataFrame(out)
            out = []
    flush()
    if out:
        yield pd.DataFrame(out)


def render_sheets(banners: DataFrame, lines: DataFrame) -> DataFrame:
    """One workbook per sheet.

    ``banners``: sheet key, file_name, ligne1..3.  ``lines``: sheet key,
    sheet_row, numero_et, nom, prenom, filiere, niveau.  A sheet without lines
    is not rendered.
    """
    head = banners.select(*SHEET_KEY, "file_name", F.lit(0).alias("sheet_row"),
                          F.col("ligne1").alias("a"), F.col("ligne2").alias("b"),
                          F.col("ligne3").alias("c"), F.lit(None).cast("string").alias("d"),
                          F.lit(None).cast("string").alias("e"))
    body = lines.select(*SHEET_KEY, F.lit(None).cast("string").alias("file_name"), "sheet_row",
                        F.col("numero_et").alias("a"), F.col("nom").alias("b"),
                        F.col("prenom").alias("c"), F.col("filiere").alias("d"),
                        F.col("niveau").alias("e"))
    with_lines = head.join(body.select(*SHEET_KEY).distinct(), SHEET_KEY, "left_semi")
    ship_package(lines.sparkSession)
    ordered = (with_lines.unionByName(body)
               .repartition(*SHEET_KEY)
               .sortWithinPartitions(*SHEET_KEY, "sheet_row"))
    return ordered.mapInPandas(_render_partition, RENDERED_SCHEMA)


def _writer(root: str):
    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            paths, sizes = [], []
            for rel, content in zip(pdf["path"], pdf["content"]):
                target = os.path.join(root, rel)
                folder = os.path.dirname(target)
                os.makedirs(folder, exist_ok=True)
                tmp = os.path.join(folder, f".{uuid.uuid4().hex}.part")
                with open(tmp, "wb") as fh:
                    fh.write(content)
                    fh.flush()
                    os.fsync(fh.fileno())
                # Atomic on one file system: a reader sees the old or the new file whole,
                # and a retried task simply replaces it with the same bytes.
                os.replace(tmp, target)
                paths.append(rel)
                sizes.append(len(content))
            yield pd.DataFrame({"path": paths, "taille": sizes})
    return write_partition


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write ``content`` to ``root``/``path`` from the executors, one whole file each.

    ``root`` must be a folder every executor sees (a shared mount, as a path or a
    ``file:`` URI); any other is refused here, before a file is written.  A file
    whose name no file system takes is left out.  Returns (path, taille) per
    written file; evaluating it performs the writes.
    """
    writer = _writer(mounted_folder(root))
    ship_package(files.sparkSession)
    name = F.substring_index("path", "/", -1)
    return files.where(F.octet_length(name) <= LONGEST_NAME).select("path", "content").mapInPandas(writer, WRITTEN_SCHEMA)


def _decoder(max_unpacked: int | None, with_lines: bool):
    def decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for pdf in batches:
            for fid, content in zip(pdf["fichier_id"], pdf["contenu"]):
                data = bytes(content)
                readable, has_lines, lines = xlsx.decode_sheet(data, max_unpacked)
                headings = xlsx.sheet_headings(data, max_unpacked) if with_lines and readable else (None, None)
                rows.append((fid, 0, readable, has_lines, *headings, *[None] * len(LINE_FIELDS)))
                for r, values in lines if with_lines else ():
                    rows.append((fid, r, None, None, None, None, *values))
                    if len(rows) >= ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=DECODED_FIELDS)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=DECODED_FIELDS)
    return decode_partition


def decode_files(files: DataFrame, max_unpacked: int | None = None, with_lines: bool = True) -> DataFrame:
    """Decode returned files (fichier_id, contenu) into rows.

    Each file gives a row with ``sheet_row`` 0, which tells whether it is readable and has
    lines and holds its first two headings, then one row per line, so that a long sheet
    never stands in one row.  Without ``with_lines`` only the flags are given.
    """
    ship_package(files.sparkSession)
    return files.select("fichier_id", "contenu").mapInPandas(_decoder(max_unpacked, with_lines), DECODED_SCHEMA)
