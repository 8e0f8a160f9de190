"""Sheets that came back under a wrong name or in a wrong folder, recognised by what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feuillet.functions import columns as C

SHEET_KEY = ["date_jour", "session", "cours_id"]


def recognised_sheets(contents: DataFrame, banners: DataFrame, rosters: DataFrame) -> DataFrame:
    """The expected sheet of each usable file: equal headings, and more than half of the file's
    students on the course's roster; the fullest match wins, then the smallest course.

    ``contents`` are decoded files, ``banners`` the headings of the expected sheets.
    """
    headings = contents.where("sheet_row = 0 AND readable AND has_lines").select("fichier_id", "ligne1", "ligne2")
    numbers = contents.where("sheet_row > 0").select(
        "fichier_id", F.upper(C.strip_blanks("numero_et_raw")).alias("numero_et")).where("numero_et <> ''").distinct()
    totals = numbers.groupBy("fichier_id").agg(F.count(F.lit(1)).alias("_total"))
    members = rosters.select("cours_id", "numero_et").distinct()
    # Many courses may share their headings, but a student follows few courses.
    held = (numbers.join(members, "numero_et").groupBy("fichier_id", "cours_id").agg(F.count(F.lit(1)).alias("_held"))
            .join(totals, "fichier_id").where("2 * _held > _total").join(headings, "fichier_id")
            .join(banners.select(*SHEET_KEY, "ligne1", "ligne2"), ["cours_id", "ligne1", "ligne2"]))
    best = F.min(F.struct((-F.col("_held")).alias("_rank"), "cours_id", "date_jour", "session")).alias("s")
    return held.groupBy("fichier_id").agg(best).select("fichier_id", *[f"s.{c}" for c in SHEET_KEY])


def recovery_results(strays: DataFrame, contents: DataFrame, sheets: DataFrame, valid: DataFrame) -> DataFrame:
    """What becomes of each stray file.

    ``inutilisable``: no readable sheet with a line; ``inconnue``: no expected sheet fits;
    ``superflue``: that sheet is back already (``valid``), or a later stray file holds it too;
    ``recuperee``: the file takes its sheet's place.
    """
    usable = contents.where("sheet_row = 0 AND readable AND has_lines").select("fichier_id", F.lit(True).alias("_usable"))
    files = strays.join(usable, "fichier_id", "left").join(
        sheets.select("fichier_id", F.col("date_jour").alias("date_feuille"), F.col("session").alias("session_feuille"), "cours_id"),
        "fichier_id", "left")
    sheet = ["date_feuille", "session_feuille", "cours_id"]
    last = files.where("cours_id IS NOT NULL").groupBy(*sheet).agg(F.max(F.struct("recu_le", "fichier_id")).alias("_last"))
    back = valid.select(*[F.col(c).alias(s) for c, s in zip(SHEET_KEY, sheet)], F.lit(True).alias("_back"))
    result = (F.when(F.col("_usable").isNull(), F.lit("inutilisable")).when(F.col("cours_id").isNull(), F.lit("inconnue"))
              .when(F.col("_back").isNotNull() | (F.col("_last.fichier_id") != F.col("fichier_id")), F.lit("superflue"))
              .otherwise(F.lit("recuperee")))
    return files.join(last, sheet, "left").join(back, sheet, "left").select(
        "fichier_id", "date_jour", "session", "nom_fichier", result.alias("resultat"), *sheet)
