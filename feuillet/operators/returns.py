"""Returned files: latest receipts, sheet statuses and extraction to bronze rows.

Only the latest receipt of a name in a run folder counts.  The winner is
chosen on the light columns alone and the file bytes are fetched afterwards by
id, so the aggregation never moves file contents.  Only files that match an
expected sheet and are not empty are decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.operators.workbooks import decode_files

RUN_KEY = ["date_jour", "session"]
FILE_KEY = ["date_jour", "session", "nom_fichier"]


def receipts_of_runs(fichier_recu: DataFrame, runs: DataFrame) -> DataFrame:
    """Receipts in the folders of the requested runs.

    The runs come from a calendar of requested dates (two rows per day), so
    adaptive execution broadcasts them; the receipt log is never shuffled for
    this filter.
    """
    return fichier_recu.join(runs.select(*RUN_KEY), RUN_KEY, "left_semi")


def latest_receipts(receipts: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The surviving receipt per key (by default the run folder and file name):
    latest recu_le, then highest fichier_id.

    Columns: recu_le, fichier_id, taille, chemin, date_jour, session,
    nom_fichier (no contents).
    """
    best = F.max(F.struct("recu_le", "fichier_id", "taille", "chemin", *FILE_KEY))
    return receipts.groupBy(*(key or FILE_KEY)).agg(best.alias("w")).select("w.*")


def with_contents(files: DataFrame, fichier_recu: DataFrame) -> DataFrame:
    """Attach the bytes of the chosen receipts by id."""
    return files.join(fichier_recu.select("fichier_id", "contenu"), "fichier_id", "inner")


def decoded_files(files: DataFrame, fichier_recu: DataFrame, max_unpacked: int | None = None,
                  with_lines: bool = True) -> DataFrame:
    """Decoded rows of the non-empty files among ``files`` (by fichier_id)."""
    to_decode = with_contents(files.where(F.col("taille") > 0).select("fichier_id"), fichier_recu)
    return decode_files(to_decode, max_unpacked, with_lines)


def decoded_states(files: DataFrame, fichier_recu: DataFrame, max_unpacked: int | None = None) -> DataFrame:
    """Readability flags of the non-empty files among ``files`` (by fichier_id)."""
    return file_states(decoded_files(files, fichier_recu, max_unpacked, with_lines=False))


def file_states(contents: DataFrame) -> DataFrame:
    """The flags of each decoded file."""
    return contents.where("sheet_row = 0").select("fichier_id", "readable", "has_lines")


def label_files(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Status of every expected sheet and stray file.

    ``files``: latest file per (date_jour, session, nom_fichier) with
    fichier_id, taille, readable, has_lines.  Status, first
    that applies: unexpected (no sheet), missing (no file), empty (0 bytes),
    unreadable (no workbook with the exact header), empty (no line), valid.
    """
    exp = expected.select(*RUN_KEY, F.col("file_name").alias("nom_fichier"), "cours_id",
                          "enseignant_id", F.lit(True).alias("_expected"))
    both = exp.join(files, FILE_KEY, "full_outer")
    status = (F.when(F.col("_expected").isNull(), F.lit("unexpected"))
              .when(F.col("fichier_id").isNull(), F.lit("missing"))
              .when(F.col("taille") == 0, F.lit("empty"))
              .when(~F.coalesce(F.col("readable"), F.lit(False)), F.lit("unreadable"))
              .when(~F.col("has_lines"), F.lit("empty"))
              .otherwise(F.lit("valid")))
    return both.select(*FILE_KEY, "cours_id", "enseignant_id", "fichier_id",
                       status.alias("status"))


def expected_files(expected: DataFrame, latest: DataFrame) -> DataFrame:
    """The latest files that bear the name of an expected sheet of their run."""
    return latest.join(expected.select(*RUN_KEY, F.col("file_name").alias("nom_fichier")), FILE_KEY, "left_semi")


def reconcile(expected: DataFrame, latest: DataFrame, states: DataFrame) -> DataFrame:
    """Status of every expected sheet and stray file of the collected runs.

    ``expected``: date_jour, session, cours_id, enseignant_id, file_name.
    ``latest``: latest receipts per (date_jour, session, nom_fichier).
    ``states``: flags of the decoded files; only those of expected sheets matter.
    """
    return label_files(expected, latest.select(*FILE_KEY, "fichier_id", "taille").join(states, "fichier_id", "left"))


def extracted_lines(sheets: DataFrame, latest: DataFrame, contents: DataFrame) -> DataFrame:
    """Bronze rows (without id and load time) of the sheets (date_jour, session, cours_id) that files hold."""
    files = sheets.select(*RUN_KEY, "cours_id", "fichier_id").join(
        latest.select("fichier_id", F.col("chemin").alias("fichier_source")), "fichier_id")
    return contents.where("sheet_row > 0").join(files, "fichier_id").select(
        *RUN_KEY, "cours_id", "etudiant_nom", "etudiant_prenom", "present", "remarque", "fichier_source", "sheet_row",
        "numero_et_raw")


def teacher_return_rates(expected: DataFrame, received: DataFrame) -> DataFrame:
    """Per teacher and run: sheets expected, sheets received and the return rate.

    ``received``: sheet keys (date_jour, session, cours_id) that count as back.
    """
    got = received.select("date_jour", "session", "cours_id").distinct().withColumn(
        "_got", F.lit(1))
    j = expected.select("date_jour", "session", "cours_id", "enseignant_id").join(
        got, ["date_jour", "session", "cours_id"], "left")
    agg = j.groupBy("enseignant_id", *RUN_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("nb_attendus"),
        F.count("_got").cast("int").alias("nb_recus"))
    return agg.select("enseignant_id", *RUN_KEY, "nb_attendus", "nb_recus",
                      C.percentage("nb_recus", "nb_attendus").alias("taux_retour"))
