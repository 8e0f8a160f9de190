"""Use returned sheets that lie under a wrong name or in a wrong folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.operators import recovery as V
from feuillet.operators import returns as RT
from feuillet.operators import scheduling as S
from feuillet.plans.collection import SHEET_KEY, Collection, load_files
from feuillet.sources import catalog
from feuillet.term import COLLECT_FIRST, COLLECT_LAST

RESULT_COLUMNS = ["date_jour", "session", "nom_fichier", "resultat", "date_feuille", "session_feuille", "cours_id"]


def stray_sheet_recovery(spark: SparkSession, tables_dir: str, first: str = COLLECT_FIRST, last: str = COLLECT_LAST,
                         root: str | None = None) -> DataFrame:
    """Recognise stray files by their headings and students; load those whose sheet is lacking.

    The lines of recovered sheets are appended to bronze once, under their own run and
    course, and the teachers' return rates of the runs count them as received.  Run it
    after the collection of the same runs, which counts only well-named files.
    """
    c = Collection(spark, tables_dir, first, last)
    c.materialise()
    root = root or catalog.source_root(spark, tables_dir)
    strays = c.latest.join(c.statuses.where("status = 'unexpected'").select("fichier_id"), "fichier_id", "left_semi")
    contents = RT.decoded_files(strays, c.files).checkpoint()
    printed = c.m.sheets.join(c.m.expected.select(*SHEET_KEY), SHEET_KEY, "left_semi")
    sheets = V.recognised_sheets(contents, S.sheet_banner(printed, c.t.cours, c.t.enseignant), c.m.rosters)
    valid = c.statuses.where("status = 'valid'").select(*SHEET_KEY)
    results = V.recovery_results(strays, contents, sheets, valid).checkpoint()

    recovered = results.where("resultat = 'recuperee'").select(
        F.col("date_feuille").alias("date_jour"), F.col("session_feuille").alias("session"), "cours_id", "fichier_id")
    load_files(c, recovered, contents, root)
    rates = RT.teacher_return_rates(c.m.expected, valid.union(recovered.select(*SHEET_KEY)))
    catalog.replace_runs(rates.withColumn("computed_at", F.current_timestamp()), "gold.retour_feuilles", c.m.runs, root)
    return results.select(*RESULT_COLUMNS)
