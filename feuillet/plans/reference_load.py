"""Load incoming records into the five master tables, parents before the tables that refer to them.

A row may name a teacher, course or student that the same load adds, so each
table is judged against the stored keys and those just added.  What is added
is appended to the stored tables, what is refused is kept aside with its reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feuillet.functions import columns as C
from feuillet.plans.loading import MASTER_KEYS, load_master_tables
from feuillet.session import checkpoint_dir
from feuillet.sources import catalog
from feuillet.sources.tables import SCHEMAS, Tables

# For each table: column, the table it refers to and that table's key.
PARENTS = {"cours": [("enseignant_id", "enseignant", "id")],
           "planning": [("cours_id", "cours", "id")],
           "inscription": [("id_etudiant", "etudiant", "numero_et"), ("cours_id", "cours", "id")]}


def _text(column: str, name: str) -> Column:
    """A column as text; dates as yyyy-MM-dd."""
    return F.col(column).cast("string").alias(name)


def judged_rows(name: str, incoming: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Incoming rows with ``motifs``, the reasons for which they can't be added (empty if they can).

    ``known`` holds, for each parent table, its keys (column ``k``), each once.
    """
    columns = [c for c, _ in SCHEMAS[name]]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in columns]
    if "session" in columns:
        reasons.append(F.when(~F.col("session").isin(*C.SESSIONS), F.lit("session is no half-day")))
    rows = incoming
    for column, parent, _ in PARENTS.get(name, []):
        there = f"_in_{column}"
        rows = rows.join(known[parent].select(F.col("k").alias(column), F.lit(True).alias(there)), column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(there).isNull(), F.lit(f"{column} names no {parent}")))
    return rows.select(*columns, "recu_le", F.array_compact(F.array(*reasons)).alias("motifs"))


def load_outcomes(name: str, stored: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per incoming key: the key, ``statut`` and the chosen row's other columns in ``w``.

    The earliest acceptable row is chosen, then the smallest in column order.  The
    choice is an aggregation, so a key that comes a million times needs no window.
    """
    key = MASTER_KEYS[name]
    values = [c for c, _ in SCHEMAS[name] if c not in key]
    best = F.min(F.when(F.size("motifs") == 0, F.struct("recu_le", *values))).alias("w")
    known = stored.select(*key).distinct().withColumn("_stored", F.lit(True))
    statut = (F.when(F.col("_stored"), F.lit("existant")).when(F.col("w").isNotNull(), F.lit("ajoute"))
              .otherwise(F.lit("rejete")))
    return (judged.groupBy(*key).agg(best).join(known, key, "left")
            .select(*key, statut.alias("statut"), F.when(F.col("_stored").isNull(), F.col("w")).alias("w")))


def append_new(rows: DataFrame, name: str, key: list[str], root: str) -> None:
    """Add the rows whose key a stored ``ref`` table lacks."""
    present = catalog.read_layer(rows.sparkSession, f"ref.{name}", root).select(*key)
    catalog.append(rows.join(present, key, "left_anti").checkpoint(), f"ref.{name}", root)


def keep_aside(name: str, judged: DataFrame, stored: DataFrame, root: str) -> None:
    """Store the refused rows of new keys as JSON with their reasons, each distinct row once."""
    columns = [c for c, _ in SCHEMAS[name]]
    refused = judged.where(F.size("motifs") > 0).join(stored.select(*MASTER_KEYS[name]).distinct(), MASTER_KEYS[name], "left_anti")
    rows = refused.select(F.lit(name).alias("table_cible"), F.to_json(F.struct(*columns)).alias("ligne"), "recu_le", "motifs").distinct()
    before = catalog.read_layer(judged.sparkSession, "ref.rejets", root).where(F.col("table_cible") == name)
    catalog.append(rows.join(before.select("ligne", "recu_le"), ["ligne", "recu_le"], "left_anti").checkpoint(), "ref.rejets", root)


def loads(t: Tables, names: tuple[str, ...] = tuple(MASTER_KEYS)) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """For each table, parents first: its judged incoming rows, their outcomes and the rows to add."""
    checkpoint_dir(t.spark)
    known: dict[str, DataFrame] = {}
    out = {}
    for name in names:
        stored, key, columns = getattr(t, name), MASTER_KEYS[name], [c for c, _ in SCHEMAS[name]]
        # Judged once: the outcome, the refused rows and the later tables all read it.
        judged = judged_rows(name, getattr(t, f"{name}_import"), known).checkpoint()
        outcomes = load_outcomes(name, stored, judged).checkpoint()
        added = outcomes.where("statut = 'ajoute'").select(*[F.col(c if c in key else f"w.{c}").alias(c) for c in columns])
        out[name] = judged, outcomes, added
        if len(key) == 1:
            known[name] = stored.select(F.col(key[0]).alias("k")).union(added.select(*key)).where("k IS NOT NULL").distinct()
    return out


def reference_data_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the import batches of all master tables and tell what became of each incoming key.

    Returns table_cible, cle, statut (``existant``: the key was stored, its row stays;
    ``ajoute``; ``rejete``) and the added row's other columns as text.  A rerun returns
    the same rows and stores nothing twice.
    """
    t = Tables(spark, tables_dir)
    root = root or catalog.source_root(spark, tables_dir)
    catalog.bootstrap(spark, root)
    load_master_tables(t, root)
    report = []
    for name, (judged, outcomes, added) in loads(t).items():
        key, values = MASTER_KEYS[name], [c for c, _ in SCHEMAS[name] if c not in MASTER_KEYS[name]]
        append_new(added, name, key, root)
        keep_aside(name, judged, getattr(t, name), root)
        texts = F.array(*[F.col(f"w.{c}").cast("string") for c in values])
        report.append(outcomes.select(
            F.lit(name).alias("table_cible"), F.concat_ws("|", *[_text(k, k) for k in key]).alias("cle"), "statut",
            F.when(F.col("w").isNotNull(), texts).alias("valeurs")))
    return reduce(DataFrame.unionByName, report)


# Reference SQL (DuckDB, over the tables registered as views under their names).
def _judged_sql(name: str) -> str:
    columns, key = [c for c, _ in SCHEMAS[name]], MASTER_KEYS[name]
    values = [c for c in columns if c not in key]
    fine = [f"i.{c} IS NOT NULL" for c in columns] + (["i.session IN ('matin', 'apres-midi')"] if "session" in columns else [])
    fine += [f"i.{c} IN (SELECT {k} FROM {p} UNION SELECT {k} FROM {p}_new)" for c, p, k in PARENTS.get(name, [])]
    same = " AND ".join(f"s.{k} = i.{k}" for k in key)
    order = ", ".join(["recu_le", *values])
    return f"""{name}_ok AS (SELECT i.* FROM {name}_import i WHERE {' AND '.join(fine)}
  AND NOT EXISTS (SELECT 1 FROM {name} s WHERE {same})),
{name}_new AS (SELECT DISTINCT ON ({', '.join(key)}) * FROM {name}_ok ORDER BY {', '.join(key)}, {order}),
{name}_out AS (SELECT '{name}' AS table_cible, concat_ws('|', {', '.join(f'CAST(i.{k} AS VARCHAR)' for k in key)}) AS cle,
  CASE WHEN EXISTS (SELECT 1 FROM {name} s WHERE {same}) THEN 'existant'
       WHEN n.{key[0]} IS NOT NULL THEN 'ajoute' ELSE 'rejete' END AS statut,
  CASE WHEN n.{key[0]} IS NOT NULL THEN [{', '.join(f'CAST(n.{c} AS VARCHAR)' for c in values)}] END AS valeurs
  FROM (SELECT DISTINCT {', '.join(key)} FROM {name}_import) i
  LEFT JOIN {name}_new n ON {' AND '.join(f'n.{k} = i.{k}' for k in key)})"""


REFERENCE_DATA_LOAD_SQL = "WITH " + ",\n".join(map(_judged_sql, MASTER_KEYS)) + "\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM {name}_out" for name in MASTER_KEYS)
