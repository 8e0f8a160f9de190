"""The four layers (ref, bronze, silver, gold) and their twelve tables.

Tables are Parquet folders under ``<root>/<layer>.db/<table>`` registered in
the session catalog.  Per-run tables are partitioned by (date_jour, session)
so a refresh overwrites exactly the runs it touched; the alert table is
partitioned by date.  Partitions are discovered from the folders (not tracked
in the catalog), so a new session sees every committed write.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feuillet.session import workspace

LAYERS = ("ref", "bronze", "silver", "gold")


@dataclass(frozen=True)
class TableDef:
    layer: str
    name: str
    columns: tuple[tuple[str, str], ...]
    partitions: tuple[str, ...] = ()

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


RUN = ("date_jour", "session")

TABLES: tuple[TableDef, ...] = (
    TableDef("ref", "pipeline_logs", (
        ("id", "bigint"), ("ts", "timestamp"), ("dag_id", "string"), ("task_id", "string"),
        ("run_id", "string"), ("session", "string"), ("date_jour", "date"), ("status", "string"),
        ("message", "string"))),
    TableDef("ref", "etudiant", (
        ("numero_et", "string"), ("nom", "string"), ("prenom", "string"), ("filiere", "string"),
        ("niveau", "string"))),
    TableDef("ref", "enseignant", (("id", "bigint"), ("nom", "string"), ("prenom", "string"))),
    TableDef("ref", "cours", (
        ("id", "bigint"), ("intitule", "string"), ("section", "string"), ("horaire", "string"),
        ("session", "string"), ("enseignant_id", "bigint"))),
    TableDef("ref", "planning", (
        ("id", "bigint"), ("cours_id", "bigint"), ("jour_semaine", "string"),
        ("heure_debut", "string"), ("heure_fin", "string"))),
    TableDef("ref", "inscription", (
        ("id_etudiant", "string"), ("cours_id", "bigint"), ("date_inscription", "date"))),
    TableDef("bronze", "emargement_raw", (
        ("id", "bigint"), ("cours_id", "bigint"), ("etudiant_nom", "string"),
        ("etudiant_prenom", "string"), ("present", "string"), ("remarque", "string"),
        ("fichier_source", "string"), ("ingested_at", "timestamp"), ("sheet_row", "int"),
        ("numero_et_raw", "string"), ("date_jour", "date"), ("session", "string")), RUN),
    TableDef("silver", "emargement_clean", (
        ("id", "bigint"), ("cours_id", "bigint"), ("numero_et", "string"),
        ("nom_complet", "string"), ("filiere", "string"), ("niveau", "string"),
        ("present", "boolean"), ("present_raw", "string"), ("remarque", "string"),
        ("fichier_source", "string"), ("cleaned_at", "timestamp"), ("sheet_row", "int"),
        ("date_jour", "date"), ("session", "string")), RUN),
    TableDef("gold", "presence_par_cours", (
        ("cours_id", "bigint"), ("nb_inscrits", "int"), ("nb_presents", "int"),
        ("taux_presence", "decimal(5,2)"), ("computed_at", "timestamp"), ("date_jour", "date"),
        ("session", "string")), RUN),
    TableDef("gold", "presence_par_etudiant", (
        ("numero_et", "string"), ("cours_id", "bigint"), ("present", "boolean"),
        ("filiere", "string"), ("niveau", "string"), ("computed_at", "timestamp"),
        ("date_jour", "date"), ("session", "string")), RUN),
    TableDef("gold", "absences_repetees", (
        ("numero_et", "string"), ("nb_absences_consecutives", "int"), ("seuil", "int"),
        ("flagged_at", "timestamp"), ("date_jour", "date")), ("date_jour",)),
    TableDef("gold", "retour_feuilles", (
        ("enseignant_id", "bigint"), ("nb_attendus", "int"), ("nb_recus", "int"),
        ("taux_retour", "decimal(5,2)"), ("computed_at", "timestamp"), ("date_jour", "date"),
        ("session", "string")), RUN),
)

# Kept beside the layers' own tables: refused rows, versions of students, files whose lines are in bronze.
LOAD_TABLES: tuple[TableDef, ...] = (
    TableDef("ref", "rejets", (
        ("table_cible", "string"), ("ligne", "string"), ("recu_le", "timestamp"), ("motifs", "array<string>"))),
    TableDef("ref", "etudiant_versions", (
        ("numero_et", "string"), ("nom", "string"), ("prenom", "string"), ("filiere", "string"), ("niveau", "string"),
        ("valide_du", "timestamp"))),
    TableDef("ref", "fichiers_charges", (("fichier_source", "string"), ("fichier_id", "bigint"))),
    TableDef("ref", "sources_chargees", (
        ("chemin", "string"), ("taille", "bigint"), ("modifie_le", "timestamp"))),
)

BY_NAME = {t.qualified: t for t in (*TABLES, *LOAD_TABLES)}


def warehouse(spark: SparkSession, root: str | None = None) -> str:
    return root or os.path.join(workspace(spark), "warehouse")


def source_root(spark: SparkSession, tables_dir: str) -> str:
    """Default warehouse of one source folder, so two sources never share layer tables."""
    import hashlib
    from feuillet.session import has_scheme
    where = tables_dir if has_scheme(tables_dir) else os.path.abspath(tables_dir)
    digest = hashlib.sha1(where.encode()).hexdigest()[:12]
    return os.path.join(workspace(spark), "warehouse", digest)


def table_location(root: str, table: TableDef) -> str:
    return os.path.join(root, f"{table.layer}.db", table.name)


def bootstrap(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Create missing layers and tables; never drops or empties an existing one.

    The names of the layers then stand for the tables under ``root``, also if they
    stood for those of another source before.
    Returns one row per table: layer, table_name, n_columns.
    """
    root = warehouse(spark, root)
    spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{os.path.join(root, layer + '.db')}'")
    rows = []
    for t in TABLES:
        part = f" PARTITIONED BY ({', '.join(t.partitions)})" if t.partitions else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {t.qualified} ({t.ddl}) USING parquet{part} "
                  f"LOCATION '{table_location(root, t)}'")
        # Only the catalog entry moves; the files of the other source stay as they are.
        spark.sql(f"ALTER TABLE {t.qualified} SET LOCATION '{table_location(root, t)}'")
        rows.append((t.layer, t.name, len(t.columns)))
    return spark.createDataFrame(rows, "layer string, table_name string, n_columns int")


def read_layer(spark: SparkSession, qualified: str, root: str | None = None) -> DataFrame:
    """Current rows of a layer table, read from its folder (empty if never written)."""
    t = BY_NAME[qualified]
    path = table_location(warehouse(spark, root), t)
    if not is_written(spark, qualified, root):
        return spark.createDataFrame([], t.schema).limit(0)  # known to be empty, so joins with it fall away
    return spark.read.schema(t.schema).parquet(path).select(*[c for c, _ in t.columns])


def is_written(spark: SparkSession, qualified: str, root: str | None = None) -> bool:
    """Whether a layer table was ever written to."""
    return _has_data(spark, table_location(warehouse(spark, root), BY_NAME[qualified]))


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (checked through the Hadoop file system API)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def _rebalanced(df: DataFrame, t: TableDef) -> DataFrame:
    """Group rows by partition before writing, so each run is written by one task
    (adaptive execution splits a run that is too large and merges small ones)
    instead of every task writing a file into every run."""
    if not t.partitions:
        return df
    return df.hint("rebalance", *t.partitions)


# Runs whose files a task keeps open at once; beyond them it sorts the rest of its rows by run.
OPEN_RUNS = 64


@contextmanager
def _open_runs(spark: SparkSession) -> Iterator[None]:
    """Let tasks write several runs at once, so that they need not sort their rows by run."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), OPEN_RUNS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(df: DataFrame, t: TableDef, writer_of, root: str | None, gather: bool) -> None:
    path = table_location(warehouse(df.sparkSession, root), t)
    out = df.select(*[F.col(c).cast(dtype) for c, dtype in t.columns])
    if gather or not t.partitions:
        writer_of(_rebalanced(out, t)).partitionBy(*t.partitions).parquet(path)
        return
    with _open_runs(df.sparkSession):
        writer_of(out).partitionBy(*t.partitions).parquet(path)


def write_runs(df: DataFrame, qualified: str, root: str | None = None, gather: bool = True) -> None:
    """Replace the partitions (runs) present in ``df``; other partitions stay.

    Rows are gathered by run first.  Rows that come straight from large files need not be
    (``gather=False``): each task then writes its own file into every run it meets, and no
    row is shuffled or sorted.
    """
    _write(df, BY_NAME[qualified], lambda out: out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"),
           root, gather)


def append(df: DataFrame, qualified: str, root: str | None = None, gather: bool = True) -> None:
    """Append rows to a layer table, gathered by run as in ``write_runs``."""
    _write(df, BY_NAME[qualified], lambda out: out.write.mode("append"), root, gather)


def _io_table(spark: SparkSession, t: TableDef, path: str) -> str:
    """A catalog name bound to exactly this folder, for static partition overwrites."""
    import hashlib
    digest = hashlib.sha1(path.encode()).hexdigest()[:10]
    name = f"feuillet_io.{t.layer}_{t.name}_{digest}"
    spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    spark.sql("CREATE DATABASE IF NOT EXISTS feuillet_io "
              f"LOCATION '{os.path.join(os.path.dirname(os.path.dirname(path)), 'feuillet_io.db')}'")
    part = f" PARTITIONED BY ({', '.join(t.partitions)})" if t.partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({t.ddl}) USING parquet{part} "
              f"LOCATION '{path}'")
    return name


def _literal(value) -> str:
    import datetime as dt
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("'", "''") + "'"


def _folder_value(value) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def _partition_files(spark: SparkSession, qualified: str, root: str | None) -> dict[tuple[str, ...], set[str]]:
    """The files of a layer table by partition, as the table's own listing names them."""
    keys = BY_NAME[qualified].partitions
    found: dict[tuple[str, ...], set[str]] = {}
    for file in read_layer(spark, qualified, root).inputFiles():
        # The file's address and the folder's name are escaped one after the other.
        folders = [unquote(unquote(part)).partition("=")[2] for part in file.split("/")[-1 - len(keys):-1]]
        found.setdefault(tuple(folders), set()).add(file)
    return found


def replace_runs(df: DataFrame, qualified: str, touched: DataFrame,
                 root: str | None = None, gather: bool = True) -> None:
    """Make the partitions listed in ``touched`` hold exactly the rows of ``df``.

    ``touched`` lists partition values (runs or dates), which the calendar
    bounds; that list is read before anything is written, so it may come from
    the table being replaced.  Partitions with new rows are overwritten
    dynamically, straight from the plan that computes them.  A touched partition
    whose old files are still there got no rows and is cleared with a static
    partition overwrite, so a withdrawn row never survives.
    """
    spark = df.sparkSession
    t = BY_NAME[qualified]
    keys = list(t.partitions)
    wanted = {tuple(r) for r in touched.select(*keys).distinct().collect()}
    before = _partition_files(spark, qualified, root)
    write_runs(df, qualified, root, gather)
    after = _partition_files(spark, qualified, root)
    left = {values for values, files in before.items() if files & after.get(values, set())}
    emptied = sorted(row for row in wanted if tuple(map(_folder_value, row)) in left)
    if not emptied:
        return
    path = table_location(warehouse(spark, root), t)
    name = _io_table(spark, t, path)
    data_cols = ", ".join(f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in t.columns
                          if c not in keys)
    for values in emptied:
        spec = ", ".join(f"{k} = {_literal(v)}" for k, v in zip(keys, values))
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) "
                  f"SELECT * FROM (SELECT {data_cols}) WHERE false")


# Above this many touched partitions the filter is a join instead of a predicate.
MAX_PRUNING_VALUES = 2_000


def partition_filter(keys: list[str], values: list[tuple]):
    """A predicate on partition columns that lists ``values`` (for partition pruning).

    The disjunction is built as a balanced tree, so its depth grows with the
    logarithm of the number of values.
    """
    from functools import reduce
    terms = [reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in zip(keys, row)])
             for row in values]
    if not terms:
        return F.lit(False)
    while len(terms) > 1:
        terms = [terms[i] | terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0]


def read_runs(spark: SparkSession, qualified: str, touched: DataFrame,
              root: str | None = None) -> DataFrame:
    """Rows of the touched partitions of a layer table.

    The touched values (runs or dates, bounded by the calendar) become a
    predicate on the partition columns, so only their folders are listed and
    read; beyond ``MAX_PRUNING_VALUES`` a semi-join is used instead.
    """
    t = BY_NAME[qualified]
    keys = list(t.partitions)
    values = touched.select(*keys).distinct().limit(MAX_PRUNING_VALUES + 1).collect()
    stored = read_layer(spark, qualified, root)
    if len(values) <= MAX_PRUNING_VALUES:
        return stored.where(partition_filter(keys, [tuple(r) for r in values]))
    return stored.join(touched.select(*keys).distinct(), keys, "left_semi")
