"""Read the master tables from a relational database over JDBC.

A table is read in parallel slices of a numeric column (bounds taken from the
database first) or of a text key (bounds taken from a sample of its values), its columns are matched to the declared schema whatever case
the database gives them, and types are checked like any other source.  Master
data should be landed in Parquet once per load and every job should read the
landed copy: repeated JDBC scans neither scale nor give a common snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feuillet.sources.tables import MASTER_TABLES, SCHEMAS, enforce_schema

# Column to slice each master table on.
SLICE_COLUMNS = {"etudiant": "numero_et", "enseignant": "id", "cours": "id", "planning": "id",
                 "inscription": "cours_id"}
SAMPLE = 1000  # values of a text key that its slices are chosen from


def _reader(spark: SparkSession, url: str, options: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def _text_slices(whole: DataFrame, url: str, column: str, slices: int) -> list[str]:
    """Conditions that deal the rows of a table to slices of about equal size by a text key.

    Each slice takes what lies below its bound and not below an earlier one, so every
    row falls in exactly one, in whatever order the database sorts texts.
    """
    # The values with the smallest hashes are a random sample of fixed size.
    plain = F.col(column).rlike("^[0-9A-Za-z_-]+$")  # needs no escaping in any dialect
    sample = sorted({r[0] for r in whole.where(plain).select(column).orderBy(F.xxhash64(column)).limit(SAMPLE).collect()})
    bounds = sorted({sample[len(sample) * k // slices] for k in range(1, slices)}) if sample else []
    name = whole.sparkSession._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    below = [f"{name} < '{b}'" for b in bounds]
    above = [f"{name} >= '{b}'" for b in bounds]
    return [" AND ".join([*above[:k], below[k]]) for k in range(len(bounds))] + \
        [f"({' AND '.join(above)}) OR {name} IS NULL" if above else "1 = 1"]


def read_jdbc_table(spark: SparkSession, url: str, name: str, table: str | None = None,
                    options: dict[str, str] | None = None, slices: int = 8) -> DataFrame:
    """One master table with its declared columns and types."""
    table = table or name
    column = SLICE_COLUMNS.get(name)
    whole = _reader(spark, url, options).option("dbtable", table).load()
    by_lower = {c.lower(): c for c in whole.columns}
    df = whole
    if column and slices > 1 and column in by_lower:
        actual = by_lower[column]
        field = whole.schema[actual]
        if isinstance(field.dataType, StringType):
            # Databases compare bounded texts; large text objects are read in one task.
            if "__CHAR_VARCHAR_TYPE_STRING" in field.metadata:
                df = spark.read.jdbc(url, table, predicates=_text_slices(whole, url, actual, slices), properties=options or {})
        else:
            # Bounds through the same reader: the dialect quotes the column, and only
            # that column is fetched (or the aggregate is pushed to the database).
            lo, hi = whole.agg(F.min(actual), F.max(actual)).first()
            if lo is not None:
                df = (_reader(spark, url, options).option("dbtable", table)
                      .option("partitionColumn", actual).option("lowerBound", str(lo))
                      .option("upperBound", str(hi)).option("numPartitions", str(slices)).load())
    declared = SCHEMAS[name]
    missing = [c for c, _ in declared if c not in by_lower]
    if missing:
        from feuillet.sources.tables import SchemaMismatch
        raise SchemaMismatch(f"table {name}: missing {', '.join(missing)}")
    # Numbers and dates arrive in the database's own widths; text columns may come
    # back as character large objects.  Casts run in ANSI mode, so a value that does
    # not fit its declared type fails the read instead of becoming null.
    typed = df.select(*[F.col(by_lower[c]).cast(t).alias(c) for c, t in declared])
    return enforce_schema(typed, name)


def land_master_tables(spark: SparkSession, url: str, target_dir: str,
                       options: dict[str, str] | None = None, slices: int = 8) -> list[str]:
    """Copy the five master tables to ``target_dir`` as Parquet; returns their paths."""
    paths = []
    for name in MASTER_TABLES:
        path = os.path.join(target_dir, f"{name}.parquet")
        read_jdbc_table(spark, url, name, options=options, slices=slices).write.parquet(path)
        paths.append(path)
    return paths
