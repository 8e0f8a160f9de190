"""Master tables read back over JDBC from an embedded, in-memory database.

The database lives inside the test's own JVM (no server, no port).
"""

from __future__ import annotations

import os

from feuillet.sources import jdbc
from feuillet.sources.tables import MASTER_TABLES, Tables

import oracle

URL = "jdbc:derby:memory:school_tests;create=true"
OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_jdbc_reads_match_parquet(spark, small, scratch):
    t = Tables(spark, small)
    for name in MASTER_TABLES:
        writer = getattr(t, name).write.format("jdbc").option("url", URL).option("dbtable", name) \
            .option("driver", OPTIONS["driver"])
        if name == "etudiant":
            writer = writer.option("createTableColumnTypes", "numero_et VARCHAR(64)")
        writer.mode("overwrite").save()
    for name in MASTER_TABLES:
        got = jdbc.read_jdbc_table(spark, URL, name, options=OPTIONS, slices=4)
        assert got.schema == getattr(t, name).schema
        assert got.rdd.getNumPartitions() == 4, name
        a = sorted(oracle.rows_of_spark(got), key=repr)
        b = sorted(oracle.rows_of_spark(getattr(t, name)), key=repr)
        assert a == b, name
    landed = os.path.join(scratch, "landed")
    jdbc.land_master_tables(spark, URL, landed, options=OPTIONS, slices=4)
    assert Tables(spark, landed).cours.count() == t.cours.count()
