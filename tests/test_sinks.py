"""Writers and catalog lifecycle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from starloom.operators import sinks
from starloom.sources import files


def test_write_new_refuses_existing(spark, workdir):
    path = os.path.join(workdir, "t")
    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_new(df, path)
    with pytest.raises(Exception):
        sinks.write_new(df, path)


def test_quoted_csv_round_trip_keeps_text(spark, workdir):
    path = os.path.join(workdir, "extract")
    rows = [(" padded ", "", "tab\there", 'say "hi"'), ("plain", None, "ünïcödé", "a,b")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    sinks.write_csv_quoted(df, path)
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                  for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert raw.splitlines()[0] == '"a","b","c","d"'
    back = files.scan_csv(spark, path, schema=df.schema)
    # With every field quoted, empty text and NULL are both written as "".
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_catalog_tables_insert_truncate_and_drop(spark, workdir):
    db = "sinks_test_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{workdir}/db'")
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    sinks.create_tables(spark, {"dim": schema}, f"{workdir}/tables", database=db)
    sinks.create_tables(spark, {"dim": schema}, f"{workdir}/tables", database=db)  # if absent
    batch = spark.createDataFrame([("a", 1)], "v string, k int")
    sinks.insert_into(batch, f"{db}.dim")
    sinks.insert_into(batch, f"{db}.dim")
    assert spark.table(f"{db}.dim").count() == 2
    sinks.insert_into(batch, f"{db}.dim", overwrite=True)
    assert [tuple(r) for r in spark.table(f"{db}.dim").collect()] == [(1, "a")]
    sinks.drop_tables(spark, ["dim", "missing"], database=db)
    assert not spark.catalog.tableExists(f"{db}.dim")


def test_reset_namespace_and_sql_over_views(spark):
    current = spark.catalog.currentDatabase()
    try:
        sinks.reset_namespace(spark, "sinks_reset_db")
        assert spark.catalog.currentDatabase() == "sinks_reset_db"
    finally:
        spark.catalog.setCurrentDatabase(current)
    out = sinks.sql_over_views(spark, "SELECT sum(x) AS s FROM t",
                               t=spark.createDataFrame([(1,), (2,)], "x int"))
    assert out.first().s == 3


def test_plain_overwrite_does_not_shuffle(spark, workdir):
    path = os.path.join(workdir, "t")
    sinks.write_overwrite(spark.range(0, 30, 1, 3), path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 3
    assert sorted(r.id for r in sinks.read_back(spark, path).collect()) == list(range(30))


def test_compressed_raw_files_are_read(spark, workdir):
    path = os.path.join(workdir, "songs")
    rows = spark.createDataFrame([("S1", 2000), ("S2", 2001)], "song_id string, year int")
    rows.write.option("compression", "gzip").json(path)
    back = files.read_song_catalog(spark, path).select("song_id", "year")
    assert sorted(map(tuple, back.collect())) == [("S1", 2000), ("S2", 2001)]
