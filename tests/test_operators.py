"""Operators against brute-force answers on small inputs, including hot keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from starloom.operators.dedupe import latest_per_key, upsert_by_key
from starloom.operators.ids import sequential_id
from starloom.operators.joins import join_first_containing, semi_join_all
from starloom.operators.sinks import VersionedTable, replace_partitions, read_back


def _sequence_rows(seed=3, n=2000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 30)  # key 0 is hot
        rows.append((key, i * 7 % 5003, i, rnd.choice(["free", "paid", "paid", None])))
    return rows


def test_latest_per_key_ignores_input_order(spark):
    rows = [(1, 10, "a"), (1, 10, "b"), (1, 5, "z"), (2, 1, None)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    a = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"], ["v"]).collect())
    b = sorted(tuple(r) for r in latest_per_key(df.repartition(4).orderBy(F.rand(1)), ["k"], ["t"],
                                                ["v"]).collect())
    assert a == b == [(1, "b"), (2, None)]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "add")], "k int, v string")
    once = upsert_by_key(target, batch, ["k"], [])
    twice = upsert_by_key(once, batch, ["k"], [])
    want = [(1, "new"), (2, "keep"), (3, "add")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_sequential_id_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(6)
    rows = sequential_id(df, "sid", start=1, order=["x"]).collect()
    assert sorted(r.sid for r in rows) == list(range(1, 1001))
    assert all(r.sid == r.x + 1 for r in rows)


def test_first_containing_code(spark):
    codes = spark.createDataFrame(
        [(1, "POM", "PORTLAND, ME"), (2, "INT", "INT'L FALLS, MN"), (3, "NYC", "NEW YORK, NY"),
         (4, "POO", "PORTLAND, OR")], "ordinal int, code string, label string")
    cities = spark.createDataFrame([("Portland",), ("York",), ("Nowhere",), (None,), ("",)],
                                   "city string")
    got = {r.city: r.port for r in join_first_containing(cities, "city", codes, "port").collect()}
    assert got == {"Portland": "POM", "York": "NYC", "Nowhere": None, None: None, "": "POM"}


def test_semi_join_never_multiplies(spark):
    fact = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id int, k string")
    dim = spark.createDataFrame([("A",), ("A",), (None,)], "k string")
    assert [r.id for r in semi_join_all(fact, [(dim, "k", "k")]).collect()] == [1]


def test_versioned_table_reads_latest_commit(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "x int"))
    table.commit(table.read().select((F.col("x") + 1).alias("x")))
    assert [r.x for r in table.read().collect()] == [2]
    assert table.versions() == [1, 2]


def test_replace_partitions_leaves_other_days(spark, workdir):
    path = f"{workdir}/daily"
    spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, v int").write.partitionBy(
        "day").parquet(path)
    replace_partitions(spark.createDataFrame([("d2", 20)], "day string, v int"), path, ["day"])
    got = sorted(tuple(r) for r in read_back(spark, path).select("day", "v").collect())
    assert got == [("d1", 1), ("d2", 20)]


def test_sequential_id_keeps_rows_as_parquet(spark):
    df = spark.range(1000, 0, -1).withColumnRenamed("id", "value")
    out = sequential_id(df, "n", start=1, order=["value"])
    assert out.inputFiles() and all(".parquet" in f for f in out.inputFiles())
    assert out.where("n <> value").count() == 0 and out.count() == 1000
