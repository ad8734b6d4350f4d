"""Column functions on small literal inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import columns as C


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 12),)], "t timestamp")
    row = df.select(C.weekday_number("t", "monday0").alias("a"),
                    C.weekday_number("t", "sunday0").alias("b"),
                    C.weekday_number("t", "sunday1").alias("c")).first()
    assert (row.a, row.b, row.c) == (6, 0, 1)


def test_days_to_date(spark):
    df = spark.createDataFrame([(20545.0,), (20566.0,), (None,)], "d double")
    got = [r.x for r in df.select(C.days_to_date("d").alias("x")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 22), None]


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), ("\t",), (" a ",), (None,)], "s string")
    assert [r.x for r in df.select(C.blank_to_null("s").alias("x")).collect()] == [
        None, None, " a ", None]


def test_truncate_to_width_keeps_whole_characters(spark):
    df = spark.createDataFrame([("aéé",), ("abc",), ("aé",)], "s string")
    got = [r.x for r in df.select(C.truncate_to_width("s", 4).alias("x")).collect()]
    assert got == ["aé", "abc", "aé"]


def test_region_suffix(spark):
    df = spark.createDataFrame([("US-CA",), ("US-U-A",)], "s string")
    assert [r.x for r in df.select(C.region_suffix("s").alias("x")).collect()] == ["CA", "U-"]


def test_user_id_int(spark):
    df = spark.createDataFrame([("26",), ("",), ("  ",), ("x1",)], "u string")
    got = [r.x for r in df.select(C.user_id_int("u").alias("x")).collect()]
    assert got == [26, None, None, None]


def test_epoch_whole_seconds(spark):
    df = spark.createDataFrame([(1541105830796,)], "ts long")
    row = df.select(C.epoch_whole_seconds("ts").alias("t")).first()
    assert row.t == dt.datetime(2018, 11, 1, 20, 57, 10)


def test_log_file_date(spark):
    df = spark.createDataFrame([("log_data/2018/11/2018-11-03-events.json",), ("junk",)], "f string")
    got = [r.d for r in df.select(C.log_file_date("f").alias("d")).collect()]
    assert got == [dt.date(2018, 11, 3), None]


def test_hash_id_equals_known_digest(spark):
    df = spark.createDataFrame([(139, dt.datetime(2018, 11, 1, 20, 57, 10))], "s int, t timestamp")
    assert df.select(C.hash_id("s", "t").alias("h")).first().h == \
        "7c122907c0ab33d1ffb8ba9511af6bd1"


def test_to_decimal_rounds_half_up(spark):
    df = spark.createDataFrame([(1.234565,), (99.5,)], "x double")
    got = [r.y for r in df.select(C.to_decimal("x", 10, 5).alias("y")).collect()]
    assert [str(v) for v in got] == ["1.23457", "99.50000"]
    assert df.select(F.round("x", 0).alias("r")).collect()[1].r == 100.0
