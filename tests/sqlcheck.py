"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ["play_log", "song_catalog", "arrivals", "temperature_readings",
          "city_demographics", "airports", "port_code_lines", "label_file_lines"]

_DUCK_TYPES = {
    T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.DoubleType: "DOUBLE",
    T.FloatType: "FLOAT", T.StringType: "VARCHAR", T.DateType: "DATE",
    T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP",
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    return _DUCK_TYPES[type(dtype)]


def run_duckdb(sql: str, tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, types, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter):
    """Matches leftover rows that differ only by float rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def spark_rows(df: DataFrame):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str, check_types: bool = True):
    """Same columns, same types and the same multiset of rows."""
    cols, types, rows = run_duckdb(sql, tables_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if check_types:
        mine = [duck_type(f.dataType) for f in df.schema.fields]
        theirs = [t.replace("TIMESTAMP WITH TIME ZONE", "TIMESTAMP") for t in types]
        assert mine == theirs, f"types differ: {mine} vs {theirs}"
    got = Counter(spark_rows(df))
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
