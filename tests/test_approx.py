"""Approximate answers against exact ones computed in DuckDB."""

from __future__ import annotations

import math

import duckdb

from sqlcheck import data_dir
from starloom.jobs import listening, travel


def _exact(sql: str):
    return duckdb.sql(sql).fetchall()


def test_listeners_per_artist_within_bounds(spark):
    tables = data_dir("sf0.01")
    got = {r.artist: r.listeners for r in listening.approx_listeners_per_artist(spark, tables)
           .collect()}
    exact = dict(_exact(f"SELECT artist, count(DISTINCT userId) FROM '{tables}/play_log.parquet' "
                        f"WHERE page = 'NextSong' AND trim(userId) <> '' GROUP BY artist"))
    assert set(got) == set(exact)
    errors = [abs(got[a] - n) / n for a, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_session_length_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r.q: r.value for r in listening.approx_session_length_quantiles(spark, tables).collect()}
    xs = sorted(x for (x,) in _exact(
        f"SELECT count(*) FROM (SELECT DISTINCT ON (sessionId, itemInSession) * "
        f"FROM '{tables}/play_log.parquet' WHERE page = 'NextSong' AND trim(userId) <> '') "
        f"GROUP BY userId, sessionId"))
    n = len(xs)
    for q, value in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_songs_counts(spark):
    tables = data_dir("sf0.01")
    got = [(r.song, r.artist, r.plays) for r in listening.approx_top_songs(spark, tables).collect()]
    exact = _exact(f"SELECT song, artist, count(*) AS c FROM '{tables}/play_log.parquet' "
                   f"WHERE page = 'NextSong' GROUP BY 1, 2 ORDER BY c DESC, song, artist LIMIT 20")
    assert got == [tuple(r) for r in exact]


def test_sample_rate_by_level(spark):
    tables = data_dir("sf0.1")
    got = {r.level: r.n for r in listening.sample_plays_by_level(spark, tables)
           .groupBy("level").count().withColumnRenamed("count", "n").collect()}
    exact = dict(_exact(f"SELECT level, count(*) FROM '{tables}/play_log.parquet' "
                        f"WHERE page = 'NextSong' GROUP BY level"))
    for level, total in exact.items():
        expected = 0.01 * total
        assert abs(got.get(level, 0) - expected) <= max(0.25 * expected, 10)


def test_distinct_travellers_within_bounds(spark):
    tables = data_dir("sf0.01")
    got = {r.cod_port: r.travellers for r in
           travel.approx_distinct_travellers_per_port(spark, tables).collect()}
    exact = dict(_exact(f"SELECT cod_port, count(DISTINCT admnum) FROM "
                        f"({travel.CLEAN_ARRIVALS_SQL.replace('FROM arrivals', chr(32) + 'FROM ' + repr(tables + '/arrivals.parquet')).replace('FROM port_code_lines', 'FROM ' + repr(tables + '/port_code_lines.parquet'))}) "
                        f"GROUP BY cod_port"))
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items() if n]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
