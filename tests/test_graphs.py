"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import duckdb
import numpy as np

from sqlcheck import data_dir
from starloom.jobs import graphs
from starloom.operators.graph import connected_components


def _plays(tables: str):
    return duckdb.sql(
        f"SELECT * FROM (SELECT DISTINCT ON (sessionId, itemInSession) * "
        f"FROM '{tables}/play_log.parquet' WHERE page = 'NextSong' "
        f"ORDER BY sessionId, itemInSession, ts DESC) ORDER BY sessionId, itemInSession").df()


def test_song_transition_rank_matches_power_iteration(spark):
    tables = data_dir("sf0.001")
    got = graphs.song_transition_ranks(spark, tables).toPandas()
    plays = _plays(tables)
    nodes = sorted({(s, a) for s, a in zip(plays.song, plays.artist)
                    if s is not None and a is not None})
    idx = {nd: i for i, nd in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    prev = None
    for session, song, artist in zip(plays.sessionId, plays.song, plays.artist):
        cur = (song, artist)
        if prev is not None and prev[0] == session and prev[1] in idx and cur in idx:
            weights[idx[prev[1]], idx[cur]] += 1
        prev = (session, cur)
    out = weights.sum(axis=1)
    walk = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (rank @ walk + rank[out == 0].sum() / n)
        if np.abs(nxt - rank).sum() < 1e-14:
            rank = nxt
            break
        rank = nxt
    assert len(got) == n
    assert abs(got["rank"].sum() - 1.0) < 1e-9
    for song, artist, value in zip(got.song, got.artist, got["rank"]):
        assert abs(value - rank[idx[(song, artist)]]) < 1e-8


def test_artist_components_match_union_find(spark):
    tables = data_dir("odd")
    got = graphs.listener_artist_components(spark, tables).toPandas()
    plays = duckdb.sql(f"SELECT artist, userId FROM '{tables}/play_log.parquet' "
                       f"WHERE page = 'NextSong' AND artist IS NOT NULL").df()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for artist, user in zip(plays.artist, plays.userId):
        find(("a", artist))
        if user is not None and user.strip() != "":
            ra, ru = find(("a", artist)), find(("u", user))
            if ra != ru:
                parent[ru] = ra
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        artists = sorted(m[1] for m in members if m[0] == "a")
        users = [m for m in members if m[0] == "u"]
        for a in artists:
            want[a] = (artists[0], len(artists), len(users))
    mine = {a: (c, na, nl) for a, c, na, nl in zip(got.artist, got.component,
                                                   got.artists_in_component,
                                                   got.listeners_in_component)}
    assert mine == want


def test_components_of_a_long_path_are_complete(spark):
    nodes = [(i * 7919) % 300 for i in range(300)]
    edges = list(zip(nodes, nodes[1:])) + [(500, 500), (600, None)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(300)} | {(500, 500)}
