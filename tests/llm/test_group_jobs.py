"""Near-duplicates, mixing and token files against plain computations on small rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from starloom.llm.embeddings import embedding_links, learn_code
from starloom.llm.mixing import flight, mix, plan_mix, ranked_weights
from starloom.llm.repair import PAYING, compress, expand
from starloom.llm.simhash import (_band_masks, band_count, bit_count_points, drop_near_copies, fingerprint,
                                  simhash_groups)
from starloom.llm.token_files import PieceEncoder, read_documents, token_table, write_token_shards

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    points = np.repeat(centres, 15, 0) + rng.standard_normal((180, 16)) * np.repeat(rng.uniform(0, 0.5, 12), 15)[:, None]
    points[5] = points[4]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points.astype(np.float32))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [1.0], 1),
           (904, rows[0][1], None), (905, [None] + [1.0] * 15, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.93)) if i != j and i % 2 == j % 2]
    group = smallest_reachable(range(180), linked)
    assert len(linked) > 100
    for block in (7, 2000):  # groups in many blocks and in one
        got = {r.vec_id: r for r in embedding_links(frame, 0.93, block_rows=block).collect()}
        assert len(got) == 186
        for i in range(180):
            assert got[i].n_links == sum(a == i for a, _ in linked)
            assert got[i].component_id == group[i] and got[i].kept == (group[i] == i)
        assert all(got[i[0]].n_links == 0 and got[i[0]].kept for i in odd)
    assert embedding_links(frame.limit(0)).collect() == []


def test_vectors_of_all_lengths_and_without_ids_have_links(spark):
    rows = [(i, [float(i + 1), 1.0], 1) for i in range(0, 90, 10)]
    rows += [(100, [1.0, 2.0, 3.0], 1), (101, [1.0, 2.0, 3.1], 1), (102, [], 1)]
    rows += [(None, [5.0, 5.0, 5.0, 5.0], 2), (None, [5.0, 5.0, 5.0, 5.1], 2), (7, [9.0], 3), (7, [-9.0], 3), (8, [1.0], 3)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id, r.kept)
                 for r in embedding_links(frame).collect() if r.vec_id is None or r.vec_id in (7, 8) or r.vec_id > 99)
    assert got == [(-1, 1, None, True), (-1, 1, None, True), (7, 0, 7, True), (7, 1, 7, True), (8, 1, 7, False),
                   (100, 1, 100, True), (101, 1, 100, False), (102, 0, 102, True)]


@pytest.mark.parametrize("bits", [8, 14, 18])
def test_near_vectors_meet_however_long_the_keys(bits):
    rng = np.random.default_rng(2)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    code = learn_code(unit(rng.standard_normal((5000, 64))), 0.93, bits)
    one = unit(rng.standard_normal((5000, 64)))
    side = rng.standard_normal(one.shape)
    side = unit(side - (side * one).sum(1, keepdims=True) * one)
    other = 0.93 * one + np.sqrt(1 - 0.93 ** 2) * side
    assert (code.keys(one) == code.keys(other)).any(1).mean() > 0.997


def test_each_group_keeps_a_document_whatever_its_id(spark):
    texts = [" ".join(f"{w}{i}" for w in "abcdefgh") for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept) == texts
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, [None, None, 7, 7]))


def test_comparisons_grow_with_the_fingerprints():
    """Chance meetings for each of a million fingerprints, and of ten and a thousand times as many."""
    def work(prints):
        masks = _band_masks(4, band_count(prints, 4))
        sample = bit_count_points(np.random.default_rng(1).integers(0, 1 << 63, 200_000).astype(np.uint64))
        meetings = 0.0
        for mask in masks[::max(1, len(masks) // 15)]:
            _, sizes = np.unique(sample & mask, return_counts=True)
            meetings += float((sizes * (sizes - 1)).sum()) / len(sample) ** 2
        return len(masks) + meetings * prints / 20 * len(masks) / len(masks[::max(1, len(masks) // 15)])

    few = work(1_000_000)
    assert work(10_000_000) < 3 * few and work(1_000_000_000) < 12 * few


def test_any_number_of_bands_finds_every_near_pair():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    other = one.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    for bands in range(5, 13):
        masks = _band_masks(4, bands)
        same = (bit_count_points(one)[:, None] & masks) == (bit_count_points(other)[:, None] & masks)
        assert same.any(1).all()


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcdefgh"), 40)) for _ in range(40)]
    texts += [t + " z" for t in texts[:20]] + [None, "", "  ", "A b", "a  B"]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    prints = [fingerprint(t, 4) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 10]
    group = smallest_reachable(range(len(texts)), linked)
    got = {r.doc_id: r for r in simhash_groups(frame, 4, 10, block_rows=5).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    kept = drop_near_copies(frame.unionByName(frame), 4, 10).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values()))


def test_flight_keeps_documents_and_words():
    rng = np.random.default_rng(3)
    size, due = rng.integers(1, 1000, 500).astype(float), np.full(500, 0.3)
    out = flight(due, size, 1)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(150) and out @ size == pytest.approx(due @ size)


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join("w" * int(rng.integers(1, 60))), None, s, i)
            for i, s in enumerate(rng.choice(["a", "b", "c", "tiny"], 2000, p=[0.6, 0.25, 0.14, 0.01]).tolist())]
    rows += [(5000, None, None, None, None), (5001, "one two", None, None, None), rows[0]]
    frame = spark.createDataFrame(rows, DOCS)
    weights = ranked_weights(frame)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, "tiny": 1, None: 2}
    plan = plan_mix(frame, weights).toPandas()
    assert (plan["copies"] <= 3).all() and plan["rows"].sum() == len(rows)
    taken = (plan["copies"] * plan["size"] * plan["rows"]).groupby(plan["source"], dropna=False).sum()
    target = plan.groupby("source", dropna=False)["target"].first()
    size = plan.groupby("source", dropna=False)["source_size"].first()
    assert target.sum() == pytest.approx(size.sum()) and (target <= 3 * size + 1e-6).all()
    assert ((taken - target).abs() <= 3).all()
    mixed = mix(frame, weights)
    assert mixed.columns == frame.columns and mixed.count() == (plan["copies"] * plan["rows"]).sum()
    again = plan_mix(frame.repartition(5), weights).toPandas()
    assert plan.sort_values(["doc_id"])["copies"].tolist() == again.sort_values(["doc_id"])["copies"].tolist()
    assert mix(frame.limit(0), weights).collect() == []


def most_uses_of_a_pair(symbols):
    """Uses of the most frequent pair, counted from left to right without overlap."""
    uses, last = {}, {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if last.get(pair, -2) < i - 1:
            uses[pair], last[pair] = uses.get(pair, 0) + 1, i
    return max(uses.values(), default=0)


def test_grammars_expand_to_their_sequence_and_leave_no_paying_pair():
    rng = np.random.default_rng(5)
    for ids in ([], [1], [7] * 9, [1, 2] * 50 + [1], [3] * 10_000, rng.integers(0, 2, 4000),
                np.tile(rng.integers(0, 900, 700), 9), rng.zipf(1.5, 5000).clip(0, 900)):
        ids = np.array(ids, np.uint32)
        grammar = compress(ids)
        assert most_uses_of_a_pair(grammar.symbols.tolist()) < PAYING
        for a, b in ((0, None), (len(ids) // 3, len(ids) // 2), (2, 3)):
            assert (expand(grammar, a, b) == ids[a:b]).all()
    assert len(compress(np.tile(np.arange(1000, dtype=np.uint32), 64)).symbols) <= 64


def test_piece_ids_are_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = random.Random(6)
    words = ("floating point well known don't I'll THE end. (b) [c] {d} --- - ... 1 3,000 \u00e9t\u00e9 e\u0301 "
             "\u4e2d\u6587 a1b2 _x_ foo_bar <|endoftext|> \u200b \u0130 'tis O'Reilly").split(" ")
    gaps = [" ", " ", " ", "-", "\n", "\n\n", "  ", "\t", " \n ", "\r\n", "", "\xa0", "\u3000", "\x85", "\x1c", ", "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 50)))
             for _ in range(6000)]
    encoder = PieceEncoder(definition, most=5000)
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for at in range(0, len(texts), 250):
        for ids, expected in zip(encoder.encode(texts[at:at + 250]), whole[at:at + 250]):
            assert ids.tolist() == expected.ids


def test_token_files_hold_what_the_tokenizer_says(spark, workdir):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    texts = ["Hello  world \n\n x", None, "", " .\x1c a", "été 　 42's  ", "a\t b\r\n", "<|endoftext|> x", " y"] * 3
    frame = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    path = f"{workdir}/shards"
    write_token_shards(frame, definition, path, shard_tokens=10)
    got, start = read_documents(spark, path).orderBy("doc_id").collect(), 0
    assert len(got) == len(texts)
    for row, text in zip(got, reversed(texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert row.tokens == ids and (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_table(frame.limit(0), definition).collect() == []
