"""Personal data in documents: patterns, and terms that give protected entities away.

Patterns find e-mail and network addresses, payment cards and phone numbers.
Masking them is not enough where words nearby still identify the person.  How
much a term says about an entity is read from the corpus: the pointwise mutual
information of the two, as a share of the entity's own information content.  A
term that reaches the disclosure threshold is generalised or removed with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_path, ship_package
from .simhash import fingerprint, near_prints
from .texts import with_text_columns

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_COPY_SLOTS = 1 << 24


def _luhn(digits: str) -> bool:
    pairs = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(x - 9 * (x > 9) for x in pairs) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0  # the local part may reach back to the end of the last address
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def find_personal_data(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all matches, by start, then in the order of ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 11:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _entity(text: str, kind: str) -> str:
    return f"{kind}:" + (text.lower() if kind in ("email", "ip") else _NOT_DIGIT.sub("", text))


def _near(text: str, start: int, end: int, reach: int) -> list[str]:
    """The terms up to ``reach`` characters beside a match, lower-cased."""
    sides = text[max(0, start - reach):start], text[end:end + reach]
    return [t.lower() for side in sides for t in _TERM.findall(side)]


def _mentions(reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                spans = find_personal_data(text)
                look = int(np.uint64(fingerprint(text, 4)).view(np.int64)) if spans else 0
                for a, kind, b in spans:
                    terms = sorted(set(_near(text, a, b, reach)))
                    rows.append((doc.as_py(), look, _entity(text[a:b], kind), terms))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string())))],
                ["mark", "print", "entity", "terms"])
    return run


_COUNTS = "mark bigint, terms array<string>, n array<bigint>"


def _count_terms(terms: frozenset[int], slots: int, copied):
    """Texts per term, one row for a batch, under the ``mark`` of its first text.

    A text that may have copies has a row of its own, the same for each copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        met, bits = set(), copied.value
        for batch in batches:
            counts: dict[str, int] = {}
            first, rows = None, []
            for mark, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if mark in met:
                    continue
                slot = mark % _COPY_SLOTS
                found = set(_TERM.findall(text.as_py().lower()))
                if bits[slot >> 3] >> (slot & 7) & 1:
                    met.add(mark)
                    own = [t for t in found if xxhash.xxh32_intdigest(t.encode()) % slots in terms]
                    rows.append((mark, own, [1] * len(own)))
                    continue
                first = mark if first is None else first
                for t in found:
                    if t in counts:
                        counts[t] += 1
                    elif xxhash.xxh32_intdigest(t.encode()) % slots in terms:
                        counts[t] = 1
            if first is not None:
                rows.append((first, list(counts), list(counts.values())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())))], ["mark", "terms", "n"])
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = pa.table({"term": batch.column(0).flatten(), "n": batch.column(1).flatten()})
        total = flat.group_by("term").aggregate([("n", "sum")])
        yield pa.RecordBatch.from_arrays([total["term"].combine_chunks(), total["n_sum"].combine_chunks()],
                                         ["term", "n"])


def _find_mentions(docs: DataFrame, reach: int) -> DataFrame:
    """``(mark, print, entity, terms)``: each match with the terms around it.

    ``mark`` is the hash of its text, ``print`` the text's SimHash fingerprint.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    return (docs.where("text is not null").select(F.xxhash64("text").alias("mark"), "text")
            .mapInArrow(_mentions(reach), "mark bigint, print bigint, entity string, terms array<string>")
            .checkpoint(eager=True))


def revealing_terms(docs: DataFrame, threshold: float = 0.8, least: int = 3, reach: int = 80,
                    mentions: DataFrame | None = None) -> DataFrame:
    """``(entity, term, disclosure)`` for terms that give an entity of ``docs`` away.

    Estimated over all distinct texts: ``disclosure`` is PMI(term, entity) over the
    information content of the entity, 1 if the term occurs with it only.  An
    entity in every text has no information content and no such terms.  Terms
    have three letters or more and stand within ``reach`` characters of the
    entity in ``least`` texts or more that are no near copies of each other, so
    copies of one document prove nothing, while one signature below different
    letters does.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("mark"), "text")
    marks = texts.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = marks.count()
    # One bit per slot tells where texts have copies; others are counted without comparing them.
    copied = np.zeros(_COPY_SLOTS, bool)
    copied[np.asarray(marks.where("n > 1").select(F.pmod("mark", F.lit(_COPY_SLOTS)).cast("int").alias("slot"))
                      .distinct().toArrow()["slot"])] = True
    copied = docs.sparkSession.sparkContext.broadcast(np.packbits(copied, bitorder="little").tobytes())
    found = _find_mentions(docs, reach) if mentions is None else mentions
    holders = found.groupBy("entity").agg(F.count_distinct("mark").alias("n_entity"))
    near = near_prints(found.select("print").distinct(), max_distance=4)
    together = (found.select("entity", "mark", "print", F.explode("terms").alias("term")).distinct()
                .groupBy("entity", "term", "print").agg(F.count(F.lit(1)).alias("n"))
                .join(near, F.col("print") == F.col("node"), "left")
                .groupBy("entity", "term")
                .agg(F.sum("n").alias("n_both"),
                     F.count_distinct(F.coalesce("component", "print")).alias("n_different"))
                .where(F.col("n_different") >= least).drop("n_different").checkpoint(eager=True))
    # A table of 65,536 slots tells which terms need counting at all.
    slots = 1 << 16
    wanted = (together.select("term").distinct()
              .mapInArrow(_slots(slots), "slot int").distinct().toPandas()["slot"])
    count = _count_terms(frozenset(wanted.tolist()), slots, copied)
    counted = (texts.mapInArrow(count, _COUNTS)
               .groupBy("mark").agg(F.first("terms").alias("terms"), F.first("n").alias("n"))
               .select("terms", "n").mapInArrow(_add_counts, "term string, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n_term")))
    n = F.lit(float(max(total, 1)))
    disclosure = (F.log(F.col("n_both") * n / (F.col("n_entity") * F.col("n_term")))
                  / F.nullif(F.log(n / F.col("n_entity")), F.lit(0.0)))
    return (together.join(counted, "term").join(holders, "entity")
            .select("entity", "term", F.least(F.lit(1.0), disclosure).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def _slots(slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            found = {xxhash.xxh32_intdigest(t.as_py().encode()) % slots for t in batch.column(0)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32())], ["slot"])
    return run


def _clean(text: str, known: list[dict] | None) -> tuple[list[dict], str]:
    """All spans of a text and the text with them masked; ``known`` has its revealing terms."""
    spans = find_personal_data(text)
    if known:
        telling = {t["term"]: t["disclosure"] for t in known}
        taken = [(a, b) for a, _, b in spans]
        spans += [(m.start(), "term", m.end()) for m in _TERM.finditer(text)
                  if m[0].lower() in telling
                  and not any(a < m.end() and m.start() < b for a, b in taken)]
        spans.sort(key=lambda s: s[0])  # keeps the order of kinds
    parts, last = [], 0
    for a, kind, b in spans:
        if b <= last:
            continue
        gone = kind == "term" and telling[text[a:b].lower()] > 0.999
        parts += [text[last:max(a, last)], "" if gone else f"[{kind}]"]
        last = b
    return [{"start": a, "kind": k, "end": b} for a, k, b in spans], "".join([*parts, text[last:]])


def sanitise(docs: DataFrame, threshold: float = 0.8, least: int = 3, reach: int = 80,
             keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``found`` (``start``, ``kind``, ``end`` in code points) and ``clean_text``.

    Matches of the patterns become their kind, as in ``[email]``.  In documents
    that mention an entity, the terms that reveal it become ``[term]``, and go
    altogether if they occur with it only.  A NULL text is empty.  ``keep``
    names the columns of ``docs`` to return; columns with the new names give
    way.
    """
    mentions = _find_mentions(docs, reach)
    telling = revealing_terms(docs, threshold, least, reach, mentions)
    path = scratch_path(docs.sparkSession, "revealing-terms")
    (mentions.select("mark", "entity").distinct().join(telling, "entity")
     .groupBy("mark", "term").agg(F.max("disclosure").alias("disclosure"))
     .groupBy("mark").agg(F.collect_list(F.struct("term", "disclosure")).alias("_telling"))
     .write.parquet(path))
    # Written, the table has a known size, by which Spark chooses the join.
    by_text = docs.sparkSession.read.parquet(path)
    marked = docs.join(by_text, F.xxhash64(docs["text"]) == by_text["mark"], "left")
    return with_text_columns(
        marked, lambda texts, known: zip(*map(_clean, texts, known)),
        "found array<struct<start: int, kind: string, end: int>>, clean_text string",
        keep=docs.columns if keep is None else keep, beside="_telling")
