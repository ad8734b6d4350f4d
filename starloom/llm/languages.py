"""Languages of documents as mixtures of n-gram profiles.

A profile is the distribution of hashed byte 4-grams in the labelled texts of
a language.  A document is taken as a mixture: each of its n-grams comes from
one of its languages.  Expectation-maximisation finds the shares, and a
penalty on the likelihood decides how many languages the document has.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .texts import with_text_columns

BUCKETS = 1 << 16
UNKNOWN = "und"
# ASCII other than letters separates words and counts as a space.
_WORDS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngram_buckets(text: str) -> np.ndarray:
    """The buckets of all byte 4-grams of the lower-cased text, repeats included."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_WORDS) + b"  "
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    grams = b[:-3] | (b[1:-2] << 8) | (b[2:-1] << 16) | (b[3:] << 24)
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageProfiles:
    """Names of the languages and their n-gram probabilities, one column each."""

    names: list[str]
    chances: np.ndarray


def fit_profiles(labelled: DataFrame, smoothing: float = 0.5) -> LanguageProfiles:
    """Profiles from every row of ``labelled`` (``text``, ``lang``).

    Rows without text or language teach nothing.  Counting runs on the
    executors; the result has languages x 65,536 numbers, whatever the corpus
    holds.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                own = totals.get(lang)
                if own is None:
                    own = totals[lang] = np.zeros(BUCKETS, np.int64)
                own += np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                 pa.array(own[at])], ["lang", "bucket", "n"])

    counts = (labelled.select("text", F.col("lang").cast("string").alias("lang"))
              .where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), smoothing)
    column = counts["lang"].map({name: i for i, name in enumerate(names)})
    table[counts["bucket"].to_numpy(int), column.to_numpy(int)] += counts["n"].to_numpy()
    return LanguageProfiles(names, table / table.sum(0))


def _shares(chances: np.ndarray, counts: np.ndarray, settled: float = 2e-3) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and their log-likelihood.

    It ends when a round moves no share by ``settled`` or more.
    """
    total, weight = counts.sum(), np.full(chances.shape[1], 1.0 / chances.shape[1])
    moved = 1.0 if len(weight) > 1 else 0.0
    while moved >= settled:
        new = weight * (counts / (chances @ weight) @ chances) / total
        moved, weight = np.abs(new - weight).max(), new
    return weight, float(counts @ np.log(chances @ weight))


def mixture(text: str, profiles: LanguageProfiles, penalty: float = 4.0
            ) -> list[tuple[str, float]]:
    """The languages of a text with their shares, largest first; empty without letters.

    Languages join in the order of their shares in the full mixture, as long
    as the log-likelihood rises by more than ``penalty`` times the logarithm
    of the number of n-grams.  (Overlapping n-grams repeat the same evidence,
    so the penalty is a multiple of the usual half logarithm.)
    """
    if not profiles.names or not any(map(str.isalpha, text)):
        return []
    seen = np.bincount(ngram_buckets(text), minlength=BUCKETS)
    at = np.flatnonzero(seen)
    counts, chances = seen[at].astype(float), profiles.chances[at]
    order = np.argsort(-_shares(chances, counts)[0], kind="stable")
    best, price = None, penalty * np.log(counts.sum() + 1)
    for size in range(1, len(order) + 1):
        weight, fit = _shares(chances[:, order[:size]], counts)
        if best is not None and fit - best[1] <= price:
            break
        best = weight, fit
    found = [(profiles.names[i], min(1.0, float(w))) for i, w in zip(order, best[0])]
    return sorted(found, key=lambda x: (-x[1], x[0]))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, penalty: float = 4.0,
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share) and ``lang_shares`` (all languages).

    A text that is NULL or has no letter gets ``und`` and the score 0, as does
    every text if there are no profiles.  ``keep`` names the columns of
    ``docs`` to return.
    """
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    def label(texts: list[str]):
        found = [mixture(t, model.value, penalty) for t in texts]
        return ([m[0][0] if m else UNKNOWN for m in found], [m[0][1] if m else 0.0 for m in found],
                [[{"lang": a, "share": b} for a, b in m] for m in found])

    return with_text_columns(
        docs, label, "lang_pred string, score double, "
        "lang_shares array<struct<lang: string, share: double>>", keep=keep)


def keep_identified(docs: DataFrame, languages: Collection[str] | None = None, least: float = 0.5
                    ) -> DataFrame:
    """The documents mostly in one of ``languages`` (all known ones by default).

    ``docs`` has ``text`` and ``lang``, which teaches the profiles.  The main
    language of a text must make up the share ``least`` of it, so texts in a
    medley of languages go, as do those that are NULL or have no letter.
    Where ``lang`` is NULL, the language found takes its place.  If no
    document has a ``lang``, every text with a letter stays.
    """
    profiles = fit_profiles(docs)
    if not profiles.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = [n for n in profiles.names if languages is None or n in languages]
    lang = F.coalesce("lang", F.col("lang_pred").cast(docs.schema["lang"].dataType)).alias("lang")
    return (identify_languages(docs, profiles)
            .where(F.col("lang_pred").isin(known) & (F.col("score") >= least))
            .select(*(lang if c == "lang" else c for c in docs.columns)))
