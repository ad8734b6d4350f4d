"""Join operators beyond a plain equi-join.

Join strategy is left to Catalyst and adaptive execution: a side is
broadcast only when its measured size at runtime is under the broadcast
threshold, otherwise both sides are shuffled on the key, and skewed key
partitions are split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_first_match(left: DataFrame, lookup: DataFrame, left_keys: Sequence[Column],
                     lookup_keys: Sequence[Column], pick: Sequence[str]) -> DataFrame:
    """Left join that yields exactly one row per left row.

    ``lookup`` is first reduced to one row per key -- the row with the lowest
    ``pick`` columns -- so repeated or ambiguous lookup rows cannot multiply
    the left side.  Unmatched rows get NULL in the ``pick`` columns.
    """
    n = len(lookup_keys)
    reduced = (lookup
               .select(*[k.alias(f"_lk{i}") for i, k in enumerate(lookup_keys)],
                       F.struct(*pick).alias("_pick"))
               .where(_all_not_null([f"_lk{i}" for i in range(n)]))
               .groupBy(*[f"_lk{i}" for i in range(n)])
               .agg(F.min("_pick").alias("_pick")))
    cond = None
    for i, k in enumerate(left_keys):
        term = k == F.col(f"_lk{i}")
        cond = term if cond is None else cond & term
    joined = left.join(reduced, cond, "left")
    return joined.select(*[left[c] for c in left.columns],
                         *[F.col(f"_pick.{c}").alias(c) for c in pick])


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def semi_join_all(fact: DataFrame, checks: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Keeps fact rows whose key is present in every dimension.

    Each check is ``(dimension, fact_column, dimension_column)``.  Only the
    distinct dimension keys take part, so repeated dimension keys never
    multiply fact rows, and NULL keys never match.
    """
    out = fact
    for dim, fk, pk in checks:
        keys = dim.select(F.col(pk).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
        out = out.join(keys, out[fk] == keys["_dim_key"], "left_semi")
    return out


def orphan_codes(fact: DataFrame, fk: str, dim: DataFrame, pk: str, weight: str | None = None) -> DataFrame:
    """Distinct fact codes with no equal dimension value; NULL is an orphan.

    Returns ``code`` and ``arrivals`` (fact rows carrying the code).  The fact
    is aggregated per code first (partial aggregation on the map side), so
    only one row per distinct code meets the anti-join.  Where the fact is
    counted already, ``weight`` names the column with the counts.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    per_code = fact.groupBy(F.col(fk).alias("code")).agg(rows.alias("arrivals"))
    keys = dim.select(F.col(pk).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    return per_code.join(keys, per_code["code"] == keys["_dim_key"], "left_anti")


def allowlist(df: DataFrame, col: str, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Keeps rows whose ``col`` equals one of the listed codes (exact text)."""
    listed = codes.select(F.col(code_col).alias("_listed")).distinct()
    return df.join(listed, df[col] == listed["_listed"], "left_semi")


def substring_index(codes: DataFrame, label_col: str = "label", code_col: str = "code",
                    ordinal_col: str = "ordinal") -> DataFrame:
    """Every lower-cased substring of every label, with the first code holding it.

    A label of length L has L*(L+1)/2 non-empty substrings plus the empty
    one, so the index is bounded by the code list, not by the data it is
    matched against.  Turning "label contains city" into an equality lets the
    match run as a hash join instead of a nested loop over every pair.
    """
    low = F.lower(F.col(label_col))
    starts = codes.select(F.col(code_col).alias("code"), F.col(ordinal_col).alias("ordinal"),
                          low.alias("_label"),
                          F.explode(F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1))))
                          .alias("_start"))
    pieces = starts.select(
        "code", "ordinal",
        F.explode(F.sequence(F.lit(0), F.greatest(F.length("_label") - F.col("_start") + 1, F.lit(0))))
        .alias("_len"), "_label", "_start")
    subs = pieces.select("code", "ordinal",
                         F.expr("substring(_label, _start, _len)").alias("piece"))
    return (subs.groupBy("piece")
            .agg(F.min(F.struct("ordinal", "code")).alias("_first"))
            .select("piece", F.col("_first.code").alias("code"),
                    F.col("_first.ordinal").alias("ordinal")))


def join_first_containing(df: DataFrame, col: str, codes: DataFrame, out_col: str,
                          how: str = "left") -> DataFrame:
    """Adds ``out_col``: the lowest-ordinal code whose label, lower-cased,
    contains ``col`` lower-cased as a plain substring (NULL when none).

    Distinct values of ``col`` are matched once against the substring index
    and the answer is joined back, so the cost grows with distinct values.
    """
    index = substring_index(codes)
    values = df.select(F.col(col).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    matched = (values.join(index, F.lower(values["_value"]) == index["piece"], "inner")
               .select("_value", F.col("code").alias(out_col)))
    return df.join(matched, df[col] == matched["_value"], how).drop("_value")
