"""Re-Pair grammar compression of token IDs, and decoding from any position.

A shard is a sequence of token IDs.  Pairs of neighbours that occur often are
replaced by new symbols, again and again, until no pair is left that saves
more than its rule costs.  Each rule's expansion length is stored, so a
decoder finds any position without expanding what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FIRST_RULE = 1 << 20  # above every token ID
#: A rule takes three numbers in the file, and each use of it saves one.
PAYING = 4


@dataclass
class Grammar:
    """``symbols`` spell the sequence; rule ``k`` is symbol ``FIRST_RULE + k``."""

    symbols: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many IDs each symbol stands for, given the lengths of the rules."""
    out = np.ones(len(symbols), np.int64)
    rules = symbols >= FIRST_RULE
    out[rules] = lengths[symbols[rules] - FIRST_RULE]
    return out


def compress(ids: np.ndarray) -> Grammar:
    """The grammar of a sequence of IDs below ``FIRST_RULE``.

    Each round counts the pairs and replaces all that occur ``PAYING`` times
    or more.  Where two of them overlap, the more frequent pair wins; the
    other waits for the next round.  A pair that once was rare stays rare, so
    later rounds only look at places beside new symbols and at waiting ones.
    """
    ids = np.array(ids, np.uint32)
    lefts, rights, lengths = [], [], np.zeros(0, np.int64)
    open_places = np.arange(max(0, len(ids) - 1))  # of pairs that may still pay
    while len(open_places):
        keys = (ids[open_places].astype(np.uint64) << np.uint64(32)) | ids[open_places + 1]
        # Counts of hashes bound the counts of pairs from above: rare ones drop out unsorted.
        slots = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int32)
        often = (np.bincount(slots, minlength=1 << 21) >= PAYING)[slots]
        places, keys = open_places[often], keys[often]
        pairs, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
        rank = np.zeros(len(pairs), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(1, len(pairs) + 1)
        often = counts[number] >= PAYING
        places, number = places[often], number[often]
        if not len(places):
            break
        chosen, lost = _without_overlap(places, rank[number])
        used = np.bincount(number[chosen], minlength=len(pairs))
        # Too few uses count for good only if no other pair was in the way.
        waiting = np.bincount(number[lost], minlength=len(pairs)) > 0
        paying = used >= PAYING
        chosen &= paying[number]
        rule = FIRST_RULE + len(lengths) + np.cumsum(paying) - 1
        a = (pairs[paying] >> np.uint64(32)).astype(np.uint32)
        b = (pairs[paying] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        spans = symbol_lengths(a, lengths) + symbol_lengths(b, lengths)
        lefts.append(a)
        rights.append(b)
        lengths = np.append(lengths, spans)

        at = places[chosen]
        ids[at] = rule[number[chosen]]
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        look = np.zeros(len(ids) + 1, bool)
        look[places[(paying | waiting)[number]]] = True
        moved = np.cumsum(keep) - 1
        look = look[:-1][keep]
        ids = ids[keep]
        new = moved[at]
        look[new] = True
        look[np.maximum(new - 1, 0)] = True
        look[-1] = False
        open_places = np.flatnonzero(look)
    none = np.zeros(0, np.uint32)
    return Grammar(ids, np.concatenate([none, *lefts]), np.concatenate([none, *rights]), lengths)


def _without_overlap(places: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs at sorted ``places`` to replace, and which lose to another pair.

    Of equal pairs in a row every other one is replaced.
    """
    beside = np.diff(places) == 1
    same = beside & (rank[1:] == rank[:-1])
    index = np.arange(len(places))
    first = np.append(True, ~same)
    even = (index - np.maximum.accumulate(np.where(first, index, 0))) % 2 == 0
    lost = np.zeros(len(places), bool)
    lost[:-1] |= beside & (rank[1:] > rank[:-1])
    lost[1:] |= beside & (rank[:-1] > rank[1:])
    return even & ~lost, lost


def expand(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """The IDs at positions ``start`` to ``end`` (exclusive) of the sequence."""
    symbols = grammar.symbols
    ends = np.cumsum(symbol_lengths(symbols, grammar.lengths))
    total = int(ends[-1]) if len(ends) else 0
    end = total if end is None else min(end, total)
    out = np.zeros(max(0, end - start), np.uint32)
    at = np.append(0, ends)[:-1] - start
    while len(symbols):
        inside = (at < len(out)) & (at + symbol_lengths(symbols, grammar.lengths) > 0)
        symbols, at = symbols[inside], at[inside]
        rules = symbols >= FIRST_RULE
        out[at[~rules]] = symbols[~rules]
        number, at = symbols[rules] - FIRST_RULE, at[rules]
        left = grammar.left[number]
        symbols = np.concatenate([left, grammar.right[number]])
        at = np.concatenate([at, at + symbol_lengths(left, grammar.lengths)])
    return out
