"""Find runs of words that repeat with a period, and collapse them.

The longest common extensions of two places in a text come from suffix trees of the text and
of its reversal: the string depth of two leaves' lowest common ancestor, a range minimum over
the Euler tour.  Every run has a root that is the longest Lyndon word at its place, in one of
the two orders of the alphabet; such roots are extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many words and repetitions of its period.
LEAST_WORDS, LEAST_EXPONENT = 6, 4
RUN = "array<struct<start: long, length: long, period: long>>"


def suffix_tree(codes: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's suffix tree of a sequence whose last code occurs nowhere else.

    Returns the children of each node by their first code (None for a leaf) and where its edge
    starts and ends in the sequence; the root is node 0.
    """
    n = len(codes)
    children: list[dict[int, int] | None] = [{}]
    start, end, link = [0], [0], [0]
    node, edge, length, remaining = 0, 0, 0, 0
    for i, code in enumerate(codes):
        remaining += 1
        unlinked = 0
        while remaining:
            if not length:
                edge = i
            first = codes[edge]
            below = children[node]
            child = below.get(first)
            if child is None:
                below[first] = len(start)
                children.append(None)
                start.append(i)
                end.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                at = start[child]
                span = end[child] - at
                if length >= span:
                    node = child
                    edge += span
                    length -= span
                    continue
                if codes[at + length] == code:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                fork = len(start)
                below[first] = fork
                children.append({codes[at + length]: child, code: fork + 1})
                children.append(None)
                start += (at, i)
                end += (at + length, n)
                link += (0, 0)
                start[child] = at + length
                if unlinked:
                    link[unlinked] = fork
                unlinked = fork
            remaining -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - remaining + 1
    return children, start, end


def euler_tour(codes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of the tree's leaves, and how deep the tour rises before each.

    The least of these depths between two leaves is the string depth of their lowest common
    ancestor.
    """
    children, start, end = suffix_tree(codes)
    n, low = len(codes), 0
    suffixes, depths = [], []
    pending = [(0, 0)]
    while pending:
        node, above = pending.pop()
        if above < low:
            low = above
        below, depth = children[node], above + end[node] - start[node]
        if below is None:
            suffixes.append(n - depth)
            depths.append(low)
            low = n
        else:
            pending += [(below[code], depth) for code in sorted(below, reverse=True)]
    return np.array(suffixes), np.array(depths)


class Extensions:
    """Longest common extensions to the right of pairs of places, many at a time."""

    def __init__(self, codes: list[int]):
        suffixes, self.depths = euler_tour(codes)
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many codes from `one` on equal those from `other` on; the places must differ.

        Each query takes two overlapping ranges of the sparse table of minima.  Levels of the
        table are made one after the other, so memory stays in proportion to the text.
        """
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(high - low + 1)[1] - 1
        found, minima = np.zeros(len(a), np.int64), self.depths
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                minima = np.minimum(minima[:-(1 << k - 1)], minima[1 << k - 1:])
            now = level == k
            found[now] = np.minimum(minima[low[now]], minima[high[now] - (1 << k) + 1])
        return found


def _next_lower(values: list[int]) -> np.ndarray:
    """For each value the place of the next lower one, or the end."""
    found, waiting = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found)


def runs_of(codes: np.ndarray, least_words: int = LEAST_WORDS, least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """All runs of a sequence of codes from 1 up: rows of start, length and smallest period."""
    n = len(codes)
    forward = Extensions([*codes.tolist(), 0])
    backward = Extensions([*codes[::-1].tolist(), 0])
    first, second = [], []
    # A suffix's longest Lyndon prefix ends where the next lower suffix begins; with the
    # alphabet reversed, where the next higher one does.
    for ranks in (forward.rank, -forward.rank):
        following = _next_lower(ranks.tolist())[:n]
        found = np.flatnonzero((following < n) & ((following - np.arange(n)) * least_exponent <= n))
        first.append(found)
        second.append(following[found])
    one, other = np.concatenate(first), np.concatenate(second)
    period = other - one
    start = one - backward.of(n - one, n - other)
    length = other + forward.of(one, other) - start
    runs = np.stack((start, length, period), axis=1)[(length >= least_words) & (length >= least_exponent * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch may also be found with a multiple of its period.
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))] if len(runs) else runs


def repetitive_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside of which no run of four periods and six words lies, even in part.

    After a run's first period, each of its word triples stood at most a period earlier, for at
    least three periods less two words on end.  Triples that repeat in no such way are no part
    of a run.
    """
    if len(codes) < LEAST_WORDS:
        return []
    codes = codes.astype(np.uint64)
    base = codes.max() + np.uint64(1)
    triples = (codes[:-2] * base + codes[1:-1]) * base + codes[2:]
    order = np.argsort(triples, kind="stable")
    same = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    back = np.full(len(triples), len(codes))
    back[order[same + 1]] = order[same + 1] - order[same]
    near = back < len(codes)
    while True:
        edges = np.flatnonzero(np.diff(near.view(np.int8), prepend=0, append=0))
        first, last = edges[::2], edges[1::2]
        period = (last - first + 2) // 3
        left = near & (back <= np.repeat(period, last - first)[np.cumsum(near) - 1]) if len(first) else near
        if (left == near).all():
            break
        near = left
    kept = last - first >= 3
    joined: list[tuple[int, int]] = []
    for low, high in zip((first - period - 1)[kept].tolist(), (last + 3)[kept].tolist()):
        low, high = max(0, low), min(len(codes), high)
        while joined and low <= joined[-1][1]:
            before = joined.pop()
            low, high = min(low, before[0]), max(high, before[1])
        joined.append((low, high))
    return joined


def find_runs(words: list[bytes]) -> np.ndarray:
    """Runs of at least four periods and six words: rows of start, length and period, sorted.

    Suffix trees are built only of stretches that may hold a run, so other text costs little.
    """
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int64)
    found = [runs_of(codes[low:high]) + (low, 0, 0) for low, high in repetitive_stretches(codes)]
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of words in each document and keep one period of each.

    Args:
        docs: doc_id and text; other columns are ignored.  Words are what white space parts.

    Returns one row for each row of `docs`: doc_id, runs (start, length and period of each in
    words, sorted by start and period), and text, the words that are left joined by spaces.  A
    word goes if a run holds it after the run's first period.  A null text counts as empty.
    """
    @F.pandas_udf(f"runs {RUN}, text string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = find_runs(words).tolist()
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["runs", "text"])

    return docs.select("doc_id", collapse("text").alias("_found")).select("doc_id", "_found.*")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repetitions, and digests.

    The run with the greatest length for its period comes first; ties go to the smaller start,
    then to the smaller period.  Without a run its four columns are null.  runs_sha256 digests
    a line `start,length,period` for each run, collapsed_sha256 the collapsed text.
    """
    # Quotients of whole numbers below 2 ** 26 are equal as doubles only if they are equal.
    top = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("start"), (-run["period"]).alias("period"),
        run["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        run["start"].cast("string"), F.lit(","), run["length"].cast("string"), F.lit(","), run["period"].cast("string"),
        F.lit("\n"))), "")
    return collapse_runs(docs).select("doc_id", "runs", "text", top.alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("-(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
