"""Find documents that hold passages of benchmark items, copied or edited.

Word n-grams of the items are seeds.  Where a document holds one, however common it is, the
item and the words around the seed are aligned by Smith-Waterman, which tolerates words that
were changed, added or left out.  Passages with too few of the item's words to reach the
threshold are passed over, and a passage that was aligned before is not aligned again.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_WORDS = 5
# Share of an item's words, less errors, that the best alignment must match.
LEAST_SCORE = 0.6
# Items whose seeds are held in memory at a time; more are taken in further passes.
BLOCK_ITEMS = 20_000
# Alignments that a task remembers at a time.
REMEMBERED = 100_000
WORD = re.compile(r"\w+")
LINKS = "doc_id long, item_id long, score double, first_word long, last_word long"


class Seeds:
    """The seeds of some benchmark items and where they stand in each item."""

    def __init__(self, items: list[tuple[int, str]], words: int = SEED_WORDS):
        self.words = words
        self.numbers: dict[str, int] = {}
        self.items = [(item_id, np.array([self.numbers.setdefault(w, len(self.numbers) + 1)
                                          for w in WORD.findall((text or "").lower())], np.int64))
                      for item_id, text in items]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, (_, numbers) in enumerate(self.items):
            for at, code in enumerate(self._codes(numbers).tolist()):
                self.places[code].append((item, at))
        self.codes = np.array(sorted(self.places), np.int64)
        self.lengths = sorted({min(words, len(numbers)) for _, numbers in self.items} - {0})
        self.aligned: dict[tuple[int, bytes], tuple[float, int, int]] = {}

    def _codes(self, numbers: np.ndarray) -> np.ndarray:
        """A number for each n-gram; an item shorter than a seed is one n-gram as a whole."""
        n = min(self.words, len(numbers))
        if not n:
            return numbers
        codes = np.zeros(len(numbers) - n + 1, np.uint64)
        for i in range(n):
            codes = codes * np.uint64(0x9E3779B97F4A7C15) + numbers[i:len(numbers) - n + 1 + i].astype(np.uint64)
        return codes.view(np.int64)

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the text's words (0 if in no item), and places and codes of its seeds."""
        get = self.numbers.get
        numbers = np.array([get(word, 0) for word in WORD.findall((text or "").lower())], np.int64)
        known = np.cumsum(np.concatenate(([0], numbers > 0)))
        places, seeds = [numbers[:0]], [numbers[:0]]
        for n in self.lengths:
            at = np.flatnonzero(known[n:] - known[:-n] == n)
            codes = np.zeros(len(at), np.uint64)
            for i in range(n):
                codes = codes * np.uint64(0x9E3779B97F4A7C15) + numbers[at + i].astype(np.uint64)
            codes = codes.view(np.int64)
            found = self.codes[np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)] == codes
            places.append(at[found])
            seeds.append(codes[found])
        return numbers, np.concatenate(places), np.concatenate(seeds)

    def matches(self, text: str | None, least_score: float = LEAST_SCORE) -> Iterator[tuple[int, float, int, int]]:
        """Best alignment with each item that the text shares a seed with, if it scores enough.

        An alignment that scores enough has at most `slack` errors, so it lies within `slack`
        words of where the seed places the item.  Stretches that meet are aligned as one.
        """
        numbers, at, codes = self.read(text)
        diagonals: dict[int, set[int]] = defaultdict(set)
        for place, code in zip(at.tolist(), codes.tolist()):
            for item, offset in self.places[code]:
                diagonals[item].add(place - offset)
        for item, starts in diagonals.items():
            item_id, words = self.items[item]
            slack, best = int(2 * (1 - least_score) * len(words) + 1e-9), (-1.0, 0, 0)
            stretches: list[list[int]] = []
            for start in sorted(starts):
                low, high = max(0, start - slack), start + len(words) + slack
                if stretches and low <= stretches[-1][1]:
                    stretches[-1][1] = high
                else:
                    stretches.append([low, high])
            for low, high in stretches:
                score, first, last = self._aligned(item, numbers[low:high], least_score)
                best = max(best, (score, low + first, low + last))
            if best[0] >= least_score:
                yield item_id, *best

    def _aligned(self, item: int, passage: np.ndarray, least_score: float) -> tuple[float, int, int]:
        """The alignment of an item and a passage, or a score of -1 if it cannot reach the least."""
        words = self.items[item][1]
        if np.isin(words, passage).sum() < least_score * len(words):
            return -1.0, 0, 0
        key = item, hashlib.blake2b(passage.tobytes(), digest_size=16).digest()
        if key not in self.aligned:
            if len(self.aligned) >= REMEMBERED:
                self.aligned.clear()
            self.aligned[key] = align(words, passage)
        return self.aligned[key]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman: the best local alignment as a share of the item's length.

    A matched word scores 1; a changed, added or missing one costs a half.  Returns the score
    and the passage's first and last aligned word.
    """
    gap = 0.5 * np.arange(1, len(passage) + 1)
    row, start = np.zeros(len(passage)), np.arange(len(passage))
    best = (0.0, 0, 0)
    for word in item:
        before = np.concatenate(([0.0], row[:-1]))
        before_start = np.concatenate(([0], start[:-1]))
        before_start = np.where(before > 0, before_start, np.arange(len(passage)))
        along, down = before + np.where(passage == word, 1.0, -0.5), row - 0.5
        cell, start = np.maximum(np.maximum(along, down), 0), np.where(along >= down, before_start, start)
        raised = np.maximum.accumulate(cell + gap)
        source = np.maximum.accumulate(np.where(cell + gap >= raised, np.arange(len(passage)), 0))
        row, start = raised - gap, start[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (float(row[top]), int(start[top]), top)
    return best[0] / max(1, len(item)), best[1], best[2]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a benchmark item's text, copied or edited.

    Args:
        docs: doc_id and text; other columns are ignored.
        benchmark: item_id and text.  Items without a word are never found; repeated items
            are found once.  A document must hold five words of an item in a row, or all
            words of a shorter item.
        least_score: how much of an item an alignment must match.

    Returns one row for each document and item that align: doc_id, item_id, score (0 to 1),
    first_word and last_word (positions in the document, from 0).  Null and empty texts hold
    nothing.  Items are taken in blocks of a fixed size, and each block meets all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("item_id is not null and text is not null").groupBy(
        F.col("item_id").cast("long").alias("item_id"), "text").count().drop("count")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        leaks = _leaks_of(docs, Seeds(sorted(map(tuple, chosen.collect()))), least_score)
        found = leaks if found is None else found.union(leaks)
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "first_word", "last_word")).alias("best")).select("doc_id", "item_id", "best.*")


def _leaks_of(docs: DataFrame, seeds: Seeds, least_score: float) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for match in seeds.matches(text, least_score)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "last_word"])

    return docs.mapInPandas(search, LINKS)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search the whole `documents` table for all items of the `benchmark` table."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
