"""Rank documents for each query text by their words: exact top results over all documents.

A document is reduced to the words that occur in some query, most frequent first.  A task keeps
its documents in a tree in which equal beginnings of these word lists share a path.  Each
subtree knows how often each word occurs at most in one of its documents, and the least length
factor, which bounds every score below it.  The search goes down the tree and leaves out, for
each query, the subtrees that cannot reach the query's best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import written
from tillroll.operators.core import top_k_per_group

TOP = 50
# ASCII letters and digits and all other characters make up words; A-Z is lowered.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Queries whose words one task knows at a time, and those it searches for together.
BLOCK_QUERIES, TOGETHER = 50_000, 256
LEAF_DOCUMENTS = 64
VECTORS = "doc_id long, n long, words array<int>, counts array<int>"


def words_of(text: str | None) -> list[bytes]:
    """Stretches of letters, digits and characters outside of ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def word_weight(documents: int, having: int) -> int:
    """The weight of a word that `having` of the documents hold: rare words weigh more."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def saturated(count: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a word adds for its weight: more for more occurrences, less in longer documents."""
    return 1_000_000_000 * count // (1000 * count + 20 * length_factor)


@dataclass
class Node:
    """Documents `first` to `last` of a tree, with bounds: `most` occurrences of each of `words`."""

    first: int
    last: int
    words: np.ndarray
    most: np.ndarray
    least_factor: int
    children: list[Node] = field(default_factory=list)


class DocumentTree:
    """Documents as lists of words from frequent to rare, in a tree of shared beginnings.

    Args:
        doc_ids: one for each document.
        factors: length factors of the documents.
        sizes: how many distinct words each has; `words` (ranks, the most frequent word first)
            and `counts` hold those of all documents one after the other, sorted in each.
    """

    def __init__(self, doc_ids: np.ndarray, factors: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray):
        ends = np.cumsum(sizes)
        begins = ends - sizes
        keys = [words[end - size:end].astype(">u4").tobytes() for size, end in zip(sizes.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        self.paths = [keys[i] for i in order.tolist()]
        self.doc_ids, self.factors, sizes = doc_ids[order], factors[order], sizes[order]
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        taken = np.arange(self.starts[-1]) + np.repeat(begins[order] - self.starts[:-1], sizes)
        self.words, self.counts = words[taken], counts[taken]
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        self.root = self._node(0, len(sizes), 0)

    def _node(self, first: int, last: int, depth: int) -> Node:
        """The subtree of the sorted documents `first` to `last`, which share `depth` words."""
        least = int(self.factors[first:last].min(initial=1 << 62))
        if last - first <= LEAF_DOCUMENTS:
            at = slice(self.starts[first], self.starts[last])
            return Node(first, last, *_most(self.words[at], self.counts[at]), least)
        low, high = self.paths[first], self.paths[last - 1]
        while len(low) > 4 * depth and low[4 * depth:4 * depth + 4] == high[4 * depth:4 * depth + 4]:
            depth += 1
        cuts, at = [first], first
        while at < last:
            step = self.paths[at][4 * depth:4 * depth + 4]
            at = self._end(at, last, depth, step)
            # Small branches beside each other share a leaf.
            if at == last or at - cuts[-1] > LEAF_DOCUMENTS // 2:
                cuts.append(at)
        if len(cuts) == 2:
            cuts = [*range(first, last, LEAF_DOCUMENTS), last]
        children = [self._node(a, b, depth) for a, b in zip(cuts, cuts[1:])]
        words, most = _most(np.concatenate([c.words for c in children]), np.concatenate([c.most for c in children]))
        return Node(first, last, words, most, least, children)

    def _end(self, first: int, last: int, depth: int, step: bytes) -> int:
        """Where the documents end that go on from `first` by the same word."""
        low, high = first + 1, last
        while low < high:
            middle = (low + high) // 2
            if self.paths[middle][4 * depth:4 * depth + 4] == step:
                low = middle + 1
            else:
                high = middle
        return low


def _most(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct word with its greatest count."""
    if not len(words):
        return words, counts
    order = np.argsort(words, kind="stable")
    words, counts = words[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    return words[first], np.maximum.reduceat(counts, first)


class Search:
    """The best documents of some queries over any number of trees.

    Args:
        weights: of each query's words, a row for each word of these queries.
        rows: row of each word rank in `weights`, -1 for words of none of these queries.
    """

    def __init__(self, weights: np.ndarray, rows: np.ndarray, top: int):
        self.weights, self.rows, self.top = weights, rows, top
        n = weights.shape[1]
        self.scores = [np.empty(0, np.int64)] * n
        self.doc_ids = [np.empty(0, np.int64)] * n
        # Scores are whole numbers below 2 ** 53, so doubles add them exactly in any order.
        self.least = np.ones(n)

    def bounds(self, node: Node, queries: np.ndarray) -> np.ndarray:
        """What no document of a subtree can score more than, for each query."""
        rows = self.rows[node.words]
        known = rows >= 0
        return saturated(node.most[known], np.int64(node.least_factor)).astype(float) @ self.weights[np.ix_(rows[known], queries)]

    def visit(self, tree: DocumentTree) -> None:
        """Go through a tree depth first, the most promising branch first."""
        everything = np.arange(len(self.least))
        pending = [(tree.root, everything, self.bounds(tree.root, everything))]
        while pending:
            node, queries, bounds = pending.pop()
            open_ = bounds >= self.least[queries]
            if not open_.any():
                continue
            queries = queries[open_]
            if node.children:
                below = [(child, queries, self.bounds(child, queries)) for child in node.children]
                pending += sorted(below, key=lambda branch: branch[2].sum())
            else:
                self._score(tree, node, queries)

    def _score(self, tree: DocumentTree, leaf: Node, queries: np.ndarray) -> None:
        """Score the documents of a leaf and keep those among the best of a query."""
        at = slice(tree.starts[leaf.first], tree.starts[leaf.last])
        rows, document = self.rows[tree.words[at]], tree.document[at]
        known = rows >= 0
        used, column = np.unique(rows[known], return_inverse=True)
        parts = np.zeros((leaf.last - leaf.first, len(used)))
        parts[document[known] - leaf.first, column] = saturated(tree.counts[at][known], tree.factors[document[known]])
        scores = parts @ self.weights[np.ix_(used, queries)]
        doc_ids = tree.doc_ids[leaf.first:leaf.last]
        for i in np.flatnonzero(scores.max(axis=0) >= self.least[queries]).tolist():
            query, reached = queries[i], scores[:, i] >= self.least[queries[i]]
            found = np.concatenate((self.scores[query], scores[reached, i].astype(np.int64)))
            ids = np.concatenate((self.doc_ids[query], doc_ids[reached]))
            best = np.lexsort((ids, -found))[:self.top]
            self.scores[query], self.doc_ids[query] = found[best], ids[best]
            if len(best) == self.top:
                self.least[query] = found[best[-1]]


def restricted_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of words, and how often it holds each word of a vocabulary."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                counts = Counter(words)
                held = [(vocabulary[word], counts[word]) for word in counts.keys() & vocabulary.keys()]
                rows.append((doc_id, len(words), [word for word, _ in held], [count for _, count in held]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "words", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(describe, VECTORS)


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The best documents for each query, by the words they share.

    Args:
        docs: doc_id and text; other columns are ignored.
        queries: item_id and text.  Rows with the same item_id are one query with all their
            words.  A query without a word, or without a document that shares one, has no result.
        top: how many documents of each query are returned.

    A document scores, for each distinct word it shares, the word's weight times a share that
    rises with the number of occurrences and falls with the document's length.  Returns
    item_id, rank (from 1), doc_id and score, equal scores by ascending doc_id.  Queries are
    taken in blocks of a fixed size, and each block meets all documents.
    """
    ids = queries.schema["item_id"].dataType.simpleString()
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        texts: dict[object, set[bytes]] = {}
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            texts.setdefault(item_id, set()).update(words_of(text))
        best = _search_block(docs, {item_id: words for item_id, words in texts.items() if words}, ids, top)
        found = best if found is None else found.union(best)
    # Every task has its own best; they are merged in two steps, so that no task gets all of a query's.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    merged = top_k_per_group(found.withColumn("part", part), ["item_id", "part"], order, top, "rank")
    return top_k_per_group(merged, ["item_id"], order, top, "rank").select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: dict[object, set[bytes]], ids: str, top: int) -> DataFrame:
    known = sorted(set().union(*queries.values()))
    vectors = written(restricted_vectors(docs, {word: i for i, word in enumerate(known)}), "vectors")
    documents, length = vectors.agg(F.count_if(F.expr("n > 0")), F.sum("n")).first()
    having = np.zeros(len(known), np.int64)
    for word, count in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        having[word] = count
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(-having, kind="stable")] = np.arange(len(known))
    weight = np.array([word_weight(documents, count) for count in having.tolist()], float)
    numbers = {word: i for i, word in enumerate(known)}
    chosen = [(item_id, np.array([numbers[word] for word in words])) for item_id, words in queries.items()]

    def searches() -> list[Search]:
        made = []
        for i in range(0, len(chosen), TOGETHER):
            group = [words for _, words in chosen[i:i + TOGETHER]]
            used, row = np.unique(np.concatenate(group), return_inverse=True)
            weights, rows = np.zeros((len(used), len(group))), np.full(len(known), -1)
            weights[row, np.repeat(np.arange(len(group)), list(map(len, group)))] = weight[used[row]]
            rows[rank[used]] = np.arange(len(used))
            made.append(Search(weights, rows, top))
        return made

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        started = searches()
        for batch in batches:
            sizes = batch["words"].map(len).to_numpy(np.int64)
            if not sizes.sum():
                continue
            words = rank[np.concatenate(batch["words"].to_list())]
            order = np.lexsort((words, np.repeat(np.arange(len(sizes)), sizes)))
            factors = np.array([50 + 50 * n * documents // length for n in batch["n"].tolist()], np.int64)
            tree = DocumentTree(batch["doc_id"].to_numpy(), factors, sizes, words[order],
                                np.concatenate(batch["counts"].to_list())[order].astype(np.int64))
            for one in started:
                one.visit(tree)
        for i, one in enumerate(started):
            for (item_id, _), doc_ids, scores in zip(chosen[i * TOGETHER:], one.doc_ids, one.scores):
                yield pd.DataFrame({"item_id": item_id, "doc_id": doc_ids, "score": scores})

    return vectors.where("size(words) > 0").mapInPandas(search, f"item_id {ids}, doc_id long, score long")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The best 50 of all `documents` for each item of the `benchmark` table."""
    return search_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
