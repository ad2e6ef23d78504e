"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most `distance` bits agree in two of `distance + 2` blocks
of bits, so only fingerprints that share two blocks are compared.  Among those, distances to
a set of reference fingerprints are computed once; a pair whose distances to any reference
differ by more than `distance` is discarded, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components, merge_labels
from tillroll.llm.tables import in_cells, whole_groups, written

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
# Fixed, evenly spread fingerprints from which distances are measured.
REFERENCES = np.array([xxh64_intdigest(bytes([i]), SEED) for i in range(8)], np.uint64)
# Fingerprints that one task compares with each other at a time.
GROUP_ROWS = 4000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    A bit is 1 if it is 1 in the hashes of over half of the text's shingles, repeats
    included.  A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    split = (text or "").encode("utf-8", "replace").lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = list(accumulate(len(word) + 1 for word in split))
    starts = [0, *ends[:-1]]
    last = min(words, len(split)) - 1
    hashes = np.array([xxh64_intdigest(joined[start:end - 1], SEED) for start, end in zip(starts, ends[last:])], ">u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a long) of every document."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, words) for text in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), of("text").alias("fingerprint"))


def link_groups(group: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Rows that link within their group, each with another row of its connected part.

    Enough to connect what is connected, and never more than one link for each row.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order].T.copy()
    label = np.arange(len(prints))
    end = np.searchsorted(group, group, "right")
    left, step = np.arange(len(prints)), 1
    while True:
        left = left[left + step < end[left]]
        # Sorted by the first distance, so rows farther on are no nearer.
        left = left[table[0, left + step] - table[0, left] <= distance]
        if not left.size:
            break
        one = left
        for distances in table[1:]:
            one = one[np.abs(distances[one + step] - distances[one]) <= distance]
        one = one[np.bitwise_count(prints[one] ^ prints[one + step]) <= distance]
        merge_labels(label, one, one + step)
        step += 1
    linked = np.flatnonzero(label != np.arange(len(label)))
    return order[linked], order[label[linked]]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links that connect all fingerprints within `distance` bits: (one, other) doc_ids.

    Args:
        prints: doc_id and fingerprint, each fingerprint once.
    """
    blocks = distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]

    def block(i: int):
        return F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND((1 << (cuts[i + 1] - cuts[i])) - 1)

    keys = [F.xxhash64(F.lit(i), F.lit(j), block(i), block(j)) for i, j in combinations(range(blocks), 2)]
    rows = prints.select("doc_id", "fingerprint", F.explode(F.array(*keys)).alias("key"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "cell"]):
            group = np.cumsum((rows[["key", "cell"]].diff() != 0).any(axis=1))
            one, other = link_groups(group.to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), distance)
            ids = rows["doc_id"].to_numpy()
            yield pd.DataFrame({"one": ids[one], "other": ids[other]})

    return (
        in_cells(rows, "key", "fingerprint", GROUP_ROWS).repartition("key", "cell")
        .sortWithinPartitions("key", "cell").mapInPandas(link, "one long, other long")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Args:
        docs: doc_id (unique whole numbers) and text; other columns are ignored.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    that links lead to, which may be the document's own.  Null, empty and blank texts have
    fingerprint 0 and link like others.  Equal fingerprints are compared once, so copies cost
    no comparisons.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    components = connected_components(near_links(distinct, distance))
    groups = distinct.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the whole `documents` table by SimHash."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
