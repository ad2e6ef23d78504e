"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters for the plan, and there are at most as many
lengths as tokens in a sequence.  So the plan is made from that small histogram, whatever the
size of the corpus, and Spark then gives every piece its place:

1. Linear grouping: large lengths are sorted and cut into groups of equal cardinality; each
   length is rounded up to the largest of its group, which leaves few sizes.
2. The best mix of configurations of these few sizes is a linear program, solved by column
   generation.  Its amounts are rounded down.
3. Actual lengths take the places of the rounded ones.
4. The large pieces left over and all small ones go, longest first, where they fit best.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import written

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How the tokenizer splits a text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, in the faster of the two libraries.

    Such a file writes bytes as characters: printable ones stand for themselves, the others
    for the characters from 256 up, in order.  Ids are in the order of merges.  Added tokens,
    such as the end of a text, are no part of it; see `added_tokens`.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"] for token in tokenizer["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {bytes(byte_of[c] for c in token): n
             for token, n in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """Tokens that a tokenizer file adds to its vocabulary, and their ids.

    They are found in a text before it is split into words.  Their flags for white space and
    whole words are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class TokenIds(dict):
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The tokenizer never merges across a single space between two words, so the ids of ` word`
    are looked up once and kept; `most` bounds how many are kept.
    """

    def __init__(self, tokenizer_file: str, most: int = 500_000):
        self.encoding = byte_level_encoding(tokenizer_file)
        self.added = {token: array("I", [n]).tobytes() for token, n in added_tokens(tokenizer_file).items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.borders = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None
        self.most = most

    def __missing__(self, word: str) -> bytes:
        ids = self._look_up(" " + word)
        if len(word) < 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids

    def _look_up(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if self.borders and self.borders.search(text):
            return b"".join(self.added.get(part) or self._encode_words(part) for part in self.borders.split(text))
        return self._encode_words(text)

    def _encode_words(self, text: str) -> bytes:
        if "  " in text or text[-1:] == " ":
            return self._look_up(text)
        first, *words = text.split(" ")
        if not first and words:
            return b"".join(map(self.__getitem__, words))
        return self._look_up(first) + b"".join(map(self.__getitem__, words))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents, end each with id 0 and cut those longer than `capacity`.

    The pieces of a cut document are `capacity` long, but for the first, which may be shorter.
    Returns doc_id, piece, start, length and the CRC-32 of the ids.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenIds(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.encode(text or "") + bytes(4)
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable multiset of sizes that fits: an unbounded knapsack."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    sizes_up, prices_up = sizes[order], prices[order]
    for room in range(sizes_up[0], capacity + 1):
        n = np.searchsorted(sizes_up, room, "right")
        worth = value[room - sizes_up[:n]] + prices_up[:n]
        best = int(worth.argmax())
        value[room], last[room] = value[room - 1], -2
        if worth[best] > value[room]:
            value[room], last[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            pattern[order[last[room]]] += 1
            room -= sizes_up[last[room]]
    return pattern, value[capacity]


def configurations(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of the given sizes and how often each is used, rounded down.

    Starts from patterns of one size each and swaps in the most valuable pattern, at the
    current prices of the sizes, as long as one is worth more than a sequence.
    """
    if not len(sizes):
        return []
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(30 * len(sizes)):
        inverse = np.linalg.inv(basis)
        pattern, value = _best_pattern(sizes, inverse.sum(0), capacity)
        if value <= 1 + 1e-6:
            break
        amounts, direction = inverse @ demands, inverse @ pattern
        ratios = np.full(len(sizes), np.inf)
        np.divide(amounts, direction, out=ratios, where=direction > 1e-9)
        basis[:, ratios.argmin()] = pattern
    amounts = np.floor(np.linalg.solve(basis, demands) + 1e-6).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(amounts) if n > 0]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = 32,
                   small: int = 16, planned_share: float = 0.5) -> list[tuple[tuple, int]]:
    """Plan sequences for `counts` pieces of each length.

    Args:
        groups: how many sizes the large lengths are rounded up to.
        small: lengths up to `capacity / small` are left to the last step.
        planned_share: the part of the configurations that is used.  The pieces of the others
            and the smallest of each configuration join the last step, which fills with them
            the gaps that rounding leaves.

    Returns ((length, how many), ...) as the content of a sequence, and how many such
    sequences there are.  The plan's size depends on `capacity` and `groups` alone.
    """
    large = sorted(((n, c) for n, c in counts.items() if n > capacity // small), reverse=True)
    total = sum(c for _, c in large)
    members: list[list[list[int]]] = []
    room = 0
    for length, count in large:
        while count:
            if not room:
                members.append([])
                room = -(-total // groups)
            taken = min(count, room)
            members[-1].append([length, taken])
            count, room = count - taken, room - taken
    merged: dict[int, list[list[int]]] = {}
    for group in members:
        merged.setdefault(group[0][0], []).extend(group)
    sizes = np.array(list(merged), int)
    waiting = [group[::-1] for group in merged.values()]
    demands = np.array([sum(c for _, c in group) for group in waiting], float)

    planned: list[tuple[tuple, int]] = []
    for pattern, times in configurations(sizes, demands, capacity):
        made = [((), int(times * planned_share))]
        largest_first = np.repeat(np.arange(len(sizes)), pattern)
        for size in largest_first[:max(1, len(largest_first) - 1)]:
            filled = []
            for content, n in made:
                while n and waiting[size]:
                    length, count = waiting[size][-1]
                    taken = min(n, count)
                    filled.append((content + ((length, 1),), taken))
                    n -= taken
                    waiting[size][-1][1] -= taken
                    if taken == count:
                        waiting[size].pop()
                if n:
                    filled.append((content, n))
            made = filled
        planned += made

    rest = {n: c for n, c in counts.items() if n <= capacity // small}
    for group in waiting:
        for length, count in group:
            rest[length] = rest.get(length, 0) + count
    return _best_fit(planned, rest, capacity)


def _best_fit(planned: list[tuple[tuple, int]], rest: dict[int, int], capacity: int) -> list[tuple[tuple, int]]:
    """Put the rest, longest first, into the fullest sequences that still have room."""
    by_gap: dict[int, list[tuple[tuple, int]]] = {}
    gaps: list[int] = []

    def put(content: tuple, n: int) -> None:
        gap = capacity - sum(length * count for length, count in content)
        if gap not in by_gap:
            by_gap[gap] = []
            insort(gaps, gap)
        by_gap[gap].append((content, n))

    for content, n in planned:
        put(content, n)
    for length, count in sorted(rest.items(), reverse=True):
        while count:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                content, n = by_gap[gap].pop()
                if not by_gap[gap]:
                    del by_gap[gap], gaps[at]
            else:
                gap, content, n = capacity, (), -(-count // (capacity // length))
            each = gap // length
            full = min(n, count // each)
            if full:
                put(content + ((length, each),), full)
            elif count:
                full = 1
                put(content + ((length, count),), 1)
            count -= min(count, full * each)
            if n > full and (content or gap < capacity):
                put(content, n - full)
    return [entry for entries in by_gap.values() for entry in entries]


def _places(plan: list[tuple[tuple, int]]) -> pd.DataFrame:
    """For runs of equally long pieces, by rank, the first sequence and the offset in each."""
    ranks: dict[int, int] = {}
    sequence, rows = 0, []
    for content, times in plan:
        offset = 0
        for length, each in content:
            first = ranks.get(length, 0)
            rows.append((length, first, sequence, each, offset))
            ranks[length] = first + times * each
            offset += length * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = 32) -> DataFrame:
    """Give every piece a sequence and its place there.

    Args:
        pieces: doc_id, piece and length (1 to `capacity`), and any other columns but
            sequence_id and offset.  Read several times, so pass a written table.

    Returns the pieces with sequence_id and offset; sequences have no gaps.  Equally long
    pieces are numbered in parts (by a hash), so a very frequent length is split, and the
    parts' counts give the offsets of the numbers.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity, groups))
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(256)).alias("_part")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = pieces.groupBy("length", part).count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        pieces.withColumn("_part", part).withColumn("_rank", F.row_number().over(within) - 1)
        .join(earlier, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_earlier"))
    )
    far = 1 << 44
    keys = places["length"].to_numpy() * far + places["first"].to_numpy()
    first, sequence, each, offset = (places[c].to_numpy() for c in ("first", "sequence", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * far + rank.to_numpy(), "right") - 1
        along = rank.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + along // each[at],
                             "offset": offset[at] + along % each[at] * length.to_numpy()})

    columns = pieces.columns
    return ranked.withColumn("_place", place("length", "_rank")).select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack documents into sequences of at most `capacity` tokens.

    Args:
        docs: doc_id (unique) and text; other columns are ignored.  A null text is empty and
            holds only the closing id 0.

    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and offset.  An
    empty table gives an empty result.
    """
    return pack(written(tokenized_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def pack_all_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the whole `documents` table.

    The tokenizer is `byte_bpe_50k.json` in the folder that the environment variable
    TOKENIZER_DIR names, unless another byte-level BPE file is given.
    """
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
