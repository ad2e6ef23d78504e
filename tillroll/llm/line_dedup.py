"""Remove lines that nearly repeat an earlier line: an exact set-similarity join.

A line is the set of its words; two lines match if the sets' Jaccard similarity reaches a
threshold.  Each line's words are ordered from rare to common over the whole corpus.  Matching
lines then share two neighbouring words near the beginning of this order (the prefix), so only
lines that do are compared, and of those only the ones whose sizes and bits still allow a match.  Every comparison is made on the words themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillroll.llm.tables import in_cells, whole_groups, written

THRESHOLD = 0.8
# Words are counted by a hash of this many values, whatever the size of the corpus.
RARITY_BITS = 20
# Text and lines that are split into words at a time.
CHUNK_CHARS, CHUNK_LINES = 1 << 18, 1 << 12
GROUP_ROWS = 2000
# Prefix keys that a task looks through at a time, and about how many one part of them has.
CHUNK_KEYS, PART_KEYS = 1 << 20, 1 << 18
# Lines whose keys and digests are dealt out together.
BLOCK_LINES = 1 << 15
# Slots of one of Spark's bitmaps, and most slots that tell which lines to read again.
BITMAP_SLOTS, MOST_SLOTS = 1 << 15, 1 << 27
# Bits that tell how many words two lines differ in, at least.
BITS = 256
# One prefix key of a line, and one line, as they go through the shuffle.  `few` are the line's bits folded to 64.
KEY = np.dtype([("key", "<u4"), ("size", "<u2"), ("digest", "<i8"), ("few", "<u8")])
LINE = np.dtype([("doc_id", "<i8"), ("line", "<i4"), ("size", "<i4"), ("digest", "<i8"), ("check", "<i8"), ("bits", "<u8", BITS // 64)])
# A copy has a place alone; the first of its copies has a digest, size and bits besides; a group has lines by their digest.
FOUND = "doc_id long, line int, digest long, size int, bits binary, group long"
# White space and control characters part words; A-Z is lowered, and line breaks stay.
WORD_BYTES = bytes(32 if b <= 32 and b != 10 else b + 32 if 65 <= b <= 90 else b for b in range(256))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.multiply.accumulate(np.full(n, factor, np.uint64)) for factor in (base, pow(base, -1, 1 << 64)))


def normalised(text: str) -> bytes:
    """A text in which spaces and line breaks alone part words, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES)


def word_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of normalised lines, and the line of each.

    A word's hash is a polynomial of its bytes, taken from running sums over all bytes.
    """
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    powers, inverses = _powers(1 << max(19, len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers[:len(data)], dtype=np.uint64)))
    bounds = np.flatnonzero(np.diff((data > 32).view(np.int8), prepend=0))
    starts, ends = bounds[::2], bounds[1::2]
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32), np.cumsum(data == 10)[starts]


def prefix_pairs(size: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """How many neighbouring pairs of a line's rarest words must be looked at to find every match.

    A word that only this line has breaks at most two of its pairs, and one that only the other
    has breaks one.  For lines that match, these are `2 * (1 - threshold) * size` at most.
    """
    return np.minimum(size - 1, np.floor(2 * (1 - threshold) * size + 1e-9).astype(np.int64) + 1)


def ordered_words(lines: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct words, from rare to common, and the line of each.

    A word is a number of 52 bits, rarity before hash, so that numbers sort by rarity.
    """
    words, line = word_hashes(lines)
    common = rarity[words >> np.uint64(64 - RARITY_BITS)].astype(np.uint64)
    keys = np.sort(line.astype(np.uint64) << np.uint64(52) | common << np.uint64(44) | words >> np.uint64(20))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys & np.uint64((1 << 52) - 1), (keys >> np.uint64(52)).astype(np.int64)


def parity_bits(words: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each line, whose words begin at `start`, 256 bits: the parity of the words at each.

    Every word that only one of two lines has changes one bit, so lines differ in at least as
    many words as bits.
    """
    bit = words.astype(np.uint64) & np.uint64(BITS - 1)
    lane, flag = bit >> np.uint64(6), np.uint64(1) << (bit & np.uint64(63))
    return np.stack([np.bitwise_xor.reduceat(np.where(lane == i, flag, np.uint64(0)), start) for i in range(BITS // 64)], axis=1)


def _chunks(rows: Iterable[tuple[int, str, Iterable[int] | None]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Words of the lines of some documents at a time, with their doc_ids and line numbers.

    Each row is a doc_id, a text, and the numbers of the lines to take (None: all).  Lines
    without a word are left out.
    """
    ids, numbers, lines, chars = [], [], [], 0
    for doc_id, text, wanted in rows:
        split = normalised(text).split(b"\n")
        for number in range(len(split)) if wanted is None else wanted:
            line = b" ".join(split[number].split())
            if not line:
                continue
            ids.append(doc_id)
            numbers.append(number)
            lines.append(line)
            chars += len(line)
            if chars > CHUNK_CHARS or len(lines) == CHUNK_LINES:
                yield np.array(ids, np.int64), np.array(numbers, np.int32), lines
                ids, numbers, lines, chars = [], [], [], 0
    if lines:
        yield np.array(ids, np.int64), np.array(numbers, np.int32), lines


def _whole(batch: pa.RecordBatch) -> Iterator[tuple[int, str, None]]:
    return ((doc_id, text.as_py(), None) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]))


def word_counts(docs: DataFrame) -> np.ndarray:
    """How common words are over all documents: their number by hash."""
    def add_words(total: np.ndarray, texts: list[bytes]) -> None:
        words, _ = word_hashes(texts)
        np.add.at(total, (words >> np.uint64(64 - RARITY_BITS)).astype(np.int64), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        waiting, chars = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(normalised(text.as_py()))
                chars += len(waiting[-1])
                if chars > CHUNK_CHARS:
                    add_words(total, waiting)
                    waiting, chars = [], 0
        add_words(total, waiting)
        slots = total.reshape(256, -1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(256), pa.int32()), "counts": pa.array(list(slots))})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": frame["part"][:1], "counts": [np.sum(frame["counts"].to_list(), axis=0)]})

    parts = docs.select("text").mapInArrow(count, "part int, counts array<long>")
    total = np.zeros((256, (1 << RARITY_BITS) // 256), np.int64)
    for row in parts.groupBy("part").applyInPandas(add, parts.schema).collect():
        total[row["part"]] = row["counts"]
    return total.ravel()


def _packed(part: np.ndarray, rows: np.ndarray, of_keys: bool) -> pa.RecordBatch:
    """One row for each part, with all rows of the part as bytes."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    start = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    offsets = (np.append(start, len(rows)) * rows.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(rows[order])])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(start), of_keys)), pa.array(part[start].astype(np.int32)), data], ["of_keys", "part", "rows"])


def _parts(docs: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """Every line with a word, in parts by its digest, and its prefix keys, in parts by the key."""
    rarity = np.ceil(4 * np.log2(counts + 1)).astype(np.uint8)
    n_parts = 1 + int(2 * (1 - threshold) * counts.sum()) // PART_KEYS

    def describe(ids: np.ndarray, numbers: np.ndarray, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, line = ordered_words(lines, rarity)
        start = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
        size = np.diff(np.append(start, len(line)))
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, lines)), np.int64)
        rows = np.empty(len(lines), LINE)
        for name, column in (("doc_id", ids), ("line", numbers), ("size", size), ("digest", digests[::2]),
                             ("check", digests[1::2]), ("bits", parity_bits(words, start))):
            rows[name] = column
        pairs = prefix_pairs(size, threshold)
        first = np.flatnonzero(np.arange(len(line)) - np.repeat(start, size) < np.repeat(pairs, size))
        keys = (words[first] * np.uint64(0x9E3779B97F4A7C15) ^ words[first + 1]) * np.uint64(0xBF58476D1CE4E5B9)
        return rows, keys ^ keys >> np.uint64(32), pairs

    def deal(block: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows, keys, pairs = map(np.concatenate, zip(*block))
        yield _packed(rows["digest"].view(np.uint64) % np.uint64(n_parts), rows, False)
        # A line that a block holds many times gives its keys once.
        once = np.zeros(len(rows), bool)
        once[np.unique(rows["digest"], return_index=True)[1]] = True
        line = np.repeat(np.arange(len(rows)), pairs)
        wanted = once[line]
        line, keys = line[wanted], keys[wanted]
        if len(keys):
            entries = np.empty(len(keys), KEY)
            entries["key"] = keys & np.uint64(0xFFFFFFFF)
            entries["size"] = np.minimum(rows["size"], 0xFFFF)[line]
            entries["digest"] = rows["digest"][line]
            entries["few"] = np.bitwise_xor.reduce(rows["bits"], axis=1)[line]
            yield _packed((keys >> np.uint64(32)) % np.uint64(n_parts), entries, True)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n = [], 0
        for chunk in _chunks(row for batch in batches for row in _whole(batch)):
            block.append(describe(*chunk))
            n += len(chunk[2])
            if n >= BLOCK_LINES:
                yield from deal(block)
                block, n = [], 0
        if block:
            yield from deal(block)

    return docs.mapInArrow(split, "of_keys boolean, part int, rows binary")


def _found(**columns: np.ndarray) -> pa.RecordBatch:
    """Rows of `FOUND`; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    types = {"doc_id": pa.int64(), "line": pa.int32(), "digest": pa.int64(), "size": pa.int32(), "bits": pa.binary(), "group": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in types.items()], list(types))


def first_lines(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Of all lines of a part, the first of each text, and the places of its copies.

    A task remembers one row for each distinct line.
    """
    firsts = np.empty(0, LINE)
    for rows in _joined(blocks, CHUNK_KEYS // 4):
        rows = np.concatenate((firsts, rows))
        rows = rows[np.lexsort((rows["line"], rows["doc_id"], rows["check"], rows["digest"]))]
        first = np.concatenate(([True], (rows["digest"][1:] != rows["digest"][:-1]) | (rows["check"][1:] != rows["check"][:-1])))
        firsts = rows[first]
        own = firsts[np.cumsum(first) - 1]
        copies = rows[(rows["doc_id"] != own["doc_id"]) | (rows["line"] != own["line"])]
        yield _found(doc_id=copies["doc_id"], line=copies["line"])
    yield _found(**{name: firsts[name] for name in ("doc_id", "line", "digest", "size")}, bits=[bits.tobytes() for bits in firsts["bits"]])


def _joined(blocks: Iterable[np.ndarray], least: int) -> Iterator[np.ndarray]:
    """Small arrays put together until they have `least` rows."""
    waiting, n = [], 0
    for block in blocks:
        waiting.append(block)
        n += len(block)
        if n >= least:
            yield np.concatenate(waiting)
            waiting, n = [], 0
    if waiting:
        yield np.concatenate(waiting)


def key_groups(blocks: Iterable[np.ndarray], threshold: float = THRESHOLD) -> Iterator[pa.RecordBatch]:
    """Of all prefix keys of a part, groups of lines that share one and may match.

    Lines of a key that more than `GROUP_ROWS` of them have are passed on as they are, to be
    compared in cells; a task does not keep them.
    """
    def columns(block: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in (
            block["key"].astype(np.int64), block["digest"], block["size"].astype(np.int64), block["few"].view(np.int64))],
            ["key", "digest", "size", "few"])

    kept, crowded = np.empty((4, 0), np.int64), np.empty(0, np.int64)
    for batch in shared_keys(map(columns, map(np.ascontiguousarray, blocks))):
        rows = np.concatenate((kept, np.stack([column.to_numpy() for column in batch.columns])), axis=1)
        rows = rows[:, np.lexsort((rows[1], rows[2], rows[0]))]
        rows = rows[:, np.concatenate(([True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))] if rows.size else rows
        keys, n = np.unique(rows[0], return_counts=True)
        crowded = np.union1d(crowded, keys[n > GROUP_ROWS])
        many = np.isin(rows[0], crowded)
        yield _found(digest=rows[1, many], group=rows[0, many])
        kept = rows[:, ~many]
    keys, digests, sizes, few = kept
    near = may_match(keys, sizes, few.view(np.uint64)[:, None], threshold)
    keys, digests = keys[near], digests[near]
    if len(keys):
        # Keys that the same lines share are one group: comparing these lines once is enough.
        start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        mixed = digests.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        group = np.repeat(np.bitwise_xor.reduceat(mixed, start), np.diff(np.append(start, len(keys)))).view(np.int64)
        yield _found(digest=digests, group=group)


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows of (key, digest, ...) with all of a key in one task, those whose key has other digests.

    A task remembers one row for each distinct key, so a key with any number of rows takes no
    more memory than others.
    """
    seen, given, names = None, np.empty(0, bool), []
    for names, rows in _large(batches):
        rows = rows if seen is None else np.concatenate((seen, rows), axis=1)
        order = np.argsort(rows[0], kind="stable")
        rows, given = rows[:, order], np.concatenate((given, np.zeros(len(order) - len(given), bool)))[order]
        start = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
        other = rows[1] != np.repeat(rows[1, start], np.diff(np.append(start, len(order))))
        several = np.logical_or.reduceat(other, start)
        other[start[several & ~given[start]]] = True
        seen, given = rows[:, start], given[start] | several
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows[:, other]], names)


def _large(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray]]:
    """The names and columns of many small batches at a time."""
    waiting, n, names = [], 0, []
    for batch in batches:
        names = batch.schema.names
        waiting.append(np.stack([column.to_numpy() for column in batch.columns]))
        n += batch.num_rows
        if n >= CHUNK_KEYS:
            yield names, np.concatenate(waiting, axis=1)
            waiting, n = [], 0
    if n:
        yield names, np.concatenate(waiting, axis=1)


def place_slots(doc_ids: Column | np.ndarray, lines: Column | np.ndarray, n: int) -> Column | np.ndarray:
    """A number below `n` for every line; few lines share one if `n` is large."""
    if isinstance(doc_ids, Column):
        return F.pmod(F.pmod(doc_ids, F.lit(n)) * 31 + lines, F.lit(n))
    return (doc_ids % n * 31 + lines) % n


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at `places`, and of a few others.

    Every task gets one bit for each slot that holds a wanted line, in at most `MOST_SLOTS` bits,
    so that only about the wanted lines go through a shuffle, not all texts.
    """
    n = min(8 * places.count(), MOST_SLOTS) | 1
    slots = places.select(place_slots(F.col("doc_id"), F.col("line"), n).alias("slot"))
    bitmaps = slots.groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(BITMAP_SLOTS - 1)).alias("bits")).collect()
    wanted = np.zeros((n // BITMAP_SLOTS + 1, BITMAP_SLOTS // 8), np.uint8)
    for row in bitmaps:
        wanted[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    wanted = wanted.ravel()

    def choose(batch: pa.RecordBatch) -> Iterator[tuple[int, str, list[int]]]:
        texts = batch["text"].to_pylist()
        n_lines = np.array([text.count("\n") + 1 for text in texts], np.int64)
        start = np.cumsum(n_lines) - n_lines
        doc, line = np.repeat(np.arange(len(texts)), n_lines), np.arange(n_lines.sum()) - np.repeat(start, n_lines)
        slot = place_slots(batch["doc_id"].to_numpy()[doc], line, n)
        chosen = np.flatnonzero(wanted[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
        cuts = np.searchsorted(doc[chosen], np.arange(len(texts) + 1)).tolist()
        numbers = line[chosen].tolist()
        for doc_id, text, begin, end in zip(batch["doc_id"].to_pylist(), texts, cuts, cuts[1:]):
            if begin < end:
                yield doc_id, text, numbers[begin:end]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, lines in _chunks(row for batch in batches for row in choose(batch)):
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "line": numbers, "words": pa.array(lines, pa.binary())})

    return docs.mapInArrow(describe, "doc_id long, line int, words binary")


def may_match(group: np.ndarray, sizes: np.ndarray, bits: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which rows may match another row of their group, by size and bits.

    The rows of a group stand together, by size.  Rows are held against the first ones after
    them, then against the second ones, and so on, all groups at a time.
    """
    found = np.zeros(len(group), bool)
    one = np.arange(len(group))
    for step in range(1, len(group)):
        one = one[one + step < len(group)]
        # Once the other line is too long, so are all after it.
        one = one[(group[one] == group[one + step]) & (sizes[one] >= threshold * sizes[one + step] - 1e-9)]
        if not len(one):
            break
        other = one + step
        both = sizes[one] + sizes[other]
        near = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1) <= both - 2 * np.ceil(threshold / (1 + threshold) * both - 1e-9)
        found[one[near]] = found[other[near]] = True
    return found


def earlier_matches(sizes: list[int], words: list[bytes], threshold: float = THRESHOLD) -> list[int]:
    """Of lines that share prefix keys, in order, those that match an earlier one.

    Each line stops at its first match, so a group of many versions of one line costs little.
    """
    sets: list[frozenset[bytes] | None] = [None] * len(sizes)
    found = []
    for later, size in enumerate(sizes):
        for earlier in range(later):
            other = sizes[earlier]
            least = math.ceil(threshold / (1 + threshold) * (size + other) - 1e-9)
            if min(size, other) < threshold * max(size, other) - 1e-9:
                continue
            for line in (earlier, later):
                if sets[line] is None:
                    sets[line] = frozenset(words[line].split())
            if len(sets[later] & sets[earlier]) >= least:
                found.append(later)
                break
    return found


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Lines that match an earlier one: (doc_id, line), each once.

    Args:
        docs: doc_id (unique whole numbers) and text; other columns are ignored.
        threshold: least Jaccard similarity of a match, above one half.

    Earlier means a smaller doc_id, or the same document and a smaller line number, from 0.
    Lines are judged on the input, whether or not the earlier one is itself removed.  Words
    are compared with A-Z in lower case.  Lines without a word and null texts are never matched.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    parts = _parts(docs, word_counts(docs), threshold)

    def look_through(part: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_keys = part[0].as_py()
        blocks = (np.frombuffer(rows.as_buffer(), KEY if of_keys else LINE) for batch in batches for rows in batch["rows"])
        return key_groups(blocks, threshold) if of_keys else first_lines(blocks)

    found = written(parts.groupBy("of_keys", "part").applyInArrow(look_through, FOUND), "lines")
    # Lines of the same words in the same order match whatever the threshold; only the first goes on.
    copies = found.where("digest is null").select("doc_id", "line")
    firsts = found.where("size is not null").drop("group")
    groups = found.where("group is not null").select("group", "digest").distinct()
    shared = written(groups.join(firsts, "digest"), "shared")

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["group", "cell"]):
            group = rows.groupby(["group", "cell"], sort=False).ngroup().to_numpy()
            bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
            yield rows[may_match(group, rows["size"].to_numpy(), bits, threshold)].drop(columns=["digest", "bits"])

    # Most lines that share a key have other words besides; only the rest are read again.
    kept = written(in_cells(shared, "group", "digest", GROUP_ROWS).repartition("group", "cell").sortWithinPartitions(
        "group", "cell", "size").select("group", "cell", "doc_id", "line", "size", "digest", "bits").mapInPandas(
        screen, "group long, cell int, doc_id long, line int, size int"), "near_lines")
    texts = _texts(docs, kept.select("doc_id", "line").distinct())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["group", "cell"]):
            group, cell = rows["group"].to_numpy(), rows["cell"].to_numpy()
            cuts = np.flatnonzero((group[1:] != group[:-1]) | (cell[1:] != cell[:-1])) + 1
            columns = [rows[name].tolist() for name in ("size", "words")]
            later = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                later += [start + i for i in earlier_matches(*(column[start:end] for column in columns), threshold)]
            yield rows.iloc[later][["doc_id", "line"]]

    near = (
        kept.join(texts, ["doc_id", "line"])
        .repartition("group", "cell").sortWithinPartitions("group", "cell", "doc_id", "line")
        .mapInPandas(compare, "doc_id long, line int")
    )
    matched = written(near.distinct(), "matched_lines")
    # Copies of a line that matches an earlier one are copies already, so no more need to go.
    return copies.union(matched)


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents without the lines that match an earlier one; see `repeated_lines`.

    All columns stay; `text` loses the lines.  A document may be left with an empty text.
    """
    removed = repeated_lines(docs, threshold).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.collect_set("line").alias("_removed"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i)), "\n")
    return docs.join(removed, F.col("doc_id") == F.col("_doc_id"), "left").withColumn(
        "text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns)


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of `documents`, the numbers of the lines that repeat an earlier one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("repeated_lines"))
    return docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")).join(
        removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines"))
