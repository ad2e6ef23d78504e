"""Mix the sources of a corpus to target weights, in blocks of equal length.

The words of a source, its documents in a fixed pseudorandom order, are cut into blocks.  The
mix has slots for blocks: every output shard gets a multinomial draw of slots of each source.
A source's slots go through its blocks by a pseudorandom permutation, a new one for every
pass, so each slot knows its block by number and finds the block's documents in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.tables import written

BLOCK_WORDS = 1024
SHARD_BLOCKS = 512
# The mix is half as long again as the corpus, and takes no source more than twice.
SHARE, MOST_PASSES = 1.5, 2.0
WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are numbered in this many parts, whatever the size of the corpus.
PARTS = 1024
SLOTS = "source string, shard long, position long, pass long, first_word long, words long"


def place_documents(docs: DataFrame) -> DataFrame:
    """Give every document its place among the words of its source.

    Args:
        docs: doc_id, text and source (may be null); other columns are ignored.

    Returns one row for each row of `docs`: document (a number of this row), doc_id, source,
    size (words; 0 for a null text) and place (words of the source before this document).
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    sizes = written(docs.select(
        F.monotonically_increasing_id().alias("document"), "doc_id", "source", part.alias("part"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "size", "document")
    return sizes.withColumn("upto", F.sum("size").over(within)).join(
        parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))).select(
        "document", "doc_id", "source", "size", (F.col("_before") + F.col("upto") - F.col("size")).alias("place"))


def set_targets(sources: DataFrame, share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """Add `target`: the words that the mix takes of each source.

    Args:
        sources: one row for each source, with source_size (words) and weight (above 0).
        share: length of the mix, as a multiple of all words.
        most_passes: no target is above this multiple of its source's size.

    Targets are in proportion to the weights.  What sources at their limit cannot give is
    shared out among the others by weight, until no target is above its limit.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    limited = sources.withColumn("limit", F.col("source_size") * F.lit(float(most_passes)))
    # Sources reach their limits in this order; `level` is the target for a weight of 1 once
    # all before are at theirs.
    levels = limited.withColumn("gone", F.coalesce(F.sum("limit").over(order), F.lit(0.0))).withColumn(
        "left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))).withColumn(
        "level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("gone")) / F.col("left"))
    within = F.col("limit") > F.col("level") * F.col("weight")
    level = F.min(F.when(within, F.struct("gone", "level"))).over(everything)["level"]
    return levels.withColumn("shared", level).select(
        *sources.columns, F.when(within, F.col("shared") * F.col("weight")).otherwise(F.col("limit")).alias("target"))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of the numbers below `size`, by four Feistel rounds.

    Numbers that leave the range go through the rounds again until they are back in it.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(xxh64_intdigest(bytes([turn]), key)) for turn in range(4)]
    index = index.astype(np.uint64)
    outside = np.ones(len(index), bool)
    while outside.any():
        left, right = index[outside] >> half, index[outside] & mask
        for turn_key in keys:
            mixed = (right + turn_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        index[outside] = left << half | right
        outside = index >= size
    return index.astype(np.int64)


def _key(seed: int, *names: object) -> int:
    return xxh64_intdigest(repr(names).encode("utf-8", "replace"), seed)


def source_slots(source: str | None, size: int, first: int, count: int, words: int, block: int, seed: int) -> pd.DataFrame:
    """Slots `first` to `first + count` of a source of `size` words, of which `words` are taken.

    A pass takes every full block once and ends with the shorter last one; the last slot of
    all is cut so that exactly `words` are taken.
    """
    full, per_pass = size // block, -(-size // block)
    slot = np.arange(first, first + count)
    turn, at = slot // per_pass, slot % per_pass
    number = at.copy()
    for one in np.unique(turn).tolist():
        chosen = (turn == one) & (at < full)
        number[chosen] = permuted(at[chosen], full, _key(seed, source, one))
    length = np.minimum(np.minimum(block, size - number * block), words - turn * size - at * block)
    return pd.DataFrame({"position": slot, "pass": turn, "first_word": number * block, "words": length})


def draw_slots(targets: DataFrame, block: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """Deal the blocks of the mix out to shards of about `shard_blocks` blocks.

    A source's slots are spread over the shards by a multinomial draw with equal chances, so
    shards differ as random draws do while every source keeps to its target.

    Args:
        targets: source, source_size and target (words).
        seed: other seeds give other mixes; the same seed gives the same mix again.

    Returns one row for each slot: source, shard, position (of the slot within its source),
    pass, first_word (place in the source) and words.
    """
    slots = F.ceil(F.col("target") / F.lit(block))
    planned = targets.where("target >= 0.5").withColumn(
        "shards", F.greatest(F.lit(1), F.round(F.sum(slots).over(Window.partitionBy()) / shard_blocks)).cast("long"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, size, target, shards in batch.itertuples(index=False):
                words = round(target)
                n = words // size * -(-size // block) + -(-(words % size) // block)
                draw = np.random.default_rng(_key(seed, source)).multinomial(n, np.full(shards, 1 / shards))
                yield pd.DataFrame({"source": source, "size": size, "taken": words, "shard": np.arange(shards),
                                    "first": np.cumsum(draw) - draw, "count": draw})[draw > 0]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, size, words, shard, first, count in batch.itertuples(index=False):
                yield source_slots(source, size, first, count, words, block, seed).assign(source=source, shard=shard)[
                    ["source", "shard", "position", "pass", "first_word", "words"]]

    # The few rows of this plan stand for many slots, so they keep to a given number of tasks.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return planned.select("source", "source_size", "target", "shards").mapInPandas(
        deal, "source string, size long, taken long, shard long, first long, count long").repartition(
        tasks, "source", "shard").mapInPandas(fill, SLOTS)


def fill_slots(placed: DataFrame, slots: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The stretches of documents that fill the slots: a join on source and block number.

    Returns source, shard, position, document, doc_id, start (the stretch's first word in the
    document), length, and place (of the stretch within its slot).
    """
    number = F.expr(f"sequence(place div {block}, (place + size - 1) div {block})")
    pieces = placed.where("size > 0").select(
        "document", "doc_id", F.col("source").alias("_source"), "size", F.col("place").alias("_place"),
        F.explode(number).alias("block"))
    begin, end = F.greatest("_place", "first_word"), F.least(F.col("_place") + F.col("size"), F.col("first_word") + F.col("words"))
    return slots.withColumn("_block", F.expr(f"first_word div {block}")).join(
        pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")) & (begin < end)).select(
        "source", "shard", "position", "document", "doc_id", (begin - F.col("_place")).alias("start"),
        (end - begin).alias("length"), (begin - F.col("first_word")).alias("place"))


def mixed_texts(docs: DataFrame, stretches: DataFrame, seed: int = 0) -> DataFrame:
    """The text of every slot: shard, order (pseudorandom, to sort a shard by), source and text.

    Args:
        docs: doc_id (each once) and text.
        stretches: what `fill_slots` found for these documents.
    """
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = stretches.join(docs.select("doc_id", words.alias("_words")), "doc_id").select(
        "shard", "source", "position",
        F.struct("place", F.array_join(F.slice("_words", F.col("start") + 1, F.col("length")), " ").alias("text")).alias("part"))
    return cut.groupBy("shard", "source", "position").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "shard", F.xxhash64(F.lit(seed), "source", "position").alias("order"), "source",
        F.array_join(F.col("parts.text"), " ").alias("text"))


def alternating_weights(position: Column) -> Column:
    """Weights 3, 1, 2 and again from the start, for positions from 1."""
    return F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.pmod(position - 1, F.lit(3)) + 1).cast("int"))


def count_mixed_words(docs: DataFrame) -> DataFrame:
    """Mix documents with weights that alternate by source, and count what is taken of each.

    Args:
        docs: doc_id, text and source; other columns are ignored.

    Returns one row for each row of `docs`: doc_id, size, source_size, target (of its source)
    and taken (words in the mix; a word taken twice counts twice).  Empty and null texts have
    size and taken 0.
    """
    placed = written(place_documents(docs), "placed")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    targets = written(set_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", alternating_weights(F.row_number().over(order)))), "targets")
    # Slots grow with the corpus; once written, Spark knows their size and joins accordingly.
    slots = written(draw_slots(targets), "slots")
    taken = fill_slots(placed, slots).groupBy(F.col("document").alias("_document")).agg(
        F.sum("length").alias("taken"))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return placed.join(taken, F.col("document") == F.col("_document"), "left").join(
        named, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the whole `documents` table and count what the mix takes of each document."""
    return count_mixed_words(spark.read.parquet(f"{folder}/documents.parquet"))
