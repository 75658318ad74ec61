"""Benchmark decontamination by greedy string tiling.

A document leaks a test item when most of the item's words occur in it as runs of
words, in whatever order.  Runs are found from seeds, windows of a few words that
both texts share, compared by Karp-Rabin hashes.  Tiling then marks the longest
run, cuts what overlaps it out of the others, and goes on with the next longest,
so no word counts twice.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textblocks as tb
from tillroll.session import cut_lineage

NO_ID = -2**63
# Words that a run needs, which is also the size of a seed.
SEED_WORDS = 5
COVERAGE = 0.6
# Bits of the filter that keeps words without any seed out of the join.  Its size
# is fixed: with very many items it lets more through, and the join decides.
FILTER_BITS = 22


def _seeds(size: int, wanted: np.ndarray | None):
    """Seeds of every text; with ``wanted``, only those that pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = None if wanted is None else np.unpackbits(wanted).astype(bool)
        for batch in tb.pieces(batches, "text"):
            _, _, words, first = tb.word_hashes(*tb.text_buffer(batch.column("text")), is_word=tb.IS_LETTER)
            seeds, whole = tb.shingle_hashes(words, first, size)
            if passing is not None:
                whole &= passing[(seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            at = np.flatnonzero(whole)
            row = np.searchsorted(first, at, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(row)), "at": pa.array(at - first[row], pa.int32()),
                "n_words": pa.array(np.diff(first)[row], pa.int32()),
                "seed": pa.array(seeds[at].view(np.int64))})
    return run


def tile(seeds: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, words) from shared seeds.

    The longest run comes first; of equal ones, the earliest in the item.
    """
    diagonals = defaultdict(list)
    for at, to in set(seeds):
        diagonals[at - to].append(to)
    runs = []
    for shift, places in diagonals.items():
        places.sort()
        start = previous = places[0]
        for to in places[1:] + [None]:
            if to != previous + 1:
                runs.append((start - previous - size, start, start + shift))
                start = to
            previous = to if to is not None else previous
    heapq.heapify(runs)
    in_item, in_document, tiles = set(), set(), []
    while runs:
        length, to, at = heapq.heappop(runs)
        free, start = [], None
        for k in range(-length + 1):
            taken = k == -length or to + k in in_item or at + k in in_document
            if not taken and start is None:
                start = k
            elif taken and start is not None:
                free.append((start, k - start))
                start = None
        if free == [(0, -length)]:
            tiles.append((at, to, -length))
            in_item.update(range(to, to - length))
            in_document.update(range(at, at - length))
        else:
            for start, words in free:
                if words >= size:
                    heapq.heappush(runs, (-words, to + start, at + start))
    return tiles


def _tile_pairs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [tile([(s["at"], s["to"]) for s in seeds], size)
                     for seeds in batch.column("seeds").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "item": batch.column("item"),
                "item_words": batch.column("item_words"),
                "covered": pa.array([sum(t[2] for t in x) for x in tiles], pa.int64()),
                "n_tiles": pa.array(map(len, tiles), pa.int64())})
    return run


def leaked_items(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                 size: int = SEED_WORDS, doc_id: str = "doc_id", item_id: str = "item_id",
                 text: str = "text") -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Columns: ``doc_id``, ``item_id``, ``item_words``, ``covered`` (words of the
    item that tiles of at least ``size`` words cover), ``n_tiles`` and
    ``coverage``, their share, which is at least the threshold ``coverage``.
    Case and ASCII punctuation do not count.

    Null or empty texts, and items under ``size`` words, match nothing.  Rows that
    share an id count as one; a null id stays null.  Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = "id long, at int, n_words int, seed long"
    key = lambda c: F.coalesce(F.col(c), F.lit(NO_ID)).cast("long").alias("id")
    items = cut_lineage(benchmark.select(key(item_id), F.lower(text).alias("text"))
                                 .mapInArrow(_seeds(size, None), rows).distinct(), "seeds")
    slots = items.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("slot")).distinct()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[slots.toPandas()["slot"].to_numpy(np.int64)] = True  # at most one row per bit
    found = documents.select(key(doc_id), F.lower(text).alias("text")).mapInArrow(
        _seeds(size, np.packbits(wanted)), rows)
    pairs = (found.select("id", "at", "seed")
                  .join(items.select(F.col("id").alias("item"), F.col("at").alias("to"),
                                     F.col("n_words").alias("item_words"), "seed"), "seed")
                  .groupBy("id", "item").agg(F.max("item_words").alias("item_words"),
                                             F.collect_list(F.struct("at", "to")).alias("seeds")))
    back = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return (pairs.mapInArrow(_tile_pairs(size), "id long, item long, item_words int, covered long, n_tiles long")
                 .withColumn("coverage", F.col("covered") / F.col("item_words"))
                 .where(F.col("coverage") >= coverage)
                 .select(back("id").alias("doc_id"), back("item").alias("item_id"), "item_words",
                         "covered", "n_tiles", "coverage"))
