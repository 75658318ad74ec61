"""Similarity join of documents on word shingles, by count vectors.

The shingles of a document are hashed into groups, and the number of shingles
per group makes the document a point.  Two sets cannot share more shingles than
the sum of the lesser counts of every group, so the points alone rule out most
pairs; only the rest are compared shingle by shingle.

In as many dimensions as this takes, boxes around points overlap too much to part
a whole corpus.  So the index has two levels:

1. *Families.*  Documents that share a cell of least shingles, directly or through
   others, form a family.  A link is missed with a chance below 1e-10.
2. *Boxes.*  In a family, points are packed into boxes by size, as in the leaves of
   an R-tree.  The summed minima of a point and a box's greatest counts rule out
   whole boxes, then those of two points rule out pairs, and the rest is verified.

Documents that are already connected are not compared again, so a family of
thousands of copies costs little more than one comparison each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textblocks as tb
from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage

U64 = np.uint64
NO_ID = -2**63
# Least shingles that make a cell, and the chance at most of missing a link.
DEPTH = 3
MISS = 1e-10
# Pairs of numbers that permute the hashes, odd so that no two fall together.
ORDERS = np.random.default_rng(7).integers(1, 2**63, 2 * DEPTH * 200, dtype=U64) | U64(1)
# Groups of the short vectors whose summed minima bound the overlap in a leaf.
LEAF_GROUPS = 256
# Points per box.
BOX = 64
# Shingles that one side of a leaf holds: 32 MB of hashes.
LEAF_SHINGLES = 4_000_000
CELL = np.dtype([("cell", "u8"), ("doc", "i8")])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of each text's distinct shingles, ascending.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; one without words has none.
    """
    _, _, words, first = tb.word_hashes(data, offsets, lower=True)
    hashes, whole = tb.shingle_hashes(words, first, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(hashes[a:b - size + 1]))
        elif b > a:
            short, _ = tb.shingle_hashes(words[a:b], np.array([0, b - a]), b - a)
            out.append(tb.mix(short[:1] + U64(b - a)))
        else:
            out.append(hashes[:0])
    return (np.concatenate(out) if out else hashes[:0]), np.cumsum([0, *map(len, out)])


def _sizes(text: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, text):
            sets, at = shingle_sets(*tb.text_buffer(batch.column(text)), size)
            keys = [xxhash.xxh3_128_digest(sets[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "n_shingles": pa.array(np.diff(at), pa.int64()),
                "set_key": pa.array(keys, pa.binary())})
    return run


def set_cells(sets: np.ndarray, at: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(cell, row) of every non-empty set in every level of cells.

    Per level, a set's cell is made of its least shingles under ``DEPTH`` orders.
    Two sets of similarity s share it with a chance of s ** DEPTH, so the number
    of levels follows from the chance of missing a link, ``MISS``.
    """
    levels = math.ceil(math.log(MISS) / math.log(1 - similarity ** DEPTH)) if similarity < 1 else 1
    use = np.flatnonzero(np.diff(at))
    cells = np.empty((levels, len(use)), U64)
    if len(use):
        orders = iter(ORDERS)
        for level in range(levels):
            key = np.full(len(use), level, U64)
            for _ in range(DEPTH):
                least = np.minimum.reduceat((sets ^ next(orders)) * next(orders), at[:-1][use])
                key = tb.mix(key * U64(tb.BASE) + least)
            cells[level] = key
    return cells.ravel(), np.tile(use, levels)


def _cells(text: str, size: int, similarity: float, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in tb.pieces(batches, text):
            sets, at = shingle_sets(*tb.text_buffer(batch.column(text)), size)
            # Of equal sets in a partition one stands for all: they share set_key.
            new = np.zeros(len(at) - 1, bool)
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                key = xxhash.xxh3_128_digest(sets[a:b])
                new[i] = b > a and key not in seen
                seen.add(key)
            cell, row = set_cells(sets, at, similarity)
            keep = new[row]
            records = np.empty(keep.sum(), CELL)
            records["cell"] = cell[keep]
            records["doc"] = batch.column("doc").to_numpy(zero_copy_only=False)[row[keep]]
            yield tb.packed(records, records["cell"], buckets)
    return run


class Forest:
    """Union-find over 0..n-1; the root of a tree is its least member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.parent[b] = a

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent.copy()


def _edges(docs: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Each document with the least one of its tree."""
    joined = roots != np.arange(len(docs))
    return pa.table({"a": pa.array(docs[joined], pa.int64()),
                     "b": pa.array(docs[roots[joined]], pa.int64())})


def _families(table: pa.Table) -> pa.Table:
    """Join documents that share a cell of this bucket."""
    records = np.sort(tb.unpacked(table, CELL), order=("cell", "doc"))
    same = np.flatnonzero((records["cell"][1:] == records["cell"][:-1])
                          & (records["doc"][1:] != records["doc"][:-1]))
    a, b = records["doc"][same], records["doc"][same + 1]
    docs, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    pairs = np.unique(np.stack([index[:len(a)], index[len(a):]], 1), axis=0)
    forest = Forest(len(docs))
    for i, k in pairs.tolist():
        forest.join(i, k)
    return _edges(docs, forest.roots())


def _vectors(sets: list[np.ndarray]) -> np.ndarray:
    """Count of shingles per group, one row per set."""
    return np.array([np.bincount((s >> U64(56)).astype(np.int64), minlength=LEAF_GROUPS)
                     for s in sets], np.int32).reshape(-1, LEAF_GROUPS)


def link_leaf(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Connect all sets of similarity ``percent`` or more; the root of each set.

    ``side`` is 0 or 1: where both occur, only pairs across are compared, as
    other leaves hold the rest.  Pairs already connected are passed over.
    """
    forest = Forest(len(sets))
    sizes = np.array([len(s) for s in sets])
    vectors = _vectors(sets)
    by_size = np.argsort(sizes, kind="stable")
    cuts = np.arange(0, len(sets), BOX)
    box = np.empty(len(sets), np.int64)
    box[by_size] = np.arange(len(sets)) // BOX
    greatest = np.maximum.reduceat(vectors[by_size], cuts)
    smallest = sizes[by_size][cuts]

    def possible(i: int, most: np.ndarray, others: np.ndarray) -> np.ndarray:
        return 100 * most >= percent * (others + sizes[i] - most)

    crossed = len(np.unique(side)) > 1
    tree = forest.roots()
    for i in range(len(sets)):
        if (tree == tree[0]).all():
            break
        near = possible(i, np.minimum(greatest, vectors[i]).sum(1), smallest)
        others = i + 1 + np.flatnonzero((tree[i + 1:] != tree[i]) & near[box[i + 1:]])
        if crossed:
            others = others[side[others] != side[i]]
        found = False
        for k in others[possible(i, np.minimum(vectors[others], vectors[i]).sum(1), sizes[others])].tolist():
            union = len(np.union1d(sets[i], sets[k]))
            if 100 * (sizes[i] + sizes[k] - union) >= percent * union:
                forest.join(i, k)
                found = True
        if found:
            tree = forest.roots()
    return tree


def _leaves(percent: int):
    """Compare the documents of every leaf in a bucket."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("low", "ascending"),
                               ("high", "ascending"), ("doc", "ascending")])
        leaf = np.stack([table[c].to_numpy() for c in ("family", "low", "high")])
        cuts = np.flatnonzero((np.diff(leaf, axis=1) != 0).any(0)) + 1
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(table)]):
            part = table.slice(a, b - a)
            sets = [np.frombuffer(x, U64) for x in part["shingles"].to_pylist()]
            side = (part["part"].to_numpy() != leaf[1][a]).astype(np.int8)
            out.append(_edges(part["doc"].to_numpy(), link_leaf(sets, side, percent)))
        return pa.concat_tables(out)
    return run


def _shingles(text: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, text):
            sets, at = shingle_sets(*tb.text_buffer(batch.column(text)), size)
            packed = pa.array([sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in LEAF_COLUMNS), packed], [*LEAF_COLUMNS, "shingles"])
    return run


LEAF_COLUMNS = ("doc", "family", "parts", "part")


def _compare(texts: DataFrame, sizes: DataFrame, families: DataFrame, size: int,
             percent: int, buckets: int) -> DataFrame:
    """Edges between similar documents of each family."""
    members = (families.withColumnsRenamed({"node": "doc", "component": "family"})
                       .join(sizes.select("doc", "n_shingles"), "doc"))
    parts = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / LEAF_SHINGLES).cast("int").alias("parts"))
    members = (members.join(parts, "family")
                      .withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
                      .select(*LEAF_COLUMNS))
    sets = texts.join(members, "doc").select(*LEAF_COLUMNS, "text").mapInArrow(
        _shingles("text", size), "doc long, family long, parts int, part int, shingles binary")
    # A family in several parts needs a leaf for each pair of parts.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (sets.withColumn("other", other)
                .withColumn("low", F.least("part", "other"))
                .withColumn("high", F.greatest("part", "other"))
                .withColumn("bucket", F.pmod(F.xxhash64("family", "low", "high"), F.lit(buckets)))
                .groupBy("bucket").applyInArrow(_leaves(percent), "a long, b long"))


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of each document under links of at least ``percent`` similarity.

    Words are lower-cased in A-Z.  Two documents link when their sets of
    ``shingle``-word shingles have ``100 * common >= percent * all``.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    least id reachable by links, itself included.

    A null text counts as empty; empty documents link with nothing.  A text
    shorter than a shingle is one shingle.  Rows that share an id, null being an
    id of its own, count as linked.  Other columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    buckets = tb.hash_buckets(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(doc_id), F.lit(NO_ID)).cast("long").alias("doc"),
                             F.col(text).alias("text"))
    sizes = cut_lineage(texts.mapInArrow(_sizes("text", shingle),
                                         "doc long, n_shingles long, set_key binary"), "sets")
    shared = (texts.mapInArrow(_cells("text", shingle, percent / 100, buckets),
                               "bucket int, records binary")
                   .groupBy("bucket").applyInArrow(_families, "a long, b long"))
    families = connected_components(shared)
    links = connected_components(_compare(texts, sizes, families, shingle, percent, buckets))
    # Equal sets share a class; a copy that was left out of the cells joins here.
    named = sizes.where("n_shingles > 0").join(links, sizes["doc"] == links["node"], "left")
    classes = named.groupBy("set_key").agg(F.min("doc").alias("doc"),
                                           F.min("component").alias("component"))
    classes = classes.select("set_key", "doc", F.coalesce("component", "doc").alias("class"))
    least = classes.groupBy("class").agg(F.min("doc").alias("component_id"))
    classes = classes.join(least, "class").select("set_key", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.col("component_id"))
    back = lambda c: F.nullif(c, F.lit(NO_ID))
    return (sizes.join(classes, "set_key", "left")
                 .select(back(F.col("doc")).alias("doc_id"), "n_shingles",
                         back(own).alias("component_id")))
