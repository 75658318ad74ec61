"""Phrases whose words keep company, counted with an FM-index per shard.

A shard's words become a sequence of ids, cut where phrases may not reach over,
and its index is the BWT of that sequence: for each suffix, sorted by the first
words, the word before it.  Suffixes that start with the same phrase lie next to
each other, and following the BWT extends all such intervals by one word at once.

Counts are summed across shards in two steps.  The first sums hashed pairs of
words and tells each shard which of its pairs are frequent.  The second sums the
phrases themselves, but only those all of whose pairs are, and all words.  Shards
send their counts packed, one row per bucket of phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.textblocks import U64, hash_buckets, mix, packed, pieces, text_buffer, unpacked
from tillroll.session import cut_lineage

# Most words of a phrase; suffixes are sorted by as many.
DEPTH = 4
# Bytes of text in a shard, unless one text is longer.
SHARD_BYTES = 16 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(10, 14)]] = True
IS_WORD = ~IS_BREAK
IS_WORD[[9, 32]] = False
PAIR = np.dtype([("pair", "<u8"), ("count", "<u4")])


def word_sequence(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of texts, and all words in order as 1 + their place there.

    A 0 stands between words that are in different pieces of text.
    """
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets[offsets < len(data)]] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    if not len(start):
        return pa.array([], pa.string()), np.zeros(1, np.int32)
    letters = LOWER[data[inside[1:-1]]]
    ends = np.cumsum(np.append(0, end - start))
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    cut = np.cumsum(IS_BREAK[data], dtype=np.int32)[start]
    other = np.diff(cut, prepend=-1) > 0
    other |= np.diff(np.searchsorted(offsets, start, "right"), prepend=0) > 0
    at = np.arange(len(start)) + np.cumsum(other)
    sequence = np.zeros(at[-1] + 1, np.int32)
    sequence[at] = coded.indices.to_numpy() + 1
    return coded.dictionary.cast(pa.string()), sequence


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and the rank of each key."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return order, ranks


def transform(sequence: np.ndarray) -> np.ndarray:
    """The BWT of a sequence, its suffixes sorted by their first ``DEPTH`` ids."""
    ranks, known = sequence.astype(np.int64), 1
    order = np.argsort(ranks)
    while known < DEPTH:
        order, ranks = _ranks(ranks * (ranks.max() + 1) + np.roll(ranks, -known))
        known *= 2
    return sequence[order - 1]


class Intervals:
    """The intervals of an index, for phrases of growing length."""

    def __init__(self, bwt: np.ndarray):
        # Sorted by the word before, the rows come in the order of the suffixes
        # that start with that word: row i goes on as row next[i].
        self.next = np.argsort(bwt, kind="stable")
        self.words = bwt[self.next]
        self.first = np.append(True, self.words[1:] != self.words[:-1])
        self.label = np.cumsum(self.first) - 1
        self.whole = self.words > 0

    def extend(self) -> None:
        """Make every phrase one word longer."""
        label = self.label[self.next]
        self.first = np.append(True, (self.words[1:] != self.words[:-1]) | (label[1:] != label[:-1]))
        self.whole = (self.words > 0) & self.whole[self.next]
        self.label = np.cumsum(self.first) - 1

    def phrases(self, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(first row, count) of each phrase, or of those kept by row."""
        start = np.flatnonzero(self.first)
        count = np.diff(np.append(start, len(self.first)))
        keep = self.whole[start] if keep is None else self.whole[start] & keep[start]
        return start[keep], count[keep]


def _word_keys(words: pa.Array, lang: str) -> np.ndarray:
    """A hash per word and language, by its place in the sequence's ids."""
    from xxhash import xxh3_64_intdigest

    seed = xxh3_64_intdigest(lang.encode())
    keys = [xxh3_64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()]
    return np.array([0, *keys], U64)


def _pair_keys(intervals: Intervals, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Hashes of the first two words of rows."""
    return mix(keys[intervals.words[rows]] * U64(3) + keys[intervals.words[intervals.next[rows]]])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard and language with its index."""
    shard = TaskContext.get().partitionId() << 32

    def indexes(parts):
        nonlocal shard
        table = pa.Table.from_batches(parts).combine_chunks()
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pa.compute.equal(table["lang"], lang))["text"].combine_chunks()
            words, sequence = word_sequence(texts)
            shard += 1
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()), "lang": pa.array([lang], pa.string()),
                "n": pa.array([np.count_nonzero(sequence)], pa.int64()),
                "words": pa.array([words], pa.list_(pa.string())),
                "bwt": pa.array([transform(sequence).tobytes()], pa.binary())})

    parts, size = [], 0
    for part in pieces(batches, "text"):
        if size and size + part.nbytes > SHARD_BYTES:
            yield from indexes(parts)
            parts, size = [], 0
        parts.append(part)
        size += part.nbytes
    if parts:
        yield from indexes(parts)


def _count_pairs(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                intervals = Intervals(np.frombuffer(row["bwt"], np.int32))
                intervals.extend()
                start, count = intervals.phrases()
                records = np.empty(len(start), PAIR)
                records["pair"] = _pair_keys(intervals, start, _word_keys(pa.array(row["words"], pa.string()), row["lang"]))
                records["count"] = count
                dealt = packed(records, records["pair"] >> U64(32), buckets)
                yield dealt.append_column("shard", pa.array([row["shard"]] * dealt.num_rows, pa.int64()))
    return run


def _frequent_pairs(least: int):
    def run(table: pa.Table) -> pa.Table:
        """For each shard, its pairs that are frequent in all shards together."""
        parts = [np.frombuffer(r, PAIR) for r in table["records"].to_pylist()]
        pairs = np.concatenate(parts)
        order = np.argsort(pairs["pair"])
        keys = pairs["pair"][order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.add.reduceat(pairs["count"][order].astype(np.int64), first)
        frequent = np.empty(len(pairs), bool)
        frequent[order] = np.repeat(total >= least, np.diff(np.append(first, len(keys))))
        kept = [p["pair"][k] for p, k in zip(parts, np.split(frequent, np.cumsum([len(p) for p in parts])[:-1]))]
        some = [i for i, k in enumerate(kept) if len(k)]
        return pa.table({"shard": table["shard"].take(pa.array(some, pa.int64())),
                         "pairs": pa.array([kept[i].tobytes() for i in some], pa.binary())})
    return run


def _count_phrases(buckets: int):
    def run(index: pa.Table, frequent: pa.Table) -> pa.Table:
        """Counts of a shard's words, and of its phrases all of whose pairs are frequent, by bucket.

        Every word counts: it may be frequent where this shard is not looked at.
        """
        pairs = np.frombuffer(b"".join(frequent["pairs"].to_pylist()), U64)
        parts = []
        for row in index.to_pylist():
            names = pa.array(["", *row["words"]], pa.string())
            keys = _word_keys(names[1:], row["lang"])
            intervals = Intervals(np.frombuffer(row["bwt"], np.int32))
            found = [intervals.phrases()]
            intervals.extend()
            start, _ = intervals.phrases()
            known = np.zeros(intervals.label[-1] + 1, bool)
            known[intervals.label[start]] = np.isin(_pair_keys(intervals, start, keys), pairs)
            known = keep = known[intervals.label]
            for size in range(2, DEPTH + 1):
                if size > 2:
                    intervals.extend()
                    keep = known & keep[intervals.next]
                found.append(intervals.phrases(keep))
            texts, hashes = [], []
            for size, (rows, _) in enumerate(found, 1):
                words, hashed = [], np.zeros(len(rows), U64)
                for _ in range(size):
                    word = intervals.words[rows]
                    words.append(names.take(pa.array(word)))
                    hashed = mix(hashed * U64(3) + keys[word])
                    rows = intervals.next[rows]
                texts.append(pa.compute.binary_join_element_wise(*words, " "))
                hashes.append(hashed)
            bucket = (np.concatenate(hashes) % U64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            ends = pa.array(np.append(cuts, len(order)), pa.int32())
            counts = np.concatenate([count for _, count in found])[order]
            parts.append(pa.table({
                "bucket": bucket[order][cuts], "lang": pa.array([row["lang"]] * len(cuts), pa.string()),
                "phrases": pa.ListArray.from_arrays(ends, pa.concat_arrays(texts).take(pa.array(order))),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))}))
        return pa.concat_tables(parts)
    return run


def _frequent_phrases(least: int):
    def run(table: pa.Table) -> pa.Table:
        """The phrases of a bucket that are frequent in all shards together."""
        phrases, counts = (table[name].combine_chunks() for name in ("phrases", "counts"))
        each = pa.table({"lang": table["lang"].take(pa.compute.list_parent_indices(phrases)),
                         "phrase": phrases.flatten(), "count": counts.flatten()})
        total = each.group_by(["lang", "phrase"]).aggregate([("count", "sum")])
        total = total.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "a"])
        return total.filter(pa.compute.greater_equal(total["a"], least))
    return run


def _phrase_counts(indexes: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``size``, ``a``: all phrases found ``least`` times or more."""
    buckets = hash_buckets(indexes.sparkSession)
    pairs = (indexes.mapInArrow(_count_pairs(buckets), "bucket int, records binary, shard long")
             .groupBy("bucket").applyInArrow(_frequent_pairs(least), "shard long, pairs binary"))
    counts = indexes.groupBy("shard").cogroup(pairs.groupBy("shard")).applyInArrow(
        _count_phrases(buckets), "bucket int, lang string, phrases array<string>, counts array<long>")
    frequent = counts.groupBy("bucket").applyInArrow(_frequent_phrases(least), "lang string, phrase string, a long")
    return frequent.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a")


def _words(first, count):
    """Some words of a phrase, as text."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def _weakest_cut(counts: DataFrame, factor: int) -> DataFrame:
    """Each phrase of two words or more with its lowest score: ``score``, ``l``, ``r``."""
    known = counts.select("lang", F.col("phrase").alias("part"), "a")
    cuts = counts.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _words(F.lit(1), F.col("k")),
                             "right": _words(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        part = known.select("lang", F.col("part").alias(side), F.col("a").alias(name))
        cuts = cuts.join(part, ["lang", side])
    score = F.expr(f"(cast(a as decimal(20, 0)) * {factor}) div (cast(l as decimal(20, 0)) + r)")
    cut = F.struct(score.cast("long").alias("score"), "k", "l", "r")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(cut).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut.*")


def _covered(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur as part of one longer phrase."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda first: _words(first, n))))
    most = (counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return counts.join(most, ["lang", "phrase"]).where(
        F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * percent)


def mine_collocations(documents: DataFrame, least: int = 30, top: int = 2000, percent: int = 80,
                      factor: int = 2_000_000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The phrases of two to four words that hold together most, per language.

    Texts are lower-cased (A-Z), cut at ``.,;:!?`` and line ends, and split at
    spaces and tabs.  A phrase found ``a`` times, at least ``least``, is cut in two
    parts found ``l`` and ``r`` times, where ``factor * a / (l + r)``, rounded down,
    is lowest; that is its ``score``.  A phrase of which one longer phrase covers
    ``percent`` of the occurrences is left out.  The ``top`` phrases per language
    come back with their ``rank``, and ``n`` counts all words of the language.

    A null language is ``und``, a null text empty.  Repeated rows count again.  Ties
    go to the more frequent phrase, then to byte order.  Languages without such
    phrases, and empty tables, give no rows.  Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    indexes = cut_lineage(texts.mapInArrow(
        _build, "shard long, lang string, n long, words array<string>, bwt binary"), "word-indexes")
    counts = cut_lineage(_phrase_counts(indexes, least), "phrase-counts")
    scored = _weakest_cut(counts, factor).join(
        _covered(counts, percent).select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = indexes.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
