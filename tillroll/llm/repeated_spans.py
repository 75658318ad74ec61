"""Removal of byte strings that already occurred earlier in the corpus.

A suffix array of the whole corpus would put every repeated string next to its
first occurrence, at the price of one row per byte.  This module sorts suffixes
too, compares them by prefix polynomial hashes, and keeps the array small:

1. *Buckets.*  Every string of ``length`` bytes is assigned to the least hashed
   gram inside it.  Equal strings have the same least gram, so each bucket can be
   sorted on its own.  Neighbouring starts with the same gram form a *run*, about
   forty starts long, and one record stands for a run.
2. *Equal runs.*  In a bucket, runs are ordered by hash.  Of equal runs all but
   the first are repeats as a whole.
3. *Partly equal runs.*  Where a bucket holds different runs, as at the edges of
   a repeated passage, their suffixes are merge-sorted: two suffixes are compared
   by a binary search for their common extension over the prefix hashes, and then
   by the next byte.  Neighbours with a common extension of ``length`` are equal
   strings, and are verified byte by byte.

Spans are then cut from the texts.  Rows are only grouped by hash or by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textblocks as tb
from tillroll.session import cut_lineage

U64 = np.uint64
NO_ID = -2**63
GRAM = 32
PLACE = U64(2 * tb.CHUNK - 1)
RUN = np.dtype([("gram", "u4"), ("run", "u8"), ("doc", "i8"), ("at", "i4"), ("size", "i4")])
FOUND = "doc long, at int, size int, gram int, partly boolean"


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:])


def text_runs(data: np.ndarray, offsets: np.ndarray, length: int
              ) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram, hash, row, start, size) of every run of strings of ``length`` bytes.

    A run holds neighbouring starts whose strings have the same least gram.
    """
    for low in range(0, len(data) - length + 1, tb.CHUNK):
        part = data[low:low + tb.CHUNK + length - 1]
        prefix = tb.prefix_hashes(part)
        at = np.arange(len(part) - GRAM + 1)
        grams = tb.mix(tb.range_hashes(prefix, at, at + GRAM))
        # With its place in the low bits, a gram that recurs starts a new run.
        least = sliding_min((grams & ~PLACE) | at.astype(U64), length - GRAM + 1)
        count = len(least)
        # A run ends where its gram does, with its text, and with this chunk.
        edges = np.concatenate([offsets, offsets - length + 1]) - low
        cuts = np.unique(np.concatenate([
            [0, count], np.flatnonzero(least[1:] != least[:-1]) + 1,
            edges[(edges > 0) & (edges < count)]]))
        start, end = cuts[:-1], cuts[1:]
        row = np.searchsorted(offsets, start + low, "right") - 1
        use = start + low + length <= offsets[row + 1]
        start, end, row = start[use], end[use], row[use]
        # The whole hash of the least gram: the bits that made it least are alike in most.
        gram = grams[(least[start] & PLACE).astype(np.int64)]
        yield (gram, tb.range_hashes(prefix, start, end + length - 1), row,
               start + low - offsets[row], end - start)


def _runs(length: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, "text"):
            docs = batch.column("doc").to_numpy(zero_copy_only=False)
            for gram, hashes, row, at, size in text_runs(*tb.text_buffer(batch.column("text")), length):
                records = np.empty(len(gram), RUN)
                # The high half picks the bucket; there the low half tells grams apart.
                records["gram"], records["run"] = gram & U64(0xFFFFFFFF), hashes
                records["doc"], records["at"], records["size"] = docs[row], at, size
                yield tb.packed(records, gram >> U64(32), buckets)
    return run


def _equal_runs(table: pa.Table) -> pa.Table:
    """Repeated runs of a bucket, and those that only share their gram with others."""
    runs = tb.unpacked(table, RUN)
    runs = runs[np.lexsort([runs[c] for c in ("at", "doc", "size", "run", "gram")])]
    new_gram = np.append(True, runs["gram"][1:] != runs["gram"][:-1])
    first = new_gram | np.append(True, (runs["run"][1:] != runs["run"][:-1])
                                 | (runs["size"][1:] != runs["size"][:-1]))
    kinds = np.add.reduceat(first, np.flatnonzero(new_gram))[np.cumsum(new_gram) - 1]
    runs, partly = runs[~first | (kinds > 1)], (first & (kinds > 1))[~first | (kinds > 1)]
    return pa.table({"doc": runs["doc"], "at": runs["at"], "size": runs["size"],
                     "gram": runs["gram"].astype("i4"), "partly": partly})


def equal_bytes(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, size) -> np.ndarray:
    """Whether ``size`` bytes from a and from b have equal hashes."""
    return tb.range_hashes(prefix, a, a + size) == tb.range_hashes(prefix, b, b + size)


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Equal bytes at the suffixes a and b, up to ``most``, by binary search."""
    out = np.where(equal_bytes(prefix, a, b, most), most, 0)
    rest = np.flatnonzero(out == 0)
    a, b = a[rest], b[rest]
    low, high = np.zeros(len(rest), np.int64), np.full(len(rest), most - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = equal_bytes(prefix, a, b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    out[rest] = low
    return out


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, length: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes within their group by their first ``length`` bytes.

    Returns the order and, for each place, whether the string equals the one
    before.  Equal strings keep their given order.  ``data`` must hold
    ``length`` bytes from every suffix on.
    """
    prefix = tb.prefix_hashes(data)
    # The first eight bytes part most suffixes; a merge sort orders the rest.
    head = np.zeros(len(suffixes), U64)
    for k in range(8):
        head = (head << U64(8)) | data[suffixes + k].astype(U64)
    order = np.lexsort([head, group])
    new = np.append(True, (group[order][1:] != group[order][:-1]) | (head[order][1:] != head[order][:-1]))
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    end = np.append(np.flatnonzero(new)[1:], len(order))[np.cumsum(new) - 1]
    width, largest = 1, int((end - start).max(initial=0))
    while width < largest:
        place = np.flatnonzero(end - start > width)
        inner = place - start[place]
        right = (inner // width) % 2 == 1
        block = start[place] + inner // (2 * width) * 2 * width
        low = np.minimum(np.where(right, block, block + width), end[place])
        high = np.minimum(low + width, end[place])
        first = low.copy()
        own = suffixes[order[place]]
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            other = suffixes[order[middle]]
            same = common_extension(prefix, own[busy], other, length)
            stop = np.minimum(same, length - 1)
            before = np.where(same == length, right[busy],
                              data[other + stop] < data[own[busy] + stop])
            low[busy] = np.where(before, middle + 1, low[busy])
            high[busy] = np.where(before, high[busy], middle)
        to = block + (inner % width) + (low - first)
        merged = order.copy()
        merged[to] = order[place]
        order = merged
        width *= 2
    a, b = suffixes[order[:-1]], suffixes[order[1:]]
    near = np.flatnonzero(group[order[:-1]] == group[order[1:]])
    near = near[equal_bytes(prefix, a[near], b[near], length)]
    for k in range(length):  # equal hashes are checked byte by byte
        near = near[data[a[near] + k] == data[b[near] + k]]
    equal = np.zeros(len(order), bool)
    equal[near + 1] = True
    return order, equal


def _contexts(length: int):
    """The bytes that the strings of partly equal runs cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, "text"):
            data, offsets = tb.text_buffer(batch.column("text"))
            runs = batch.column("runs")
            row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            at, size, gram = (runs.flatten().field(i) for i in range(3))
            start = offsets[row] + at.to_numpy()
            # Rows that share an id may be shorter than the run says.
            end = np.minimum(start + size.to_numpy() + length - 1, offsets[row + 1])
            use = np.flatnonzero(end - start >= length)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").take(pa.array(row[use])), "at": at.take(pa.array(use)),
                "gram": gram.take(pa.array(use)),
                "bytes": pa.array([data[a:b].tobytes() for a, b in zip(start[use], end[use])],
                                  pa.binary())})
    return run


def _sorted_runs(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("gram", "ascending"), ("doc", "ascending"), ("at", "ascending")])
        data, offsets = tb.text_buffer(table["bytes"].combine_chunks())
        starts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(starts)), starts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        order, equal = sort_suffixes(data, offsets[row] + inner, table["gram"].to_numpy()[row], length)
        again = np.sort(order[equal])
        row, at = row[again], inner[again]
        # Neighbouring starts become one span.
        first = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[:len(row)]
        cuts = np.flatnonzero(first)
        return pa.table({
            "doc": pa.array(table["doc"].to_numpy()[row[cuts]], pa.int64()),
            "at": pa.array(table["at"].to_numpy()[row[cuts]] + at[cuts], pa.int32()),
            "size": pa.array(np.diff(np.append(cuts, len(row))), pa.int32())})
    return run


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans (start, end), and how many maximal runs went."""
    kept, runs, done = [], 0, -1
    for start, end in sorted(spans):
        if start >= len(text):
            break
        if start > done:
            kept.append(text[max(done, 0):start])
            runs += 1
        done = max(done, min(end, len(text)))
    kept.append(text[max(done, 0):])
    return b"".join(kept), runs


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, "text"):
            out = []
            runs = batch.column("runs")
            flat = runs.flatten()
            at = flat.field(0).to_numpy()
            ends = at + flat.field(1).to_numpy() + length - 1
            stop = np.cumsum(runs.fill_null([]).value_lengths().to_numpy())
            begin = 0
            for text, last in zip(batch.column("text").cast(pa.binary()).to_pylist(), stop.tolist()):
                text = text or b""
                kept, n = cut_spans(text, list(zip(at[begin:last].tolist(), ends[begin:last].tolist())))
                out.append((kept, len(text), n))
                begin = last
            kept, size, n = zip(*out)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "n_bytes": pa.array(size, pa.int64()),
                "n_removed": pa.array([s - len(k) for s, k in zip(size, kept)], pa.int64()),
                "n_spans": pa.array(n, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeated_spans(documents: DataFrame, length: int = 100, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts earlier.

    Earlier means a lesser id, or the same text at an earlier start.  Strings are
    judged on the input; matches never cross documents.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes.  A cut may split a character.

    A null text counts as empty; texts shorter than ``length`` stay whole.  A null
    id comes before all others.  Rows that share an id are edited alike: what is
    repeated in one is cut from each at the same place.  Other columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    buckets = tb.hash_buckets(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(doc_id), F.lit(NO_ID)).cast("long").alias("doc"),
                             F.col(text).alias("text"))
    found = cut_lineage(texts.mapInArrow(_runs(length, buckets), "bucket int, records binary")
                             .groupBy("bucket").applyInArrow(_equal_runs, FOUND), "runs")
    partly = (found.where("partly").groupBy("doc")
                   .agg(F.collect_list(F.struct("at", "size", "gram")).alias("runs")))
    edges = (texts.join(partly, "doc")
                  .mapInArrow(_contexts(length), "doc long, at int, gram int, bytes binary")
                  .withColumn("bucket", F.pmod("gram", F.lit(buckets)))
                  .groupBy("bucket").applyInArrow(_sorted_runs(length), "doc long, at int, size int"))
    spans = (found.where("not partly").select("doc", "at", "size").union(edges)
                  .groupBy("doc").agg(F.collect_list(F.struct("at", "size")).alias("runs")))
    return (texts.join(spans, "doc", "left")
                 .mapInArrow(_cut(length), "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
                 .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed",
                         "n_spans", "kept"))
