"""Cross-entropy difference of documents under two matched language models.

One model is trained on target documents, the other on the whole corpus.  Both
predict the next byte from the four before it, over the same 256 bytes, with the
same smoothing, and on counts brought to the same total.  A document whose loss is
lower under the target model than under the corpus model resembles the target.

The count tables grow with the corpus, so they are never sent to every task.
Documents lie in blocks; a block asks for the n-grams that it holds, and gets back
their losses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textblocks as tb

U64 = np.uint64
ORDER = 5
# N-grams are dealt by the two bytes before the last, so the counts of all orders
# from this one on are complete in their bucket.
LOWEST_ORDER = 3
# Weight of the lower order's prediction, in counts.
SMOOTHING = 4.0
PIECE = 2 << 20
COUNTS = np.dtype([("gram", "u8"), ("target", "u4"), ("all", "u4")])
LOSSES = np.dtype([("gram", "u8"), ("target", "f4"), ("all", "f4")])


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the four before it in its text, as one number.

    Before a text's first byte stand zeros.
    """
    grams = data.astype(U64)
    for k in range(1, ORDER):
        grams[k:] |= data[:-k].astype(U64) << U64(8 * k)
    for k in range(ORDER - 1):
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        grams[at] &= U64((1 << 8 * (k + 1)) - 1)
    return grams


def _slices(column: pa.Array):
    """(first row, bytes, offsets) of parts of a column with a bounded text size."""
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    row = 0
    for piece in tb.pieces(iter([batch]), "text", PIECE):
        yield row, *tb.text_buffer(piece.column("text"))
        row += piece.num_rows


def _count_block(buckets: int):
    def run(table: pa.Table, targets: pa.Table) -> pa.Table:
        trusted = pa.compute.is_in(table["doc_id"], targets["id"].combine_chunks()).to_numpy().astype(np.int64)
        grams, counts = [], []
        for row, data, offsets in _slices(table["text"].combine_chunks()):
            mark = np.repeat(trusted[row:row + len(offsets) - 1], np.diff(offsets)).astype(U64)
            found, n = np.unique(byte_grams(data, offsets) << U64(1) | mark, return_counts=True)
            grams.append(found)
            counts.append(n)
        marked = np.concatenate(grams)
        found, place = np.unique(marked >> U64(1), return_inverse=True)
        n = np.concatenate(counts)
        records = np.empty(len(found), COUNTS)
        records["gram"] = found
        records["all"] = np.bincount(place, n, len(found))
        records["target"] = np.bincount(place, n * (marked & U64(1)), len(found))
        packed = tb.packed(records, tb.mix((found >> U64(8)) & U64(0xFFFF)), buckets)
        block = pa.array(np.full(packed.num_rows, table["block"][0].as_py()), pa.int32())
        return pa.Table.from_batches([packed.append_column("block", block)])
    return run


def predicted_loss(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Loss in bits of each n-gram's last byte; ``grams`` are distinct."""
    chance = np.full(len(grams), 1 / 256)
    for order in range(LOWEST_ORDER, ORDER + 1):
        def total(keys: np.ndarray) -> np.ndarray:
            _, place = np.unique(keys, return_inverse=True)
            return np.bincount(place, counts)[place]
        suffix = grams & U64((1 << 8 * order) - 1)
        chance = (total(suffix) + SMOOTHING * chance) / (total(suffix >> U64(8)) + SMOOTHING)
    return -np.log2(chance)


def _losses(scale: float):
    """Losses of a bucket's n-grams, returned to every block that asked."""
    def run(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, COUNTS) for x in table["records"].to_pylist()]
        records = np.concatenate(asked)
        grams, place = np.unique(records["gram"], return_inverse=True)
        out = np.empty(len(records), LOSSES)
        out["gram"] = records["gram"]
        for name, weight in (("target", 1.0), ("all", scale)):
            counts = np.bincount(place, records[name], len(grams)) * weight
            out[name] = predicted_loss(grams, counts)[place]
        ends = np.cumsum([len(a) for a in asked])
        return pa.table({"block": table["block"], "losses": pa.array(
            [x.tobytes() for x in np.split(out, ends[:-1])], pa.binary())})
    return run


def _score_block(texts: pa.Table, losses: pa.Table) -> pa.Table:
    known = np.concatenate([np.zeros(0, LOSSES), *(np.frombuffer(x, LOSSES) for x in losses["losses"].to_pylist())])
    known = known[np.argsort(known["gram"])]
    sums = {"target": [], "all": []}
    sizes = []
    for _, data, offsets in _slices(texts["text"].combine_chunks()):
        rows = len(offsets) - 1
        # Sorted by n-gram, the lookups walk through the table once.
        keys = np.sort(byte_grams(data, offsets) << U64(24) | np.repeat(np.arange(rows, dtype=U64), np.diff(offsets)))
        place = np.searchsorted(known["gram"], keys >> U64(24))
        row = (keys & U64((1 << 24) - 1)).astype(np.int64)
        for name in sums:
            sums[name].append(np.bincount(row, known[name][place], rows))
        sizes.append(np.diff(offsets))
    n = np.concatenate(sizes)
    target, everything = (np.concatenate(sums[c]) / np.maximum(n, 1) for c in ("target", "all"))
    return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array(n, pa.int64()),
                     "target_loss": target, "background_loss": everything})


def score_cross_entropy(documents: DataFrame, target: DataFrame,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Losses per byte of every text under both models, and their difference.

    ``target`` lists the ids of target documents, all of which train the target
    model.  Columns: ``doc_id``,
    ``n_tokens`` (bytes), ``target_loss``, ``background_loss`` (bits) and
    ``difference``, target minus background; the lower, the closer to the target.

    A null text is empty; empty texts have losses of 0.  Repeated rows and null
    ids stay, one row each.  Other columns are ignored.
    """
    spark = documents.sparkSession
    blocks_of_texts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = target.select("doc_id").distinct()
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks_of_texts)).cast("int"))
    # Only ids and sizes are joined, so that texts are dealt once, to their blocks.
    size = F.octet_length("text").cast("long").alias("size")
    targets = blocks.select("doc_id", F.col("block").alias("at"), size).join(ids, "doc_id").select(
        F.col("doc_id").alias("id"), "at", "size")
    total, wanted = blocks.agg(F.sum(size)).first()[0], targets.agg(F.sum("size")).first()[0]
    dealt = blocks.groupBy("block")
    asked = dealt.cogroup(targets.groupBy("at")).applyInArrow(
        _count_block(tb.hash_buckets(spark)), "bucket int, records binary, block int")
    losses = asked.groupBy("bucket").applyInArrow(_losses((wanted or 0) / (total or 1)), "block int, losses binary")
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = dealt.cogroup(losses.groupBy("block")).applyInArrow(
        _score_block, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
