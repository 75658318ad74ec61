"""Quality rules: plain text statistics, then a likelihood ratio of n-grams.

Words and word pairs are hashed into a fixed number of slots.  Two multinomials
over the slots are counted, one from trusted documents and one from the whole
corpus.  A document's score is its mean log-likelihood ratio per n-gram: above
zero, it looks more like the trusted documents than the corpus does.  A fixed
threshold decides on every document, so equal texts get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textblocks as tb

U64 = np.uint64
SLOTS = 1 << 16
# Trusted documents that the target multinomial is counted from, at most.
TRUSTED = 20_000
THRESHOLD = -0.13
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def ngram_slots(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slot, text) of every word and every pair of neighbouring words."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs, whole = tb.shingle_hashes(words, first, 2)
    hashes = np.concatenate([words, pairs[whole]])
    return (hashes >> U64(48)).astype(np.int64) % SLOTS, np.concatenate([row, row[whole]])


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for batch in tb.pieces(batches, "text"):
        _, _, words, first = tb.word_hashes(*tb.text_buffer(batch.column("text")))
        slots, row = ngram_slots(words, first)
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        raw += np.bincount(slots, minlength=SLOTS)
        target += np.bincount(slots[trusted[row]], minlength=SLOTS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int32()), "raw": raw[used],
                                      "target": target[used]})


def slot_ratios(documents: DataFrame, trusted: DataFrame, most_trusted: int = TRUSTED) -> np.ndarray:
    """Log-likelihood ratio of every slot, counted over all documents.

    ``trusted`` holds the ids of trusted documents; by a hash of the id, at most
    ``most_trusted`` of them count, so their ids can be sent to every task.
    """
    ids = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
                  .withColumn("trusted", F.lit(True)))
    marked = documents.join(F.broadcast(ids), "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = (marked.mapInArrow(_count_slots, "slot int, raw long, target long")
                    .groupBy("slot").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy())
    raw, target = np.ones(SLOTS), np.ones(SLOTS)  # one added everywhere
    raw[counts[:, 0]] += counts[:, 1]
    # The trusted counts are brought to the corpus' size before one is added.
    if trusted_total := counts[:, 2].sum():
        target[counts[:, 0]] += counts[:, 2] * (counts[:, 1].sum() / trusted_total)
    else:
        target = raw
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def text_statistics(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The statistics of each text, its word hashes, and each text's first word."""
    data, offsets = tb.text_buffer(column)
    start, end, words, first = tb.word_hashes(data, offsets)
    per_text = lambda flags, at: np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])
    # UTF-8 continuation bytes start no character; white space is no word.
    characters = ((data & 0xC0) != 0x80) & tb.IS_WORD[data]
    windows, whole = tb.shingle_hashes(words, first, 3)
    at = np.flatnonzero(whole)
    row = np.searchsorted(first, at, "right") - 1
    key = tb.mix(windows[at] + tb.mix(row.astype(U64)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[again + k] = True
    lines = []
    for text in column.cast(pa.binary()).to_pylist():
        full = [line for line in (text or b"").split(b"\n") if line.strip()]
        lines.append(len(full) - len(set(full)))
    return ({"n_words": np.diff(first), "word_chars": per_text(characters, offsets),
             "n_symbols": per_text(SYMBOLS[data], offsets), "n_dup_lines": np.array(lines, np.int64),
             "n_repeat_words": per_text(repeated, first)}, words, first)


def _judge(ratios: np.ndarray, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, "text"):
            statistics, words, first = text_statistics(batch.column("text"))
            slots, row = ngram_slots(words, first)
            total = np.bincount(row, ratios[slots], batch.num_rows)
            score = total / np.maximum(1, np.bincount(row, minlength=batch.num_rows))
            n, repeated = statistics["n_words"], statistics["n_repeat_words"]
            failed = (n < 50) | (100 * repeated > 50 * n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **statistics, "base_failed": failed,
                "score": score, "kept": ~failed & (score >= threshold)})
    return run


def judge_quality(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                  most_trusted: int = TRUSTED, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, score and verdict for every document.

    ``trusted`` lists the ids of documents known to be good.  Columns: ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in three-word windows
    that occur again), ``base_failed`` (under 50 words, or over half of them
    repeated), ``score`` and ``kept``.

    A null text is empty and fails; its score is 0.  Without trusted documents
    every score is 0.  Repeated rows and null ids stay, one row each.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ratios = slot_ratios(texts, trusted, most_trusted)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_judge(ratios, threshold),
                            f"doc_id {kind}, {STATISTICS}, base_failed boolean, score double, kept boolean")
