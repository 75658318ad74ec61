"""Token ids in ORC files, in document order.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel.  Each stripe has row indexes, and a Bloom filter on ``doc_id``, so
that a lookup of a few documents skips the others.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.textblocks import pieces

# Words, and parts of words, that a worker remembers; beyond that it starts anew.
REMEMBERED = 600_000
# Punctuation that the tokenizer parts from letters before it.
MARKS = ".,;:!?$%&*#|<>()[]{}\"-"
LATIN_END = "\u0250"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordIds(dict):
    """Token ids of words, each distinct one encoded when it is first looked up.

    For byte-level tokenizers that lower-case, drop white space, and merge neither
    across it nor between letters and punctuation.  So a word of letters with marks
    behind it is put together from those two parts, which recur far more often.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[bytes], end: int) -> list[bytes]:
        """Each text's ids and the end id, as little-endian 32-bit integers."""
        for known in (self, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        last = array("I", [end]).tobytes()
        return [b"".join(map(self.__getitem__, t.split())) + last for t in texts]

    def __missing__(self, word: bytes) -> bytes:
        letters, rest = split_marks(word.decode())
        ids = self.parts.get(letters) if letters else b""
        if ids is None:
            # Lower-case letters need no normalizing or splitting, only the merges.
            plain = letters if letters.isascii() else self.as_bytes(letters)[0][0]
            ids = self.parts[letters] = array("I", [t.id for t in self.merge(plain)]).tobytes()
        if rest:
            more = self.parts.get(rest)
            if more is None:
                coded = self.tokenizer.encode(rest, add_special_tokens=False)
                more = self.parts[rest] = array("I", coded.ids).tobytes()
            ids += more
        self[word] = ids
        return ids


def split_marks(word: str) -> tuple[str, str]:
    """The letters of a word in lower case, and the marks behind them.

    Any other word is all marks.  Only Latin letters count that are letters in lower
    case too: others may end in a sign that the tokenizer joins to the marks.
    """
    letters = word.rstrip(MARKS)
    if letters.isascii() and letters.isalpha():
        return letters.lower(), word[len(letters):]
    if letters and max(letters) < LATIN_END and letters.isalpha() and letters.lower().isalpha():
        return letters.lower(), word[len(letters):]
    return "", word


_ENCODERS: dict[str, WordIds] = {}


def _encode(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = WordIds(tokenizer)
        part, at = TaskContext.get().partitionId(), 0
        for batch in pieces(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            ids = _ENCODERS[tokenizer].encode(texts, end)
            sizes = np.array([len(x) // 4 for x in ids])
            ends = np.cumsum(sizes)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "part": pa.array(np.full(len(ids), part), pa.int32()),
                "at": pa.array(at + ends - sizes, pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends), pa.int32()), values)})
            at += int(ends[-1])
    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add the ``end`` id, and write ORC files in id order.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space,
    readable on every executor.  A file's rows hold ``doc_id``, its ``part``,
    the ids before it in that part (``at``), ``n_tokens`` and ``ids``.

    A null text is empty and has only the end id.  A null doc_id comes first,
    and repeated ids follow each other by text.  Other columns are ignored.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    (texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
          .mapInArrow(_encode(tokenizer, end), f"doc_id {kind}, part int, at long, n_tokens long, ids array<int>")
          .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    files = spark.read.orc(path)
    # One row per part, so the running total and the broadcast stay small.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values = ids.values.to_numpy().astype("<i4", copy=False)
        at = ids.offsets.to_numpy().tolist()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, over the ids as little-endian 32-bit integers."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(_checksums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
