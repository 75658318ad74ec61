"""Hashing of words and byte strings over whole Arrow batches of text.

A batch's texts lie in one buffer with offsets, so numpy can work on all of
them at once.  Hashes are prefix polynomial hashes modulo 2**64: the hash of
any range of bytes comes from two prefix sums.  Words are ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

U64 = np.uint64
SEED = 20240229
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed at a time: bounds the eight-byte prefix sums of a long text.
CHUNK = 1 << 20

# A random 64-bit value per byte; and the same with A-Z hashed as a-z.
BYTE_VALUES = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=U64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False
# Letters and digits only, where punctuation does not count; all bytes beyond ASCII.
IS_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, CHUNK + 4096), base, U64)
        known[0] = 1
        _POWERS[base] = known = np.cumprod(known, dtype=U64)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Prefix sums from which :func:`range_hashes` takes the hash of any range."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(values[data] * _powers(BASE, len(data))[:len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of bytes start..end; equal bytes give equal hashes at any place."""
    return (prefix[end] - prefix[start]) * _powers(BASE_INVERSE, len(prefix))[start]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                is_word: np.ndarray = IS_WORD
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word of every text: (start, end, hash, first word of each text).

    The last array has one more entry than there are texts.  ``lower`` ignores
    the case of A-Z; ``is_word`` tells which bytes words are made of.
    """
    inside = is_word[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside.copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside.copy()
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(start), U64)
    values = LOWER_VALUES if lower else BYTE_VALUES
    i = 0
    while i < len(start):
        k = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK, "right")))
        low = start[i]
        prefix = prefix_hashes(data[low:end[k - 1]], values)
        hashes[i:k] = range_hashes(prefix, start[i:k] - low, end[i:k] - low)
        i = k
    return start, end, mix(hashes), np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text.

    Returns an array aligned with ``words`` (the run that starts there) and a
    mask of the starts whose run stays inside its text.
    """
    out = np.zeros(len(words), U64)
    for k in range(size):
        part = words[k:]
        out[:len(part)] = out[:len(part)] * U64(BASE) + part
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    return mix(out), left >= size


def hash_buckets(spark: SparkSession) -> int:
    """Groups to deal hashed records into: a few per shuffle partition.

    A group is worked on as a whole by one Python worker, so it must be smaller
    than what a shuffle partition may hold.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(records: np.ndarray, key: np.ndarray, buckets: int, column: str = "records"
           ) -> pa.RecordBatch:
    """One row per bucket with its records as bytes, for a cheap shuffle."""
    bucket = (key % U64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(bucket))
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[cuts], pa.int32()),
        column: pa.array([records[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def unpacked(table: pa.Table, dtype: np.dtype, column: str = "records") -> np.ndarray:
    """The records of all rows of a bucket."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 2 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches at rows, so that a piece holds about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
