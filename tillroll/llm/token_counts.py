"""Tokens per document, counted once per distinct pre-token.

A byte-level BPE tokenizer never merges across pre-tokens, so a text's token
count is the sum over its distinct pre-tokens of frequency times pieces.  The
two sides are joined inside each task: a shuffled join would move a row per
document and distinct word, several times the input.  Token ids are never kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import pieces

# Where the tokenizer's own pattern surely splits: before a word with its one
# leading space, and around white space.
PRE_TOKENS = re.compile(rb" ?[^\x09-\x0d ]+|[\x09-\x0d ]+(?![^\x09-\x0d ])|[\x09-\x0d ]+")
# White space beyond ASCII, which the tokenizer joins to white space beside it.
RARE_SPACE = re.compile(r"[^\S\t-\r ]")
# Pre-tokens that a worker remembers; beyond that it starts anew.
REMEMBERED = 600_000
# Marks a pre-token whose split depends on its neighbours: the text is encoded whole.
WHOLE = 1 << 50


class PieceCounts:
    """Number of tokens of pre-tokens, each distinct one encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, int] = {}

    def learn(self, pre_tokens: Iterable[bytes]) -> None:
        new = [p for p in pre_tokens if p not in self.known]
        texts = [p.decode() for p in new]
        for p, text, coded in zip(new, texts, self._encode(texts)):
            self.known[p] = WHOLE if RARE_SPACE.search(text) or any(t in text for t in self.added) else len(coded.ids)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def count(self, texts: list[bytes]) -> list[int]:
        frequencies = [Counter(PRE_TOKENS.findall(t)) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*frequencies))
        totals = [sum(map(mul, f.values(), map(self.known.__getitem__, f))) for f in frequencies]
        for i, total in enumerate(totals):
            if total >= WHOLE:
                totals[i] = len(self._encode([texts[i].decode()])[0].ids)
        return totals


_COUNTERS: dict[str, PieceCounts] = {}


def _count(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _COUNTERS:
            _COUNTERS[tokenizer] = PieceCounts(tokenizer)
        for batch in pieces(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(map(len, texts), pa.int64()),
                "n_tokens": pa.array(_COUNTERS[tokenizer].count(texts), pa.int64())})
    return run


def count_tokens(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer`` is the path of a ``tokenizers`` file with byte-level BPE and
    its standard split pattern, readable on every executor.  Counts equal those
    of encoding each whole text without added begin or end tokens.

    One row per input row; repeated rows and null ids stay.  A null text is
    empty and has no tokens.  Other columns are ignored.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_count(tokenizer), f"doc_id {kind}, n_bytes long, n_tokens long")
