"""SentencePiece BPE encoding by a table of last pieces, and decoding.

Every prefix of a text has one encoding, and so one last piece.  That piece is
the match ending there which is compatible with the last piece of the prefix
before it: merging the text of both gives back both.  An automaton finds the
matches, the table keeps one piece per prefix, and the ids are read backwards.

Texts are cut where no piece reaches over, and each distinct word is encoded once
per worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textblocks import pieces

SPACE = "▁"
# Words and pairs of pieces that a worker remembers; beyond that it starts anew.
REMEMBERED = 500_000


def word_pattern(pieces: Iterable[str]) -> bytes:
    """A pattern that cuts texts where none of the pieces reaches over.

    That is before spaces, and between an ASCII letter or digit and a mark: one of
    the ASCII characters that no piece has behind a letter or digit.
    """
    behind = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
    if any(side[1] == SPACE != side[0] for side in behind):
        return rb"(?s).+"
    joined = {side[1] for side in behind if side[0].isascii() and side[0].isalnum()}
    marks = b"".join(re.escape(bytes([i])) for i in range(128)
                     if not chr(i).isalnum() and chr(i) not in joined | {" "})
    if not marks:
        return b" *[^ ]+| +"
    return b" *[^ ][^ %b]*(?:(?<![0-9A-Za-z])[%b]+[^ %b]*)*| +" % (marks, marks, marks)


class MergePieces:
    """Pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.end = model.eos_id()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        plain = [i for i in range(size) if not (i in special or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.text = [b""] * size
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        self.split = re.compile(word_pattern(self.ids))
        # The two pieces whose merge makes a piece; a piece that merging never makes has none.
        self.halves: dict[str, tuple[str, str]] = {}
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.sizes = list(map(len, self.names))
        self.compatible: dict[int, bool] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            merged = self._merge(piece)
            if len(piece) == 1 or merged:
                self.matches.add_word(piece, (1 - len(piece), self.ids[piece]))
                self.halves[piece] = merged
        self.matches.make_automaton()
        self.words: dict[bytes, bytes] = {}

    def _merge(self, piece: str) -> tuple[str, str] | None:
        """The last merge that makes ``piece`` of its characters, if merging makes it."""
        symbols = list(piece)
        while len(symbols) > 2:
            best = max(range(len(symbols) - 1), key=lambda i: (
                self.score.get(symbols[i] + symbols[i + 1], -np.inf), -i))
            both = symbols[best] + symbols[best + 1]
            if both not in self.score:
                return None
            symbols[best:best + 2] = [both]
        return tuple(symbols) if len(symbols) == 2 else None

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the text of both pieces leaves these two.

        Looks back from the finished pieces to their characters: at no time may
        the two symbols at the border have been the best merge.
        """
        score, a, b = self.score, left, right
        before, first = -np.inf, True  # a merge at the border must not come before this one
        while True:
            both = score.get(a + b)
            if both is not None and (both > before or both == before and first):
                return False
            born_a = score[a] if len(a) > 1 else np.inf
            born_b = score[b] if len(b) > 1 else np.inf
            if born_a == born_b == np.inf:
                return True
            # Of equal scores the left merge comes first.
            if born_a < born_b:
                a, before, first = self.halves[a][1], born_a, False
            else:
                b, before, first = self.halves[b][0], born_b, True

    def _encode_word(self, word: str) -> bytes:
        # Id of each prefix's last piece; nothing merges over a character without one.
        last, known = [-1] * len(word), self.compatible
        for end, (start, piece) in self.matches.iter(word):
            if last[end] < 0:
                start += end
                if start and (before := last[start - 1]) >= 0:
                    fits = known.get(before << 32 | piece)
                    if fits is None:
                        fits = known[before << 32 | piece] = self._fits(self.names[before], self.names[piece])
                    if fits:
                        last[end] = piece
                else:
                    last[end] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at - 1]
            if piece >= 0:
                ids.append(piece)
                at -= self.sizes[piece]
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text and the end id, as 32-bit integers."""
        words = [self.split.findall(b" " + t.replace(SPACE.encode(), b" ")) if t else [] for t in texts]
        for known in (self.words, self.compatible):
            if len(known) > REMEMBERED:
                known.clear()
        for word in set().union(*words).difference(self.words):
            self.words[word] = self._encode_word(word.decode().replace(" ", SPACE))
        last = array("i", [self.end]).tobytes()
        return [b"".join(map(self.words.__getitem__, w)) + last for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        text = b"".join(map(self.text.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode(errors="replace")


_MODELS: dict[str, MergePieces] = {}


def _model(path: str) -> MergePieces:
    if path not in _MODELS:
        _MODELS[path] = MergePieces(path)
    return _MODELS[path]


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids = _model(path).encode(batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist())
            ends = np.cumsum([0] + [len(x) // 4 for x in ids])
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})
    return run


def encode_pieces(documents: DataFrame, model: str, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every text, with the model's end id behind them.

    ``model`` is the path of a SentencePiece BPE model with byte fallback that
    keeps texts as they are but for a space in front, readable on every executor.
    Ids equal those of the sentencepiece library without sampling.

    One row per input row; repeated rows and null ids stay.  A null or empty text
    has only the end id.  Other columns are ignored.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_encode(model), f"doc_id {kind}, ids array<int>")


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, at = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
            texts = [_model(path).decode(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield batch.append_column("text", pa.array(texts, pa.string()))
    return run


def decode_pieces(tokens: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that the ``ids`` of :func:`encode_pieces` stand for."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(
        _decode(model), f"doc_id {kind}, ids array<int>, text string")
