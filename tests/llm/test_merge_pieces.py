"""SentencePiece encoding against the sentencepiece library."""

import os
import random

import pytest

from tillroll.llm.merge_pieces import MergePieces, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    sentencepiece = pytest.importorskip("sentencepiece")
    if not os.path.exists(MODEL):
        pytest.skip("no tokenizer files")
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts_equal_the_library(library):
    pick = random.Random(5)
    letters = list("aabcdeéhilnorstTHE  \n\t.,'-()<>/019 　▁\x00\r\xa0ﬁ漢İ") + ["    ", "ing", "http://", "😀"]
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 30))) for _ in range(20_000)]
    texts += ["".join(pick.choices(names, k=pick.randint(1, 5))) for _ in range(20_000)]
    texts += [c * n for c in " -=." for n in range(80)]
    coded = MergePieces(MODEL).encode([t.encode() for t in texts])
    for text, ids, expected in zip(texts, coded, library.encode(texts, num_threads=1)):
        assert memoryview(ids).cast("i").tolist() == expected + [library.eos_id()], repr(text)


def test_odd_rows_encode_and_decode(library, table, odd_texts):
    docs = table([*enumerate(odd_texts), (None, "no id"), (1, "again"), (1, "again")])
    coded = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    assert len(coded) == docs.count()
    expected = sorted((str(r.doc_id), library.encode(r.text or "") + [library.eos_id()]) for r in docs.collect())
    assert sorted((str(r.doc_id), r.ids) for r in coded) == expected
    assert all(r.text == library.decode(r.ids) for r in coded)


def test_empty_table(library, table):
    assert encode_pieces(table([(1, "x")]).where("doc_id > 1"), MODEL).count() == 0
