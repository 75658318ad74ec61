"""Token counts and files against the tokenizers library, archives by round trip."""

import base64
import hashlib
import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from tillroll.llm import warc
from tillroll.llm.token_counts import PieceCounts, count_tokens
from tillroll.llm.token_files import WordIds, read_token_files, token_checksums, write_token_files


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_whole_text_encoding(table, odd_texts):
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = list(enumerate(odd_texts + ["a  b", "x 　 y", "\n\n a\r\n", "we'll 12 345!?"]))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table(rows), path).collect()}
    assert found == {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                     for i, t in rows}
    assert count_tokens(table([(None, None), (None, None)]), path).count() == 2


def test_rare_letters_and_spaces_equal_the_library():
    pick = random.Random(2)
    letters = list("abcdeiIXYZ'’.,;:!?-()\"$%<>|09 \n\t") + ["İ", "ß", "ǅ", "é", "\u0307", "ª", "ſ", "漢", "😀", "<|endoftext|>"]
    letters += [chr(c) for c in range(0x3100) if chr(c).isspace()]
    rare = [chr(c) for c in range(0x41, 0x3000) if chr(c).isprintable()]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 14))) for _ in range(20_000)]
    texts += ["".join(pick.choices(rare, k=pick.randint(1, 4))) + pick.choice([".", ",", "--", ")"]) for _ in range(20_000)]
    coded = [t.encode() for t in texts]
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)
    assert PieceCounts(tokenizer("byte_bpe_50k.json")).count(coded) == [len(e.ids) for e in whole]
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode_batch(texts, add_special_tokens=False)
    found = WordIds(tokenizer("word_bpe_49k.json")).encode(coded, 1)
    assert [array("I", f).tolist() for f in found] == [e.ids + [1] for e in whole]


def test_token_files_round_trip(spark, table, odd_texts, scratch_dir):
    path = tokenizer("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = list(enumerate(odd_texts + ["It's. 'a'. don't! <|endoftext|> ab<|endoftext|> \u0130x. \u0391\u03a3. e\u0301. (hi) a--b-- 9."]))
    write_token_files(table(rows), scratch_dir + "/ids", path, 1)
    found = {r.doc_id: tuple(r)[1:] for r in token_checksums(read_token_files(spark, scratch_dir + "/ids")).collect()}
    start = 0
    for i, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_archives_round_trip(spark, scratch_dir, monkeypatch, chunk):
    # Small chunks apply in this process; workers keep the module's own size.
    monkeypatch.setattr(warc, "CHUNK", chunk)
    payload = "WARC/1.1\r\n\r\n\r\ntext é".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    records = b"\r\n\r\n".join(r for _, r in warc.record_chunks(
        3, "http://a/\r\nb", memoryview(payload), digest, None, "2026-01-01T00:00:00Z"))

    class Stream:
        def __init__(self, data):
            self.data, self.at = data, 0

        def read(self, size):
            self.at += size
            return self.data[self.at - size:self.at]

    assert list(warc.read_records(warc._Buffered(Stream(records + b"\r\n\r\n")))) == [
        (3, len(payload), digest, "response", None, True)]


def test_equal_payloads_become_revisits(spark, scratch_dir):
    long = "ü" * 1_500_000
    rows = [(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", long), (None, "u", "x"),
            (None, "u", "x"), (None, "u", "same"), (6, "u", "a\r\n\r\n\r\r\n\r\n\r\n\r\n"), (6, "u", "b"), (6, "u", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, scratch_dir + "/warc")
    records = warc.read_archives(spark, scratch_dir + "/warc").collect()
    assert len(records) == len(rows) and all(r.intact for r in records)
    assert sorted((r.record_type, r.refers_to or 0) for r in records if r.page_id is None) == [
        ("response", 0), ("response", 0), ("revisit", 2)]
    assert sorted(r.payload_bytes for r in records if r.page_id == 6) == [1, 1, 14]
    found = {r.page_id: r for r in records if r.page_id not in (None, 6)}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert found[5].payload_bytes == 3_000_000
    assert found[1].payload_digest == found[2].payload_digest


def test_archives_keep_any_line_ends(spark, scratch_dir):
    pick = random.Random(9)
    rows = [(i, None, "".join(pick.choices(["\r\n", "\r", "\n", "a", "\ufeff", "WARC/1.1"], k=pick.randint(0, 30)))) for i in range(400)]
    pages = spark.createDataFrame(rows + [(400, "u", "\r\n" * 700_001)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(3), scratch_dir + "/warc")
    found = warc.read_archives(spark, scratch_dir + "/warc").collect()
    assert all(r.intact for r in found)
    assert {r.page_id: r.payload_bytes for r in found} == {i: len(t.encode()) for i, _, t in rows} | {400: 1_400_002}
    assert warc.CHUNK < 1_400_002
    empty = scratch_dir + "/empty"
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0
