"""Near copies and repeated strings against brute force."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tillroll.llm import components
from tillroll.llm.repeated_spans import _equal_runs, _runs, remove_repeated_spans
from tillroll.llm.similar_sets import similar_documents
from tillroll.session import cut_lineage


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def classes(rows, size, percent):
    """doc_id -> (set size, least id reachable by links), comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in rows}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


def near_copies(count, words=80):
    """Made-up copies of one text, each with another word changed."""
    base = [f"w{i * 7 % 61}x{i}" for i in range(words)]
    return [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(count)]


def test_similar_documents_match_all_pairs(table, odd_texts):
    rows = list(enumerate(odd_texts + near_copies(25)))
    for size, percent in ((3, 90), (5, 80)):
        found = similar_documents(table(rows), size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows, size, percent)


def test_family_split_over_several_leaves(table, monkeypatch):
    from tillroll.llm import similar_sets

    monkeypatch.setattr(similar_sets, "LEAF_SHINGLES", 500)
    rows = list(enumerate(near_copies(30)))
    found = similar_documents(table(rows), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes(rows, 3, 90)


def test_similar_documents_null_ids_repeated_rows_and_empty_table(table):
    text = near_copies(1)[0]
    rows = similar_documents(table([(None, text), (4, text), (4, text), (9, None)]), 3, 90).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == {(None, None): 1, (4, None): 2, (9, 9): 1}
    assert similar_documents(table([])).collect() == []


def kept_texts(rows, length):
    """Kept bytes and removed runs, from every string of ``length`` bytes."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            piece = data[at:at + length]
            if piece in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(piece)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_spans_match_every_string(table, odd_texts):
    passage = " ".join(f"shared{i}" for i in range(20))
    rows = list(enumerate(odd_texts + near_copies(10) + [f"start {k} {passage} {k} end" for k in range(8)]))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_repeated_spans(table(rows), 100).collect()}
    assert found == kept_texts(rows, 100)


def test_repeated_spans_inside_one_text_and_null_ids(table):
    rows = [(1, "ab" * 300), (2, "x" * 99), (3, "x" * 100), (4, "x" * 101), (5, "abc" * 200), (6, "ab" * 55)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_repeated_spans(table(rows)).collect()}
    assert found == kept_texts(rows, 100)
    assert remove_repeated_spans(table([])).collect() == []
    null = remove_repeated_spans(table([(None, "y" * 120), (1, "y" * 120)])).collect()
    assert {r.doc_id: r.n_removed for r in null} == {None: 119, 1: 120}


def test_texts_without_repeats_need_no_suffix_sort():
    # Made-up texts of random letters: no two runs share a gram.
    texts = np.random.default_rng(2).integers(97, 123, (4, 1_000_000), np.uint8)
    batches = [pa.RecordBatch.from_pydict({"doc": pa.array([i]), "text": pa.array([t.tobytes().decode()])})
               for i, t in enumerate(texts)]
    dealt = pa.Table.from_batches(_runs(100, 64)(iter(batches)))
    for bucket in range(64):
        runs = dealt.filter(pa.compute.equal(dealt["bucket"], bucket))
        assert runs.num_rows and _equal_runs(runs).num_rows == 0


def test_steps_of_a_small_graph_are_one_file_each(spark, monkeypatch):
    files = []

    def written(df, name):
        out = cut_lineage(df, name)
        files.append(len(out.inputFiles()))
        return out

    monkeypatch.setattr(components, "cut_lineage", written)
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50)], "a long, b long")
        found = {(r.node, r.component) for r in components.connected_components(chain).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {(i, 0) for i in range(41)} | {(50, 50), (60, 50)}
    assert len(files) > 2 and set(files[1:]) == {1}
