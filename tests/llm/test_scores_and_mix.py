"""Mixing, quality, cross-entropy, leaks and toxicity on small made-up texts."""

import math
import random
import re
from collections import Counter

from tillroll.llm.cross_entropy import score_cross_entropy
from tillroll.llm.mixing import mix_sources, take_copies
from tillroll.llm.quality_ratio import judge_quality
from tillroll.llm.string_tiling import leaked_items, tile
from tillroll.llm.toxicity import Symbols, clause_features, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "the quiet garden held many old trees and small birds sang there every morning".split()
JUNK = "|| $$$ win### click&&& %%% buy>>> <<< zzz".split()


def prose(seed, words, pool):
    draw = random.Random(seed)
    return " ".join(draw.choice(pool) + str(draw.randrange(5)) for _ in range(words))


def test_mix_meets_targets(spark, table):
    rows = [(i, prose(i, 20 + i % 60, GOOD), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    documents = table(rows + [(700, None, "a"), (701, " ", "b")])
    mixed = mix_sources(documents).collect()
    assert len(mixed) == 602
    taken, target, size = Counter(), {}, {}
    for r in mixed:
        assert r.size == len(WORD.findall(dict((i, t) for i, t, _ in rows).get(r.doc_id, "")))
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 60 for s in target)
    again = {r.doc_id: r.taken for r in mix_sources(documents).collect()}
    assert again == {r.doc_id: r.taken for r in mixed}
    copies = take_copies(documents, mix_sources(documents))
    assert copies.columns == documents.columns
    assert copies.count() == sum(r.copies for r in mixed)
    assert mix_sources(table([])).collect() == []


def test_quality_statistics_and_verdict(spark, table, odd_texts):
    rows = ([(i, prose(i, 120, GOOD)) for i in range(80)] + [(i, prose(i, 120, JUNK)) for i in range(80, 120)]
            + list(enumerate(odd_texts, 200)))
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    found = {r.doc_id: r for r in judge_quality(table(rows), trusted).collect()}
    for i, text in rows:
        text, seen, repeated_lines = text or "", set(), 0
        words = WORD.findall(text)
        for line in filter(WORD.search, text.split("\n")):
            repeated_lines += line in seen
            seen.add(line)
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert tuple(found[i])[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert all(found[i].kept for i in range(80)) and not any(found[i].kept for i in range(80, 120))


def test_cross_entropy_prefers_target_text(spark, table):
    rows = [(i, prose(i, 60, GOOD)) for i in range(60)] + [(i, prose(i, 60, JUNK)) for i in range(60, 90)]
    target = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    found = {r.doc_id: r for r in score_cross_entropy(table(rows + [(99, None), (None, "")]), target).collect()}
    assert max(found[i].difference for i in range(60)) < min(found[i].difference for i in range(60, 90))
    assert found[99].n_tokens == found[99].difference == found[None].difference == 0
    assert found[0].n_tokens == len(rows[0][1].encode())


def test_every_target_trains_the_target_model(spark):
    docs = spark.range(20_300).selectExpr("id as doc_id", "concat('text ', id * 7919) as text")
    scores = score_cross_entropy(docs, docs.select("doc_id"))
    assert scores.where("difference = 0").count() == 20_300


def test_cross_entropy_joins_no_texts(spark):
    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    docs = spark.range(20).selectExpr("id as doc_id", "concat('text ', id) as text")
    plan = score_cross_entropy(docs, docs.select("doc_id"))._jdf.queryExecution().optimizedPlan()
    joined = [node.output().toString() for node in nodes(plan) if node.nodeName() == "Join"]
    assert joined and not any("text#" in columns for columns in joined)


def test_tiles_are_greedy_and_do_not_overlap():
    # Item words 0-9 occur as 5-9 and then 0-4; words 3-8 also occur later, overlapping both.
    seeds = [(0, 5), (5, 0), (20, 3), (21, 4)]
    assert sorted(tile(seeds, 5)) == [(20, 3, 6)]
    assert sorted(tile(seeds[:2], 5)) == [(0, 5, 5), (5, 0, 5)]
    assert tile([], 5) == []


def test_reordered_leaks_are_found(spark, table):
    item = [f"item{i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short one")], "item_id long, text string")
    filler = prose(5, 300, GOOD)
    rows = [(1, f"{filler} {' '.join(item)} {filler}"), (2, " ".join(item[15:]) + f". {filler} " + " ".join(item[:15])),
            (3, " ".join(item).upper() + "!!"), (4, " ".join(item[:10]) + filler), (5, filler), (6, None)]
    found = leaked_items(table(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.covered, r.n_tiles) for r in found} == {(1, 1, 30, 1), (2, 1, 30, 2), (3, 1, 30, 1)}


def test_toxicity_ranks_unseen_documents(spark, table):
    # "grobnik" and "vilthor" are made-up insults.
    def text(i):
        insult = f" you {'grobnik' if i % 2 else 'vilthor'} , you are a grobnik . " if i % 4 == 0 else " "
        return prose(i, 40, GOOD) + insult + prose(i + 1000, 40, GOOD)

    rows = [(i, text(i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(table(rows + [(900, None), (None, "")]), labels).collect()}
    assert len(found) == 402
    assert min(found[i] for i in range(300, 400, 4)) > 0.5 > max(found[i] for i in range(300, 400) if i % 4)
    assert found[900] == found[None] < 0.3


def test_grammar_weighs_clauses():
    # "grobnik" is a made-up insult.
    symbols = Symbols({"grobnik": 3.0})

    def weight(text):
        return round(math.expm1(clause_features(text, symbols)[0]), 6)

    plain, attack = weight("What a grobnik."), weight("You grobnik!")
    assert attack > plain == weight("You, what a grobnik") > weight("You are no grobnik") > 0
    reported = weight("He said you grobnik")
    assert reported < attack
    assert reported == weight("He said: you grobnik") == weight('He said, "you grobnik"') == weight("He said, well, you grobnik")
    assert weight("He said it. You grobnik") == attack
    assert weight("I will kill you") > weight("I will not kill you") and weight("He told me: I will kill you") < weight("I will kill you")
    assert weight("They are going on killing") > weight("The storm killed two") > weight("A quiet morning") == 0
    assert weight("") == weight(", : ,") == 0


def test_toxicity_of_odd_input(spark, table, odd_texts):
    rows = list(enumerate(odd_texts)) + [(0, "again"), (None, "you grobnik " * 50_000)]
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score < 0.3 for r in score_toxicity(table(rows), none).collect()} == {True}
    assert score_toxicity(table(rows), none).count() == len(rows)
    assert score_toxicity(table([]), none).collect() == []
