"""Phrase mining against counting all phrases in Python."""

import random
import re
from collections import Counter, defaultdict

from tillroll.llm.collocations import mine_collocations


def by_hand(rows, least, top=2000):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, all_counts in counts.items():
        known = {p: a for p, a in all_counts.items() if a >= least}
        inner = Counter()
        for phrase, a in known.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inner[phrase[i:i + size]] = max(inner[phrase[i:i + size]], a)
        scored = []
        for p, a in known.items():
            if len(p) > 1 and 100 * inner[p] < 80 * a:
                score, k = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def rows_of(found):
    return sorted(map(tuple, found.collect()))


def test_random_texts_equal_counting(spark):
    # Made-up texts of few words, so that phrases repeat.
    pick = random.Random(8)
    words = ["Red", "red", "fox", "é", "Éa", "a\x1cb", "x", "y", "z", "the", "of", "and"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".\n", "!", "\r"]
    rows = [(pick.choice(["en", "en", "de", None, "und"]),
             "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "one very fixed phrase here")] * 40 + [("en", None), (None, ""), ("de", " \n ")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for least in (3, 30):
        assert rows_of(mine_collocations(docs, least)) == by_hand(rows, least)


def test_words_count_where_their_phrases_are_missing(spark):
    # Made-up texts; each partition is a shard of its own, the second without any frequent pair.
    rows = [("en", "warm bread")] * 30 + [("en", "bread. warm. bread")] * 20
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows[:30], 1).union(
        spark.sparkContext.parallelize(rows[30:], 1)), "lang string, text string")
    assert rows_of(mine_collocations(docs)) == by_hand(rows, 30) == [
        ("en", 1, "warm bread", 30, 50, 70, 120, 500_000)]


def test_texts_in_shards_of_their_own(spark):
    # Made-up texts, one per partition: no shard alone knows a frequent word.
    rows = [("en", "old mill. mill"), ("en", "old mill road"), ("en", "the road"), ("en", "old. the")] * 3
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "lang string, text string")
    assert rows_of(mine_collocations(docs, 4)) == by_hand(rows, 4) != []


def test_top_phrases_and_odd_rows(spark, table, odd_texts):
    rows = [*enumerate(odd_texts), (None, "la la la"), (1, "la la la")]
    docs = table(rows).withColumnRenamed("source", "lang")
    expected = [r for r in by_hand([("s", t) for _, t in rows], 3) if r[1] <= 5]
    assert rows_of(mine_collocations(docs, 3, top=5)) == expected


def test_no_phrases(table):
    docs = table([(1, "too rare")]).withColumnRenamed("source", "lang")
    assert mine_collocations(docs).count() == 0
    assert mine_collocations(docs.where("doc_id > 1")).count() == 0
