"""Distributed numbering operators against Spark's plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.dedup import latest_per_key
from tillroll.operators.sequence import with_group_row_number, with_rank, with_row_number
from tillroll.operators.topk import top_k, top_k_per_group


def _rows(seed, n=3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # a hot key holding a third of the rows, NULL keys and repeated values
        g = 7 if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else rnd.randint(1, 60))
        v = None if rnd.random() < 0.05 else rnd.randint(0, 40)
        out.append((i, g, v, rnd.choice(["a", "b", None, "A"])))
    return out


@pytest.fixture(scope="module", params=[1, 2])
def df(spark, request):
    return spark.createDataFrame(_rows(request.param), "id bigint, g bigint, v int, s string")


def test_row_number_matches_window(df):
    order = [F.col("v").asc_nulls_first(), F.col("s").desc_nulls_last(), F.col("id").asc()]
    ours = with_row_number(df, order, "rn", num_partitions=5)
    plain = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_row_number_on_empty_input(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert with_row_number(empty, ["id"], "rn").count() == 0


def test_group_row_number_matches_window(df):
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    ours = with_group_row_number(df, ["g"], order, "rn", num_partitions=6)
    plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(ours.collect()) == sorted(plain.collect())


@pytest.mark.parametrize("descending", [False, True])
def test_rank_matches_window(df, descending):
    ours = with_rank(df, ["v"], ["id"], descending, "rk", num_partitions=4)
    col = F.col("v").desc() if descending else F.col("v").asc()
    plain = df.withColumn("rk", F.rank().over(Window.orderBy(col)))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_latest_per_key_brute_force(df):
    got = {r.g: r.id for r in latest_per_key(
        df, ["g"], [F.col("v").desc_nulls_first(), F.col("id").asc()]).collect()}
    best = {}
    for r in df.collect():
        key = (0 if r.v is None else 1, -(r.v or 0), r.id)
        if r.g not in best or key < best[r.g][0]:
            best[r.g] = (key, r.id)
    assert got == {g: v[1] for g, v in best.items()}


def test_top_k_per_group_and_top_k(df):
    got = top_k_per_group(df, ["g"], [F.col("id").desc()], 3, "rk").collect()
    expected = {}
    for r in df.collect():
        expected.setdefault(r.g, []).append(r.id)
    for g, ids in expected.items():
        mine = sorted((r.rk, r.id) for r in got if r.g == g)
        assert [i for _, i in mine] == sorted(ids, reverse=True)[:3]
    head = top_k(df, [F.col("id").desc()], 5, "rk").collect()
    assert [r.id for r in sorted(head, key=lambda r: r.rk)] == sorted(
        [r.id for r in df.collect()], reverse=True)[:5]


def test_aggregate_with_distinct_matches_native(df):
    from tillroll.operators.aggregate import aggregate_with_distinct
    from compare import canon
    ours = aggregate_with_distinct(df, ["g", F.upper("s").alias("su")],
                                   [F.sum("v").alias("total"), F.count(F.lit(1)).alias("n")],
                                   {"dv": "v", "did": "id"})
    native = df.groupBy("g", F.upper("s").alias("su")).agg(
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("v").alias("dv"), F.count_distinct("id").alias("did"))
    assert canon(ours.collect()) == canon(native.collect())
