"""The refresh: one run clock, tag selection, reruns give identical tables."""

import os
from datetime import date, datetime

import pytest

from compare import canon
from tillroll.plans import jobs, marts
from tillroll.plans.refresh import MART_TAGS, mart_frames, publish_mart, refresh_from, source_warehouse, stage
from tillroll.schemas import RAW_TABLES
from tillroll.sources.tables import read_raw

RUN_TS = datetime(2026, 4, 26)


def _files(root, name):
    out = {}
    for base, _, files in os.walk(os.path.join(root, name)):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(base, f)
                out[p] = os.path.getmtime(p)
    return out


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("marts"))
    counts = {r.table_name: r.row_count
              for r in refresh_from(spark, sf0001, root, RUN_TS).collect()}
    return root, counts


def test_all_marts_written_with_counts(spark, built):
    root, counts = built
    assert set(counts) == set(MART_TAGS)
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(root, name)).count() == n
    years = sorted(d for d in os.listdir(os.path.join(root, "gold_fact_sales"))
                   if d.startswith("sales_year="))
    assert years and all(d[len("sales_year="):].isdigit() for d in years)
    stamps = {r[0] for r in spark.read.parquet(os.path.join(root, "gold_dim_customers"))
              .select("last_updated").distinct().collect()}
    assert stamps == {RUN_TS}


def test_rerun_gives_identical_tables(spark, sf0001, built):
    root, _ = built
    before = {n: canon(spark.read.parquet(os.path.join(root, n)).collect()) for n in MART_TAGS}
    refresh_from(spark, sf0001, root, RUN_TS).collect()
    after = {n: canon(spark.read.parquet(os.path.join(root, n)).collect()) for n in MART_TAGS}
    assert before == after


def test_tag_leaves_unselected_marts_untouched(spark, sf0001, built):
    root, _ = built
    untouched = {n: _files(root, n) for n in ("gold_dim_customers", "gold_fact_sales",
                                               "gold_product_performance")}
    counts = refresh_from(spark, sf0001, root, RUN_TS, tags="summary").collect()
    assert [r.table_name for r in counts] == ["gold_summary_daily_sales"]
    for name, files in untouched.items():
        assert _files(root, name) == files


def test_sorted_marts_are_read_in_small_parts(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.files.maxPartitionBytes", []
    usual = spark.conf.get(setting)

    def publish(df, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return df

    monkeypatch.setattr("tillroll.plans.refresh.publish_table", publish)
    publish_mart("gold_fact_sales", spark.range(3), str(tmp_path))
    assert seen == [32 * 1024 * 1024] and spark.conf.get(setting) == usual


@pytest.mark.parametrize("copies", [0, 2])
def test_tags_share_each_computed_mart(spark, tmp_path, monkeypatch, copies):
    # Made-up rows with NULLs, a repeated product id, and every row found twice or none at all.
    rows = {
        "raw_customers": [{"customer_id": 1, "email": "e"}, {"customer_id": 2}, {"customer_id": 3}],
        "raw_products": [{"product_id": 1, "price": 3}, {"product_id": 1, "category": "c"}, {"product_id": 2}],
        "raw_orders": [{"order_id": 1, "customer_id": 1, "product_id": 1, "order_date": date(2025, 12, 31), "amount": 5},
                       {"order_id": 1, "customer_id": 9, "order_date": date(2026, 1, 1)},
                       {"order_id": 2, "customer_id": 2, "product_id": 2, "order_date": date(2026, 1, 1), "amount": -1},
                       {"order_id": 3}]}
    for name, found in rows.items():
        schema = RAW_TABLES[name]
        (spark.createDataFrame(found * copies, ", ".join(
            f"{f.name} {'int' if f.name in ('amount', 'price') else f.dataType.simpleString()}" for f in schema))
         .write.parquet(f"{tmp_path}/{name}.parquet"))
    computed = []
    for name in MART_TAGS:
        def build(*args, name=name, usual=getattr(marts, name), **kwargs):
            computed.append(name)
            return usual(*args, **kwargs)
        monkeypatch.setattr(marts, name, build)

    counts = {(r.tag, r.table_name): r.row_count for r in jobs.refresh_by_tag_job(spark, str(tmp_path)).collect()}

    assert sorted(computed) == sorted(MART_TAGS)
    root = source_warehouse(spark, str(tmp_path))
    expected = mart_frames(stage(read_raw(spark, str(tmp_path))), RUN_TS)
    assert set(counts) == {(tag, name) for name, tags in MART_TAGS.items() for tag in tags}
    for (tag, name), count in counts.items():
        df = expected[name]()
        table = spark.read.schema(df.schema).parquet(f"{root}/tag-{tag}/{name}").select(*df.columns)
        assert canon(table.collect()) == canon(df.collect()) and table.count() == count
    assert set(os.listdir(f"{root}/tag-summary")) == {"gold_summary_daily_sales"}
