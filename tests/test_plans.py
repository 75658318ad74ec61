"""Physical plan shape: what must hold at scale."""

from datetime import datetime

from tillroll.plans import marts, staging
from tillroll.sources.tables import read_raw


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_pre_limited_before_the_shuffle(spark, sf001):
    raw = read_raw(spark, sf001)
    plan = _plan(staging.stage_customers(raw.customers))
    assert plan.count("WindowGroupLimit") >= 2


def test_marts_use_no_python_and_no_single_partition(spark, sf001):
    raw = read_raw(spark, sf001)
    so, sp, sc = (staging.stage_orders(raw.orders), staging.stage_products(raw.products),
                  staging.stage_customers(raw.customers))
    run_ts = datetime(2026, 4, 26)
    for df in (marts.gold_fact_sales(so, sp, run_ts), marts.gold_dim_customers(sc, so, run_ts),
               marts.gold_summary_daily_sales(so, run_ts),
               marts.gold_product_performance(sp, so, run_ts)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    raw = read_raw(spark, sf001)
    plan = _plan(marts.gold_summary_daily_sales(staging.stage_orders(raw.orders),
                                                datetime(2026, 4, 26)))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_date)]" in plan
    assert "_source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_no_nested_loop_or_cartesian_joins(spark, sf001):
    from tillroll.plans.jobs import Run
    run = Run(spark, sf001)
    for df in (run.history(), run.metrics(), run.fact_rows(), run.dim_rows()):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_sizing_conf_scales_with_input():
    from tillroll.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, 8)
    big = sizing_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
