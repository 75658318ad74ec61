"""Catalog tables are replaced whole, and a failing build leaves them as they were."""

import pytest
from pyspark.sql import functions as F

from tillroll.plans.catalog import describe_tables, publish_catalog_table, publish_marts
from tillroll.sources.tables import read_raw


def test_switch_and_failed_build(spark, tmp_path):
    name, root = "switched.numbers", str(tmp_path)
    publish_catalog_table(spark.range(3), name, root)
    publish_catalog_table(spark.range(5), name, root)
    other = spark.newSession()
    assert other.table(name).count() == 5
    with pytest.raises(Exception, match="broken"):
        publish_catalog_table(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken")).cast("long"))
                                                    .otherwise(F.col("id")).alias("id")), name, root)
    assert other.table(name).count() == 5
    publish_catalog_table(spark.range(2).withColumn("more", F.lit("x")), name, root)
    assert spark.newSession().table(name).columns == ["id", "more"]


def test_marts_by_name(spark, sf0001, tmp_path):
    names = publish_marts(spark, read_raw(spark, sf0001), str(tmp_path))
    found = describe_tables(spark.newSession(), names).collect()
    assert {r.table_name for r in found} == set(names) and len(names) == 4
    assert all(r.row_count > 0 for r in found)
    again = publish_marts(spark, read_raw(spark, sf0001), str(tmp_path))
    assert sorted(describe_tables(spark, again).collect()) == sorted(found)
