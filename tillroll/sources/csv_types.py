"""Find the type of every column of CSV files from all its values, and write them typed.

Each value is tested for every type, and the tests are counted per file and
column.  Counts can be merged in any order, so rows, columns and files may come in
any order and a big file may be read in parts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import null_if_token
from tillroll.session import cut_lineage, fresh_path, release_scratch, scratch_mark

WHOLE = r"^[+-]?[0-9]+$"
# Tables written at a time: most are small, and one alone leaves the cluster idle.
WRITERS = 8
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_csv_types(records: DataFrame, headers: DataFrame) -> DataFrame:
    """``path``, ``position`` from 1, ``column_name``, ``data_type`` and ``null_count``.

    Takes the result of :func:`tillroll.sources.csv_records.read_records`.  Types are
    'bigint' (within 64 bits; signs and leading zeros allowed), 'double', 'boolean'
    (true or false) and 'string', the first that fits all values of the column in
    that file.  NULL spellings and missing fields fit every type; a column without
    other values is 'string'.
    """
    cells = records.select("path", F.posexplode(F.slice("fields", F.lit(1), F.size("columns"))).alias("at", "text"))
    value = null_if_token(F.col("text"))
    number = F.trim(value)
    tests = {"whole": number.rlike(WHOLE) & number.try_cast("bigint").isNotNull(),
             "decimal": number.rlike(DECIMAL), "truth": F.lower(value).isin("true", "false")}
    found = cells.groupBy("path", "at").agg(
        F.count(value).alias("n"), *[F.count_if(test).alias(name) for name, test in tests.items()])
    columns = headers.select("path", F.posexplode("columns").alias("at", "column_name"))
    rows = records.groupBy("path").agg(F.count("*").alias("rows"))
    n = F.coalesce("n", F.lit(0))
    kind = (F.when(n == 0, "string").when(F.col("whole") == n, "bigint").when(F.col("decimal") == n, "double")
             .when(F.col("truth") == n, "boolean").otherwise("string"))
    return columns.join(found, ["path", "at"], "left").join(rows, "path", "left").select(
        "path", (F.col("at") + 1).alias("position"), "column_name", kind.alias("data_type"),
        (F.coalesce("rows", F.lit(0)) - n).alias("null_count"))


def write_typed(records: DataFrame, types: DataFrame, root: str) -> list[str]:
    """Write records as Parquet tables, one per distinct list of columns and types.

    Returns the tables' paths.  ``_source_path`` names the file of each record.
    """
    layout = types.groupBy("path").agg(F.array_sort(F.collect_list(
        F.struct("position", "column_name", "data_type"))).alias("layout"))
    spark, mark = records.sparkSession, scratch_mark()
    layout = cut_lineage(layout.withColumn("table", F.md5(F.to_json("layout"))), "csv-layouts")
    staged = fresh_path(spark, "csv-tables")

    def write(row) -> str:
        columns = []
        for column in row.layout:
            value = null_if_token(F.get("fields", F.lit(column.position - 1)))
            value = value if column.data_type == "string" else F.trim(value).cast(column.data_type)
            columns.append(value.alias(column.column_name))
        path = f"{root.rstrip('/')}/{row.table}"
        (spark.read.schema("path string, fields array<string>").parquet(f"{staged}/table={row.table}")
              .select(*columns, F.col("path").alias("_source_path")).write.mode("overwrite").parquet(path))
        return path

    try:
        # Dealt to folders once, so that writing a table reads its own records only.
        placed = records.join(layout.select("path", "table"), "path")
        placed.select("path", "fields", "table").write.partitionBy("table").parquet(staged)
        # One row per distinct layout comes back to the driver.
        filled = layout.join(records.select("path").distinct(), "path", "left_semi")
        tables = filled.groupBy("table").agg(F.first("layout").alias("layout")).collect()
        with ThreadPoolExecutor(WRITERS) as pool:
            return list(pool.map(write, tables))
    finally:
        release_scratch(spark, mark)
