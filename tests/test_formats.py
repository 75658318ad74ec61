"""Format entry points on small files made up for the test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import ORDER_RECORD
from tillroll.sources import formats

RUN_TS = datetime(2026, 4, 26)


@pytest.fixture()
def folder(tmp_path):
    files = {
        "a.csv": "id,name\n1,\"x, y\"\n2,NA\n",
        "b.CSV": "name,id\nz,3\n",
        "o.json": json.dumps([{"order_id": "007", "amount": "1.50", "extra": 1}, {"order_id": 8}]),
        "one.json": json.dumps({"order_id": 9, "quantity": "4"}),
        "bad.json": "{oops",
        "notes.txt": "hello",
        "sub/c.csv": "id,name\n5,q\n",
    }
    for rel, body in files.items():
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(body, encoding="utf-8")
    return tmp_path


def test_read_csv_matches_by_name_and_types(spark, folder):
    paths = [str(folder / "a.csv"), str(folder / "b.CSV")]
    text = {r.id: r for r in formats.read_csv(spark, paths).collect()}
    assert text["1"].name == "x, y" and text["2"].name == "NA" and text["3"].name == "z"
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("name", T.StringType())])
    typed = formats.read_csv(spark, paths, schema=schema)
    got = {r.id: (r.name, r._source_file) for r in typed.collect()}
    assert got == {1: ("x, y", "a.csv"), 2: (None, "a.csv"), 3: ("z", "b.CSV")}


def test_read_json_records(spark, folder):
    paths = [str(folder / n) for n in ("o.json", "one.json", "bad.json")]
    typed = formats.read_json(spark, paths, ORDER_RECORD)
    got = {r.order_id: r for r in typed.collect()}
    assert sorted(got) == [7, 8, 9]
    assert str(got[7].amount) == "1.50" and got[9].quantity == 4
    docs = formats.json_documents(spark, paths)
    env = {r._source_file: r for r in formats.json_envelope(docs, RUN_TS)
           .select("_source_file", "_record_count").collect()}
    assert {k: v._record_count for k, v in env.items()} == {"o.json": 2, "one.json": 1}
    assert formats.read_json(spark, paths).count() == 3


def test_with_lineage(spark, folder):
    df = spark.read.text(str(folder / "a.csv"))
    row = formats.with_lineage(df, RUN_TS).select("_ingested_at", "_source_file").first()
    assert row._ingested_at == RUN_TS and row._source_file == "a.csv"


def test_ingest_directory_and_single_files(spark, folder, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("lake"))
    m = {r.file_path: r for r in formats.ingest_directory(spark, str(folder), lake, RUN_TS)
         .collect()}
    assert set(m) == {"a.csv", "b.CSV", "o.json", "one.json", "bad.json"}
    assert m["a.csv"].row_count == 2 and not m["bad.json"].success
    s = formats.batch_summary(spark.createDataFrame(list(m.values()))).first()
    assert (s.files_succeeded, s.files_tried) == (4, 5)
    picked = formats.ingest_directory(spark, str(folder), lake, RUN_TS, pattern="*.txt").first()
    assert not picked.success and "unsupported" in picked.error
    assert formats.ingest_directory(spark, str(folder), lake, RUN_TS, pattern="*.xml").count() == 0
    with pytest.raises(FileNotFoundError):
        formats.ingest_directory(spark, str(folder / "missing"), lake, RUN_TS)
    one = formats.ingest(spark, str(folder / "one.json"), lake, RUN_TS).first()
    assert one.success and one.row_count == 1
    txt = formats.ingest(spark, str(folder / "notes.txt"), lake, RUN_TS).first()
    assert not txt.success
    with pytest.raises(FileNotFoundError):
        formats.ingest(spark, str(folder / "nope.csv"), lake, RUN_TS)


def test_register_csv(spark, folder):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
    table = formats.register_csv(spark, "raw.people", str(folder / "sub"), schema)
    assert [tuple(r) for r in spark.table(table).collect()] == [("5", "q")]
    assert spark.table(table).where(F.col("id") == "5").count() == 1
