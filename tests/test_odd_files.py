"""Odd CSV exports land whole, or fail alone; types, loads and lineage.  All contents are made up."""

import os
from datetime import datetime

import pytest

from tillroll.schemas import ORDER_RECORD
from tillroll.sources import landing
from tillroll.sources.daily_load import load_drops
from tillroll.sources.formats import ingest_directory

RUN_TS = datetime(2026, 4, 26)
FILES = {
    "year.csv": "id,year\n1,1999\n",
    "long.csv": "a,b\n1,2,3,4\n5\n",
    "twice.csv": "id,id,ID\n1,2,3\n",
    "r[1].csv": 'unit.price,"city, state"\n"1,50","Ulm\nBW"\n',
    "again.csv": "x,_ingested_at,_source_file\n1,2020-01-01T00:00:00,old.csv\n",
    "quotes.csv": 'q\n"say ""hi"", twice"\n""\n  padded \n',
    "blank.csv": " \n\n",
    "zero.csv": "",
    "bad.json": '{"a": ',
    "good.json": '[{"b": null, "a": {"c": [1]}}, {"d": 1}]',
}


def write_files(root, files):
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(body)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    drop, lake = str(tmp_path_factory.mktemp("drop")), str(tmp_path_factory.mktemp("lake"))
    write_files(drop + "/inbox/2026-04-20", FILES)
    manifest = landing.land_drop(spark, drop, lake, RUN_TS)
    return lake + "/raw", {r.file_path.rsplit("/", 1)[1]: r for r in manifest.collect()}


def rows(df):
    return [tuple(r) for r in df.drop("_ingested_at", "_source_file").collect()]


def test_only_bad_files_fail(lake):
    _, manifest = lake
    assert {n for n, r in manifest.items() if not r.success} == {"blank.csv", "zero.csv", "bad.json"}
    assert all(r.error for r in manifest.values() if not r.success)
    assert manifest["twice.csv"].columns == ["id", "id.1", "ID.2", "_ingested_at", "_source_file"]


def test_without_lineage_records_are_bare(spark, tmp_path):
    write_files(str(tmp_path / "drop"), FILES)
    manifest = ingest_directory(spark, str(tmp_path / "drop"), str(tmp_path / "lake"), RUN_TS, add_metadata=False)
    columns = {r.file_path: r.columns for r in manifest.collect()}
    assert columns["good.json"] == ["a", "b", "d"] and columns["again.csv"] == ["x", "_ingested_at", "_source_file"]
    lines = [r.value for r in spark.read.text(f"{tmp_path}/lake/raw/json/*/*/*").collect()]
    assert sorted(lines) == ['{"a":{"c":[1]},"b":null}', '{"d":1}']


def test_days_load_once_in_any_grouping(spark, tmp_path):
    header = ",".join(ORDER_RECORD.fieldNames())
    write_files(str(tmp_path / "drop/inbox"), {
        "2026-01-01/a.csv": f"{header}\n1,1,1,2026-01-01,1.00,1,0,2026-01-01T00:00:00\n" * 1,
        "2026-01-02/b.json": '[{"order_id": "007"}, {"order_id": 8, "shipping": {}}]',
        "2026-01-02/c.csv": "other\n1\n", "2026-01-02/d.json": "{", "2026-01-02/archive/e.json": '{"order_id": 9}'})
    drop, table = str(tmp_path / "drop"), str(tmp_path / "orders")
    for folders in ("^inbox/2026-01-02$", "^inbox/2026-01-01$", "^inbox/2026-01-02$", r"^inbox/[\d-]+$"):
        loaded = load_drops(spark, drop, table, folders)
    got = sorted((r.order_id, r._ingested_at.day, r._source_file) for r in loaded.collect())
    assert got == [(1, 1, "a.csv"), (7, 2, "b.json"), (8, 2, "b.json")]
