"""Landing a small drop of odd files, checked against Python's csv and json
modules.  The file contents are made up for the test."""

import csv
import io
import json
import os
import time
from datetime import datetime

import pytest

from tillroll.sources import landing
from tillroll.sources.files import list_files

RUN_TS = datetime(2026, 4, 26, 0, 0, 0)

ORDER_HEADER = "order_id,customer_id,product_id,order_date,amount,quantity,discount,created_at"
FILES = {
    "inbox/2026-04-20/a b.csv": (
        'order_id,customer_id,product_id,order_date,amount,quantity,discount,created_at\n'
        '007,1,2,2026-04-01,10.50,1,0,2026-04-01T10:00:00\n'
        '\n'
        '8,NA,3,2026-04-02,"1,000.00",2,N/A,2026-04-02T11:00:00\n'
        '9,2,#N/A,2026-04-03,5.00,1,0.1,NULL\n'),
    "inbox/2026-04-20/U.CSV": ORDER_HEADER + "\n10,3,4,2026-04-04,1.00,1,0,2026-04-04T00:00:00\n",
    "inbox/2026-04-21/swap.csv": (
        "amount,order_id,created_at,customer_id,product_id,order_date,quantity,discount\n"
        "2.50,11,2026-04-05T00:00:00,4,5,2026-04-05,3,0.25\n"),
    "inbox/2026-04-21/header.csv": ORDER_HEADER + "\n",
    "inbox/2026-04-21/zero.csv": "",
    "inbox/2026-04-22/customers.csv": (
        "customer_id,name,email,city,state,postal_code,created_at\n"
        '1,"Doe, Jane","j@x.test","New\nTown",ST,01234,2025-01-01 08:00:00\n'
        '2,"Ann ""Ace"" Bo",a@x.test,City,ST,00077,2025-02-01 08:00:00\n'),
    "inbox/2026-04-22/object.json": json.dumps(
        {"order_id": 20, "customer_id": 1, "shipping": {"method": None, "address": {"city": "X"}}},
        indent=2),
    "inbox/2026-04-22/list.json": json.dumps([
        {"order_id": "0021", "amount": "3.10", "discount": None},
        {"order_id": 22, "order_date": "2026-04-06", "created_at": "2026-04-06T01:02:03"}]),
    "inbox/2026-04-23/empty.json": "[]",
    "inbox/2026-04-23/bad.json": "{oops",
    "inbox/2026-04-23/lines.json": '{"order_id": 1}\n{"order_id": 2}\n',
    "inbox/2026-04-23/notes.txt": "not data",
    "inbox/2026-04-23/archive/x.csv": ORDER_HEADER + "\n99,1,1,2026-04-01,1.00,1,0,2026-04-01T00:00:00\n",
    "inbox/2026-04-24/archive/y.csv": ORDER_HEADER + "\n98,1,1,2026-04-01,1.00,1,0,2026-04-01T00:00:00\n",
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("drop"))
    for rel, body in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    lake = str(tmp_path_factory.mktemp("lake"))
    manifest = landing.land_drop(spark, root, lake, RUN_TS)
    return root, lake, {r.file_path: r for r in manifest.collect()}


def brute_force_records(body):
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return rows[0], rows[1:]


def test_manifest_receipts(landed):
    _, _, m = landed
    tried = {p for p in FILES if p.count("/") == 2 and p.lower().endswith((".csv", ".json"))}
    assert set(m) == tried
    for path, r in m.items():
        body = FILES[path]
        if path.lower().endswith(".csv"):
            if body:
                header, records = brute_force_records(body)
                assert r.success and r.row_count == len(records), path
                assert list(r.columns) == header + ["_ingested_at", "_source_file"]
            else:
                assert not r.success and r.error and r.row_count is None
        else:
            try:
                value = json.loads(body)
                ok = isinstance(value, (dict, list))
            except ValueError:
                ok = False
            assert r.success == ok, path
            if ok:
                assert r.row_count == (len(value) if isinstance(value, list) else 1)
                assert r.columns is None
        if r.success:
            name = path.rsplit("/", 1)[1]
            stem, suffix = name.rsplit(".", 1)
            assert r.destination == f"raw/year=2026/month=04/day=26/{stem}_000000.{suffix}"
        assert r.ingestion_time == RUN_TS


def test_route_files_by_suffix(spark, landed):
    root, _, _ = landed
    got = {r.file_path: r for r in landing.route_files(spark, root).collect()}
    assert set(got) == set(FILES)
    assert got["inbox/2026-04-23/notes.txt"].format is None
    assert not got["inbox/2026-04-23/notes.txt"].success
    assert got["inbox/2026-04-20/U.CSV"].format == "csv"
    assert got["inbox/2026-04-23/archive/x.csv"].row_count == 1
    assert not got["inbox/2026-04-23/lines.json"].success


def test_manifest_summary_counts_every_folder(spark, landed):
    root, lake, _ = landed
    manifest = spark.read.parquet(lake + "/manifest/*")
    folders = landing.date_folders(landing.drop_listing(spark, root))
    got = {r.folder: (r.files_tried, r.files_succeeded)
           for r in landing.manifest_summary(manifest, folders).collect()}
    assert got["inbox/2026-04-24"] == (0, 0)
    assert got["inbox/2026-04-21"] == (3, 2)


def test_landing_key(spark):
    df = spark.createDataFrame([("a b.CSV",), ("noext",), ("x.tar.gz",)], "file_name string")
    got = [r.landing_key for r in landing.with_landing_key(
        df, "raw", datetime(2026, 4, 6, 13, 5, 9)).collect()]
    assert got == ["raw/year=2026/month=04/day=06/a b_130509.CSV",
                   "raw/year=2026/month=04/day=06/noext_130509",
                   "raw/year=2026/month=04/day=06/x.tar_130509.gz"]


def test_json_with_trailing_text_fails(spark, tmp_path):
    # Made-up documents, two of them damaged.
    texts = {"object": '{"a": 1}', "array": '[{"a": 1}, {"a": 2}]\n', "bracket": '{"a": 1}] trailing junk',
             "cut": '[{"a": 1}, {"a"'}
    for name, text in texts.items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
    found = landing.json_documents(spark, [str(tmp_path / f"{n}.json") for n in texts]).collect()
    assert {r.path.rsplit("/", 1)[1][:-5]: (r.json_ok, r.records) for r in found} == {
        "object": (True, 1), "array": (True, 2), "bracket": (False, None), "cut": (False, None)}


def test_listing_many_files_is_quick(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"d{i % 7}").mkdir(exist_ok=True)
        (tmp_path / f"d{i % 7}" / f"{i}.csv").write_text("a" * (i % 3))
    (tmp_path / "top.csv").write_text("a")
    assert [r.size for r in list_files(spark, str(tmp_path), recursive=False).collect()] == [1]
    start = time.monotonic()
    found = list_files(spark, str(tmp_path)).collect()
    assert time.monotonic() - start < 3
    assert sorted((r.path.rsplit("/", 1)[1], r.size) for r in found) == sorted(
        [("top.csv", 1)] + [(f"{i}.csv", i % 3) for i in range(600)])
