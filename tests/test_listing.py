"""How many single files are listed and read."""

import csv
from datetime import datetime

from tillroll.session import RECOMMENDED_CONF
from tillroll.sources.files import list_files
from tillroll.sources.landing import land_drop


def test_files_are_listed_by_few_tasks(spark, tmp_path):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    paths = [tmp_path / f"{i}.txt" for i in range(80)]
    for path in paths:
        path.write_text("made-up line\n")
    usual = spark.conf.get(setting)
    spark.conf.set(setting, RECOMMENDED_CONF[setting])
    spark.sparkContext.setJobGroup("listing", "list single files")
    try:
        assert spark.read.text([str(path) for path in paths]).columns == ["value"]
    finally:
        spark.conf.set(setting, usual)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64


def test_landing_many_folders_takes_few_tasks(spark, tmp_path):
    for i in range(70):
        folder = tmp_path / "drop" / "inbox" / f"day-{i}"
        folder.mkdir(parents=True)
        (folder / f"orders {i}.csv").write_text(f"id,note\n{i},made up\n")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    spark.sparkContext.setJobGroup("landing", "land many folders")
    try:
        manifest = land_drop(spark, str(tmp_path / "drop"), str(tmp_path / "lake"), datetime(2026, 4, 26))
        assert spark.conf.get(setting) == "10000"
    finally:
        spark.conf.set(setting, usual)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert manifest.where("success AND row_count = 1").count() == 70
    tracker = spark.sparkContext.statusTracker()
    infos = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("landing") for s in tracker.getJobInfo(job).stageIds]
    assert max(info.numTasks for info in infos if info) <= 64


def test_mounted_disk_is_listed_as_hadoop_does(spark, tmp_path, monkeypatch):
    (tmp_path / "a b").mkdir()
    for name in ("x,y.csv", ".hidden", "_notes.txt", ".x.crc", "a b/é%20+.json", "a b/empty.csv"):
        (tmp_path / name).write_text("" if "empty" in name else "made-up text")
    (tmp_path / "gone.csv").symlink_to(tmp_path / "nowhere")
    for recursive in (True, False):
        quick = sorted(map(tuple, list_files(spark, str(tmp_path), recursive).collect()))
        with monkeypatch.context() as patch:
            patch.setattr("os.path.isdir", lambda path: False)
            assert quick == sorted(map(tuple, list_files(spark, str(tmp_path), recursive).collect()))
        assert len(quick) == (5 if recursive else 3)
