import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
SCHEMA = "doc_id long, text string, source string, doc string, copies int, size string"


@pytest.fixture(autouse=True)
def importable_workers(spark):
    """Python workers find the library wherever pytest was started."""
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(
        filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture()
def table(spark):
    """Documents from (id, text[, source]) rows, with extra columns of clashing names."""
    def make(rows):
        rows = [(r[0], r[1], r[2] if len(r) > 2 else "s", "extra", 7, None) for r in rows]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return make


@pytest.fixture()
def odd_texts():
    """Made-up texts: missing, empty, blank, short, repeated and very long."""
    words = "river stone lamp winter green table music paper cloud seven".split()
    long = " ".join(words[(i * i + i // 7) % 10] + str(i % 97) for i in range(30_000))
    verse = " ".join(words[(3 * i) % 10] + str(i) for i in range(60))
    return [None, "", " \n\t ", "one", "One two", verse, verse, verse + " end", verse.upper(),
            "la la la la " * 40, long, long + " more", "ñandú über x  \n\n y", "it's  <|endoftext|>  done"]
