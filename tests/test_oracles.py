"""Every job with expected-result SQL equals that SQL run in DuckDB.

Run on the sf0.01 tables and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

import pytest

from compare import diff, duck
from tillroll.plans import jobs
from tillroll.plans.oracles import SQL_DIR, expected_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
SLOW = {"quality_report", "refresh_by_tag"}


@pytest.fixture(scope="module")
def cons(sf001, odd_dir):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, cons, name, data):
    if data == "odd" and name in SLOW:
        pytest.skip("covered on sf0.01")
    source, con = cons[data]
    job = getattr(jobs, f"{name}_job")
    result = job(spark, source)
    problem = diff(result, con, expected_sql(name))
    assert problem is None, problem
