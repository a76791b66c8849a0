"""Each job that plain SQL can state is compared with its DuckDB SQL, row for row."""

from pathlib import Path

import pytest

from roadspeed.plans import feed_jobs, fleet_jobs, layer_jobs, matching_jobs, network_jobs, trajectory_jobs
from tests.conftest import duck_for
from tests.helpers import assert_same_rows, spark_to_pandas

PLANS = Path(trajectory_jobs.__file__).resolve().parent
SQL_FILES = sorted(PLANS.glob("*.sql"))
MODULES = [trajectory_jobs, network_jobs, matching_jobs, feed_jobs, fleet_jobs, layer_jobs]


def job_named(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, sql_file, folder):
    data_dir = str(data_root / folder)
    expected = duck_for(data_dir).execute(sql_file.read_text()).df()
    actual = spark_to_pandas(job_named(sql_file.stem)(spark, data_dir))
    assert_same_rows(actual, expected)
