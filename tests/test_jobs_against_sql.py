"""Check that every job with a reference SQL query returns exactly the same result as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyward.jobs import Job, discover_jobs
from tallyward.operators.running import HOT_GROUP_ROWS
from tallyward.plans import predictions
from tallyward.streaming import results_sql
from tests.comparison import assert_matches_sql
from tests.settings import changed_settings

# Force the large-scale code paths on small data: hot group splitting and shuffle joins.
LARGE_SCALE_SETTINGS = {HOT_GROUP_ROWS: 2, "spark.sql.autoBroadcastJoinThreshold": -1}


def statement_of(job: Job) -> str | None:
    name = job.__name__.upper()
    if name.startswith("STREAM_"):
        return getattr(results_sql, name.removeprefix("STREAM_"))
    if job.__module__ == predictions.__name__:
        return None
    return getattr(import_module(f"{job.__module__}_sql"), name, None)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_set(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_set, data_root, messy_dir, empty_dir
) -> Iterator[dict[Job, Future]]:
    """Run the selected jobs on a dataset concurrently, since small jobs spend most of their time waiting."""
    data_dir = {
        "sample": str(data_root / "sf0.001"),
        "messy": messy_dir,
        "empty": empty_dir,
    }[data_set]
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(job: Job) -> int:
        return assert_matches_sql(job(spark, data_dir), data_dir, statement_of(job))

    with changed_settings(
        spark, LARGE_SCALE_SETTINGS if data_set == "messy" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            params["job"]: pool.submit(compare, params["job"])
            for params in test_cases
            if params["data_set"] == data_set
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list(filter(statement_of, discover_jobs().values())))
def test_job_matches_reference_sql(comparisons, data_set, job):
    rows_compared = comparisons[job].result()
    assert rows_compared > 0 or data_set != "messy"
