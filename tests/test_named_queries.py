"""Run every named query on three fleets and compare it with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgen.plans.catalog import get_all_queries, get_reference_sql
from tests.comparison import assert_same_result, run_sql
from tests.conftest import LARGE_SCALE_SETTINGS

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["sample", "awkward-as-if-huge", "empty"])
def fleet(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def folder(fleet, sample_data, awkward_fleet, empty_fleet) -> str:
    return {"sample": str(sample_data / "sf0.01"), "empty": empty_fleet}.get(
        fleet, awkward_fleet
    )


@pytest.fixture(scope="module")
def results(request, spark, fleet, folder):
    """Yield a future for each selected query, keyed by query name.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    session = spark.newSession()
    if fleet == "awkward-as-if-huge":
        for key, value in LARGE_SCALE_SETTINGS.items():
            session.conf.set(key, value)

    def run_query(name: str):
        return QUERIES[name](session, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            c["name"]: pool.submit(run_query, c["name"])
            for c in cases
            if c["fleet"] == fleet
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(fleet, folder, results, name):
    result = results[name].result()
    if fleet == "sample":
        assert result.num_rows > 0
    if sql := get_reference_sql(QUERIES[name]):
        assert_same_result(result, run_sql(sql, folder))
