"""Check that each job with a reference SQL query matches it on sample, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kickstand import jobs
from kickstand.schema import STAR_TABLES
from kickstand.sql_text import has_sql
from tests.awkward import generate_edge_case_tables
from tests.building import write_source
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def sources(samples, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": write_source(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_source(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(STAR_TABLES, [])
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Run the selected jobs concurrently, since each uses only one core on small inputs."""

    def run_job(job: str, source: str):
        session = spark.newSession()
        # Without AQE coalescing, even a few rows span several partitions, as on a cluster.
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", source != "awkward"
        )
        return getattr(jobs, job)(session, sources[source]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["source"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", [name for name in jobs.__all__ if has_sql(name)])
def test_job_matches_reference_sql(results, sources, job, source):
    assert_matches_sql(results[job, source].result(), job, sources[source])
