"""Check that every job succeeds and produces no spurious trade rows when the data tables are empty."""

import pyarrow.parquet as pq
import pytest

from tests.support import precompute_test_results
from tradeloom.cli import discover_jobs
from tradeloom.sources.schemas import OPTIONAL_TABLES, TABLE_SCHEMAS

# These jobs derive their rows from the requested configuration or the panel schema, so they return rows on empty input.
JOBS_WITH_NONEMPTY_OUTPUT = {
    "run_configured_studies",
    "resolve_reporters",
    "unknown_reporters",
    "economy_universe",
    "indicator_legend",
    "study_gravity_variables",
    "load_country_codes",
    "load_counts",
    "retry_plan",
    "panel_correlations",
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_tables")
    for name in (*TABLE_SCHEMAS, *OPTIONAL_TABLES):
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        is_config_table = name in ("study_configs", "builtin_countries")
        pq.write_table(
            table if is_config_table else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    (data_dir / "header_only.csv").write_text("iso3_o,iso3_d,dist\n")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    path_overrides = {"collapse_gravity_file": f"{empty_dir}/header_only.csv"}
    yield from precompute_test_results(
        request,
        lambda name: discover_jobs()[name](spark, path_overrides.get(name, empty_dir)),
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(results, request, name):
    assert (results[request.node.nodeid].result().num_rows > 0) == (
        name in JOBS_WITH_NONEMPTY_OUTPUT
    )
