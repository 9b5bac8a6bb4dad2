"""Check each named query's columns and rows against its DuckDB reference SQL, if it has any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from staylake import catalog, crosscheck
from staylake.schema import SNAPSHOT_KEY
from tests.compare import assert_matches_sql

QUERIES = catalog.get_all_queries()

# A streaming query's final result must match that of its batch equivalent.
SQL_NAME_BY_QUERY = {name: name for name in QUERIES if name in crosscheck.names()} | {
    "stream_bronze_to_silver": "quality_metrics",
    "stream_price_lookup": "calendar_price_lookup",
    "stream_neighbourhood_summary": "neighbourhood_summary",
    "stream_property_history": "property_history",
    "stream_registry_state": "registry_state",
    "stream_weekly_reviews": "weekly_reviews",
}

# On small tables, single-threaded query planning dominates the runtime, so run queries concurrently.
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module", params=["sample_folder", "messy_folder"])
def comparisons(request, spark):
    """Yield a comparison future per selected query for one landing folder, slowest first."""
    folder = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_to_reference(name: str) -> None:
        reference_sql = crosscheck.statement(SQL_NAME_BY_QUERY[name])
        assert_matches_sql(QUERIES[name](spark, folder), reference_sql, folder)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        name: pool.submit(compare_to_reference, name)
        for name in reversed(SQL_NAME_BY_QUERY)
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_query_names_are_unique_across_packages():
    assert len(QUERIES) == sum(
        len(catalog.get_package_queries(package)) for package in catalog.PACKAGES
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("source_file_check", ["file_id"]),
        ("approx_price_quantiles", SNAPSHOT_KEY),
        ("approx_distinct_reviewers", ["level", *SNAPSHOT_KEY]),
        ("like_for_like_price_index", SNAPSHOT_KEY),
        ("price_imputation", [*SNAPSHOT_KEY, "listing_id"]),
        ("delisting_risk", [*SNAPSHOT_KEY, "listing_id"]),
        ("listing_segments", [*SNAPSHOT_KEY, "listing_id"]),
    ],
)
def test_query_without_reference_sql_has_one_row_per_key(
    spark, sample_folder, name, key
):
    result_pdf = QUERIES[name](spark, sample_folder).toPandas()
    assert len(result_pdf) and not result_pdf.duplicated(list(key)).any()
