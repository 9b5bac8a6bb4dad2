"""Discover published snapshots in stored copies of the publisher's download page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.parsing import to_date
from staylake.ingestion.marks import COMPLETE
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY, TABLES

DEFAULT_BASE_URL = "https://data.example.org"

# Matches "/yyyy-MM-dd" in reversed text.
_REVERSED_DATE_PATTERN = "[0-9]{2}-[0-9]{2}-[0-9]{4}/"
_DATE_LENGTH = len("yyyy-MM-dd")


def extract_published_snapshots(pages: DataFrame, cities: DataFrame) -> DataFrame:
    """Extract the snapshot dates that follow a configured city's URL path anywhere in the pages.

    Dates are kept as strings because the publisher also links to invalid dates. Pages are scanned
    once for dates, regardless of the number of cities, and the text before each date is joined to
    the cities on its last path segment.
    """
    paths = cities.select("city_slug", _city_path().alias("path")).dropna()
    max_path_length = paths.agg(F.max(F.length("path")).cast("string")).scalar()
    # Reverse the HTML because a regex can capture the text after a match but not before it.
    pattern = F.concat(
        F.lit(f"(?s)(?=({_REVERSED_DATE_PATTERN}.{{0,"), max_path_length, F.lit("}))")
    )
    reversed_links = F.array_distinct(
        F.regexp_extract_all(F.reverse("html"), pattern, 1)
    )
    reversed_link = F.col("backwards")
    links = pages.select(
        "page_id", "fetched_at", F.explode(reversed_links).alias("backwards")
    ).select(
        "page_id",
        "fetched_at",
        F.reverse(F.left(reversed_link, F.lit(_DATE_LENGTH))).alias("snapshot_date"),
        F.reverse(F.substr(reversed_link, F.lit(_DATE_LENGTH + 2))).alias(
            "text_before"
        ),
    )
    matches = skew_join(
        links.withColumn("segment", F.substring_index("text_before", "/", -1)),
        paths.withColumn("segment", F.substring_index("path", "/", -1)),
        ["segment"],
        condition=F.col("text_before").endswith(F.col("path")),
    )
    rank = F.row_number().over(Window.partitionBy("city_slug").orderBy("snapshot_date"))
    return (
        matches.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count_distinct("page_id").alias("pages"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select(*SNAPSHOT_KEY, rank.alias("date_rank"), "pages", "first_fetched_at")
    )


def build_file_urls(
    snapshots: DataFrame, cities: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Return a row per snapshot and source table with ``table_name``, ``file_name`` and ``url``."""
    paths = cities.select("city_slug", _city_path().alias("path")).dropna()
    url = F.concat_ws(
        "/", F.lit(base_url), "path", "snapshot_date", F.lit("data"), "file_name"
    )
    return (
        snapshots.join(paths, "city_slug")
        .withColumn("table_name", F.explode(F.lit(TABLES)))
        .withColumn("file_name", F.concat("table_name", F.lit(".csv.gz")))
        .withColumn("url", url)
        .drop("path")
    )


def compute_backlog(
    published: DataFrame, state: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute how far each configured city's latest complete snapshot lags behind the publisher."""
    published_date = F.col("day")
    latest_complete = F.col("newest_complete")
    completed = (
        state.filter(F.col("status") == COMPLETE)
        .groupBy("city_slug")
        .agg(F.max("snapshot_date").alias("newest_complete"))
    )
    lag_days = F.datediff(F.max(published_date), latest_complete)
    return (
        cities.join(completed, "city_slug", "left")
        .join(
            published.withColumn("day", to_date("snapshot_date")), "city_slug", "left"
        )
        .groupBy("city_slug", latest_complete)
        .agg(
            F.max(published_date).alias("newest_offered"),
            F.count(
                F.when(
                    latest_complete.isNull() | (published_date > latest_complete),
                    published_date,
                )
            ).alias("snapshots_behind"),
            F.when(lag_days < 0, 0).otherwise(lag_days).alias("days_behind"),
        )
    )


def _city_path() -> Column:
    """Build a city's URL path. Null if a segment is missing, so the city has no links or files."""
    slash = F.lit("/")
    return F.concat("url_country", slash, "url_region", slash, "url_city")
