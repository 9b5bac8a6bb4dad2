"""The data model: the snapshot key and the input table schemas."""

from __future__ import annotations

# A snapshot is a full export of one city's data, published about once a quarter.
SNAPSHOT_KEY = ["city_slug", "snapshot_date"]

# Columns of the three source files, in file order. All of them arrive as strings.
SOURCE_COLUMNS = {
    "listings": [
        "id",
        "last_scraped",
        "name",
        "description",
        "host_id",
        "host_name",
        "host_since",
        "host_location",
        "host_response_time",
        "host_response_rate",
        "host_acceptance_rate",
        "host_is_superhost",
        "host_total_listings_count",
        "host_has_profile_pic",
        "host_identity_verified",
        "neighbourhood_cleansed",
        "latitude",
        "longitude",
        "property_type",
        "room_type",
        "accommodates",
        "bathrooms",
        "bedrooms",
        "beds",
        "amenities",
        "price",
        "minimum_nights",
        "maximum_nights",
        "has_availability",
        "availability_30",
        "availability_90",
        "availability_365",
        "number_of_reviews",
        "first_review",
        "last_review",
        "review_scores_rating",
        "review_scores_cleanliness",
        "review_scores_location",
        "license",
        "instant_bookable",
        "calculated_host_listings_count",
    ],
    "calendar": [
        "listing_id",
        "date",
        "available",
        "price",
        "adjusted_price",
        "minimum_nights",
        "maximum_nights",
    ],
    "reviews": ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"],
}
TABLES = list(SOURCE_COLUMNS)

# Number of typed rows one task sorts and writes, per table. They take 100 to 200 MB of memory.
ROWS_PER_TASK = {"listings": 125_000, "calendar": 1_000_000, "reviews": 500_000}

# Older files lack these columns, and no layer depends on them.
OPTIONAL_COLUMNS = ["description", "license"]

# Columns present only in newer files. Each gets a dedicated column when files are landed.
NEWER_COLUMNS = {"listings": ["scrape_source"]}

# Metadata added to every record at landing. ``row_id`` increases with the position in the file.
_LANDING_FIELDS = (
    "row_id bigint, city_slug string, snapshot_date date, landed_at timestamp_ntz"
)

INPUT_SCHEMAS = {
    **{
        f"raw_{table}": ", ".join(
            [_LANDING_FIELDS, *(f"{name} string" for name in columns)]
        )
        for table, columns in SOURCE_COLUMNS.items()
    },
    "source_files": "file_id bigint, url string, content binary",
    "index_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
    "lake_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "cities": (
        "city_slug string, city string, country string, currency string, "
        "url_country string, url_region string, url_city string"
    ),
    "registry_events": (
        "event_id bigint, city_slug string, snapshot_date date, status string, "
        "marked_at timestamp_ntz"
    ),
    "file_columns": (
        "city_slug string, snapshot_date date, table_name string, column_name string, "
        "column_no int, data_type string"
    ),
    "dq_thresholds": (
        "rule_id bigint, table_name string, metric string, column_name string, "
        "min_value double, max_value double"
    ),
}


def required_columns(table: str) -> list[str]:
    """Return the columns a file must have for every layer to process its snapshot."""
    return [name for name in SOURCE_COLUMNS[table] if name not in OPTIONAL_COLUMNS]
