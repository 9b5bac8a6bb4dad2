"""Generators for small input tables with realistic data quality problems.

All values, including the corrupted ones, are synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from staylake.schema import SOURCE_COLUMNS, TABLES
from tests.builders import (
    AUTUMN,
    CITIES,
    NOON,
    SPRING,
    SUMMER,
    WINTER,
    build_file_url,
    raw_rows,
)

# Only the first two slugs are configured; the others are edge cases for partition paths.
SNAPSHOTS = [
    *(
        (slug, day)
        for slug in ("aria", "brill")
        for day in (WINTER, SPRING, SUMMER, AUTUMN)
    ),
    *((slug, day) for slug in ("são tomé/50%=x", "") for day in (WINTER, SUMMER)),
    ("007", date(1500, 1, 1)),
]

_UNPARSEABLE_IDS = [None, "", "  ", "N/A", "#7", "6.1e+17", "9" * 25, "٣", "1.2.3"]
_LISTING_IDS = [*range(1, 11), 0, -5, 2**31, 2**63 - 2, 2**63 - 1, -(2**63)]
_MONEY = ["$45.00", "$99.99", "$100", "$250.50", "$400.00", "$1,234.50", "0", " $80 "]
_BAD_MONEY = [
    "£10",
    "NaN",
    "-$5.00",
    "$10,000.01",
    "Infinity",
    "-Infinity",
    "1e-300",
    None,
]
_FLAGS = ["t", "t", "t", "f", "f", "T", " t", None]
_DATES = [
    *("2025-03-08", "2025-3-8", "2025-12-29 10:00:00", "2020", "2025-02-30", None),
    *("0001-01-01", "1582-10-10", "1899-12-31", "9999-12-31"),
]
_COUNTS = [
    "0",
    "1",
    "2",
    "2",
    "2.0",
    "3.7",
    "365",
    "-2.9",
    "1e3",
    "2147483647",
    "2147483648",
    None,
]
_SCORES = ["4.83", "4.84", "5", "-4.835", "4.5e0", "x", None] * 3 + [
    "NaN",
    "Infinity",
    "1e15",
]
_LISTING_VALUES = {
    "name": ["Quiet loft", 'The "Nest", 2nd floor', "a\\b", "two\nlines", None],
    "host_id": [
        "1",
        "1",
        "01",
        "2.0",
        "3",
        "4",
        "5",
        "6",
        "-7",
        str(2**63 - 1),
        "#8",
        None,
    ],
    "host_name": ["Ode", " Ilm ", "  ", None],
    "host_response_time": ["within a day", "within a day", "Within a day", None],
    "neighbourhood_cleansed": [
        "old town",
        " OLD TOWN ",
        "île-on-sea east",
        "Docks",
        "  ",
        None,
    ],
    "latitude": ["50.0", "50.0", "50.001", "50.004", "50.02", "90", "91", "NaN", None],
    "longitude": ["179.999", "179.999", "-179.999", "179.99", "east"],
    "property_type": ["Loft", "Loft", " Loft", None],
    "room_type": [
        "Entire home/apt",
        "Entire home/apt ",
        "Private room",
        "shared room",
        None,
    ],
    "amenities": [
        '["Wifi", " wifi", "Caf\\u00e9"]',
        '["Spa", null, ""]',
        "[]",
        '["Wi',
        "{}",
        None,
    ],
    "price": _MONEY * 4 + _BAD_MONEY,
    **dict.fromkeys(
        ["host_response_rate", "host_acceptance_rate"], ["95%", "0%", "N/A", None]
    ),
    **dict.fromkeys(
        ["host_is_superhost", "instant_bookable", "has_availability"], _FLAGS
    ),
    **dict.fromkeys(
        ["last_scraped", "host_since", "first_review", "last_review"], _DATES
    ),
    **{
        name: _SCORES
        for name in SOURCE_COLUMNS["listings"]
        if name.startswith("review_scores")
    },
}


def generate_messy_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for every input table except the source files, keyed by table name."""
    random = Random(seed)
    return {
        "raw_listings": _generate_raw_table(
            random, _random_listing, 18, absent=3, unreadable=6
        ),
        "raw_calendar": _generate_raw_table(
            random, _random_calendar_record, 120, absent=1, unreadable=5
        ),
        "raw_reviews": _generate_raw_table(
            random, _random_review, 25, absent=7, unreadable=2
        ),
        "cities": [*CITIES, {**CITIES[0], "city_slug": "nowhere", "url_region": None}],
        "registry_events": _marks(random),
        "index_pages": _generate_pages(random),
        "lake_objects": _generate_storage_objects(random),
        "file_columns": _generate_file_columns(random),
        "dq_thresholds": _make_quality_rules(),
    }


def _generate_raw_table(
    random: Random, make_record, rows_per_snapshot: int, absent: int, unreadable: int
) -> list[dict]:
    """Generate shuffled raw rows for the snapshots in ``SNAPSHOTS``.

    The snapshot at index ``absent`` has no rows, simulating a missing file. The one at index
    ``unreadable`` has an unparseable ID in every record.
    """
    rows = []
    for index, (slug, day) in enumerate(SNAPSHOTS):
        arrival_time = NOON + timedelta(days=random.randrange(20))
        delay_days = [0, 0, 0, 30] if index % 2 else [0]
        for _ in range(0 if index == absent else rows_per_snapshot):
            landed_at = arrival_time + timedelta(days=random.choice(delay_days))
            row = dict(
                make_record(random),
                city_slug=slug,
                snapshot_date=day,
                landed_at=landed_at,
            )
            rows.append(
                {**row, "id": "?", "listing_id": "?"} if index == unreadable else row
            )
    return random.sample(raw_rows(*rows), len(rows))


def _random_id_string(random: Random, ids: list[int]) -> str | None:
    """Return a randomly formatted, occasionally unparseable ID.

    The distribution is skewed: the first ID accounts for about a third of the rows.
    """
    if random.random() < 0.08:
        return random.choice(_UNPARSEABLE_IDS)
    value = ids[0] if random.random() < 1 / 3 else random.choice(ids)
    return random.choice(["{}", "{}", "{}.0", "0{}", " {} "]).format(value)


def _random_listing(random: Random) -> dict:
    columns = SOURCE_COLUMNS["listings"]
    row = {name: random.choice(_LISTING_VALUES.get(name, _COUNTS)) for name in columns}
    if random.random() < 0.7:
        row.update(
            property_type="Loft",
            room_type="Private room",
            accommodates="2",
            bedrooms=None,
        )
    return {**row, "id": _random_id_string(random, _LISTING_IDS)}


def _random_calendar_record(random: Random) -> dict:
    day = date(2025, 4, 26) + timedelta(random.randrange(9))
    return {
        "listing_id": _random_id_string(random, [*_LISTING_IDS, 404]),
        "date": random.choice(
            [str(day)] * 8 + [f"{day.year}-{day.month}-{day.day}", "soon", None]
        ),
        "available": random.choice(_FLAGS),
        "price": random.choice(_MONEY * 8 + _BAD_MONEY),
        "minimum_nights": random.choice(_COUNTS),
    }


def _random_review(random: Random) -> dict:
    review_date = date(2024, 1, 1) + timedelta(random.randrange(700))
    return {
        "id": _random_id_string(random, [*range(1, 60), 2**40]),
        "listing_id": _random_id_string(random, [*_LISTING_IDS, 404]),
        "date": random.choice(
            [str(review_date)] * 5 + [str(SPRING), "03/08/2025", None]
        ),
        "reviewer_id": _random_id_string(random, [*range(1, 20), 2**33]),
        "reviewer_name": random.choice([" Ode ", "  ", None]),
        "comments": random.choice(
            ["Fine", "Fine", ' "so",\r\nso\\', "很好", " ", None]
        ),
    }


def _marks(random: Random) -> list[dict]:
    statuses = [
        "downloaded",
        "uploaded",
        "uploaded",
        "processed",
        "complete",
        "Complete",
        "",
    ]
    events = [
        {
            "event_id": event_id,
            "city_slug": slug,
            "snapshot_date": day,
            "status": random.choice(statuses),
            "marked_at": NOON
            + timedelta(minutes=random.choice([0, 0, 1, 59, 60, 2000])),
        }
        for event_id, (slug, day) in enumerate(random.choices(SNAPSHOTS, k=55))
    ]
    return events + events[::5]


def _generate_pages(random: Random) -> list[dict]:
    slugs = ["aria", "brill", "Aria", "xaria", "elsewhere"]
    days = [WINTER, SPRING, SUMMER, AUTUMN, "2025-02-30", "2025-1-10", "2025-01-105"]

    def generate_html() -> str | None:
        urls = [
            build_file_url(random.choice(slugs), random.choice(days), "reviews")
            for _ in range(8)
        ]
        html = "\n".join(f'<a href="{url}">data</a>' for url in urls)
        return random.choice([html, html, html[: random.randrange(len(html))], None])

    return [
        {
            "page_id": page_id,
            "fetched_at": NOON - timedelta(days=page_id % 4),
            "html": generate_html(),
        }
        for page_id in range(10)
    ]


def _generate_storage_objects(random: Random) -> list[dict]:
    def generate_object_key() -> str:
        day = random.choice([WINTER, WINTER, SPRING, "2025-02-30"])
        partition_path = (
            f"city={random.choice(['aria', 'brill', ''])}/snapshot_date={day}"
        )
        part = f"part-{random.randrange(3)}-{random.choice('ab') * 32}.parquet"
        file_name = random.choice(
            [part, part, part, f"_{part}", f".{part}.crc", "data.parquet"]
        )
        return random.choice(
            [
                f"raw/{partition_path}/{random.choice(TABLES)}.csv",
                f"cleaned/{partition_path}/{random.choice(['listings', 'listings/old'])}/{file_name}",
                f"star_schema/table=dim_host/{partition_path}/{file_name}",
                f"Raw/{partition_path}/listings.csv\n",
            ]
        )

    return [
        {
            "object_key": object_key,
            "size_bytes": random.choice([0, 10, 2**33]),
            "modified_at": NOON + timedelta(hours=random.randrange(3)),
        }
        for object_key in dict.fromkeys(generate_object_key() for _ in range(400))
    ]


def _generate_file_columns(random: Random) -> list[dict]:
    return [
        {
            "city_slug": slug,
            "snapshot_date": day,
            "table_name": table,
            "column_name": name,
            "column_no": position,
            "data_type": random.choice(["string", "string", "string", "STRING"]),
        }
        for slug, day in SNAPSHOTS
        for table in random.sample(TABLES, 2)
        for position, name in enumerate(
            random.sample(["id", "ID", "price", "name"], 3), start=1
        )
    ]


def _make_quality_rules() -> list[dict]:
    columns = ["table_name", "metric", "column_name", "min_value", "max_value"]
    rules = [
        ("listings", "drop_rate", None, None, 0.5),
        ("listings", "drop_rate", "ignored", 0.6, 0.4),
        ("calendar", "clean_row_count", None, 1.0, float("nan")),
        ("reviews", "null_rate", "date", float("nan"), 0.2),
        ("reviews", "null_rate", "Date", 1.0, None),
        ("reviews", "null_rate", None, 1.0, None),
        ("reviews", "freshness", None, 1.0, None),
        ("photos", "drop_rate", None, 1.0, None),
    ]
    return [
        {"rule_id": rule_id, **dict(zip(columns, rule))}
        for rule_id, rule in enumerate(rules)
    ]
