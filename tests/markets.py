"""Builders for small market test datasets. All names, IDs and malformed values are synthetic."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staymart import schemas

TABLE_SCHEMAS = {
    "listing_snapshots": schemas.SNAPSHOTS,
    "listing_archive": schemas.EARLIER_READINGS,
    "lga_codes": schemas.LGA_CODES,
    "lga_suburbs": schemas.LGA_SUBURBS,
    "census_g01": schemas.CENSUS_POPULATION,
    "census_g02": schemas.CENSUS_MEDIANS,
    "landing_listings": schemas.FILE_RECORDS,
    "landing_lookups": schemas.FILE_RECORDS,
}

SNAPSHOT_DEFAULTS = {
    "scrape_id": 1,
    "host_id": "10",
    "host_name": "Ada",
    "host_since": "3/9/2009",
    "host_superhost": "f",
    "host_neighbourhood": "Alder",
    "listing_neighbourhood": "Alder",
    "property_type": "House",
    "room_type": "Entire home",
    "accommodates": 2,
    "price": 100,
    "has_availability": "t",
    "availability_30": 10,
    "number_of_reviews": 3,
    "review_scores_rating": 90,
}

LISTING_HEADER = ",".join(schemas.LISTING_RECORD.names)


def make_snapshot(listing_id, month_year, **overrides) -> tuple:
    """Build a snapshot row from the defaults and the given overrides."""
    row = (
        SNAPSHOT_DEFAULTS
        | overrides
        | {"listing_id": listing_id, "month_year": month_year}
    )
    return tuple(row.get(name) for name in schemas.SNAPSHOTS.names)


def label(month: int) -> str:
    """Return the MM_YYYY label for a zero-based month offset from January 2020."""
    return f"{month % 12 + 1:02d}_{2020 + month // 12}"


def make_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_dataframe(spark, rows, schema=schemas.SNAPSHOTS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def format_csv_record(fields, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_listing_records(rows) -> list[str]:
    """Format snapshot rows as listing CSV records, including the header."""
    return [LISTING_HEADER, *(format_csv_record(row[:-1]) for row in rows)]


def write_folder(
    folder: Path, files: dict[str, list[str]], line_sep: str = "\n"
) -> str:
    for name, records in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            "".join(record + line_sep for record in records).encode()
        )
    return str(folder)


def make_record_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, n, record)
        for name, records in files.items()
        for n, record in enumerate(records, 1)
    ]


def write_market(folder: Path, **tables) -> str:
    """Write a market dataset as Parquet files. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


LGA_CODES = [
    ("10001", "Alder"),
    ("10001", "Alder"),
    ("10002", "Birch"),
    ("10003", "BIRCH"),
    ("10004", "Évry"),
    ("10005", "Cedar "),
    ("10006", None),
    ("10007", "Elm"),
    (None, "Dunes"),
]
SUBURBS = [
    ("ALDER", "QUAY"),
    ("ALDER", "QUAY"),
    ("ALDER", None),
    ("BIRCH", "QUAY"),
    ("BIRCH", "ALDER"),
    ("ÉVRY", "HILL "),
    ("DUNES", "ÉVRY"),
    ("NOWHERE", "MARSH"),
    (None, "MARSH"),
]

_NEIGHBOURHOODS = [
    "Alder",
    "Alder",
    "ALDER",
    "alder ",
    "Birch",
    "ÉVRY",
    "Cedar",
    "Dunes",
    "Elm",
    "Quay",
]
_NEIGHBOURHOODS += ["Hill", "Marsh", ""]
_MONTHS = [
    "10_2019",
    "11_2019",
    "12_2019",
    "01_2020",
    "02_2020",
    "05_2020",
    "10_2020",
    "11_2020",
]
_COLUMN_CHOICES = {
    "scrape_id": [1, 2, 3],
    "host_id": ["9", "10", "10", "10", "007", "7"],
    "host_name": [
        "Ada",
        "ada",
        'A, "B"',
        "two\nlines",
        '"\n\n"',
        "back\\",
        "null",
        "岚🏡",
        "～",
        " ",
    ],
    "host_since": [
        "3/9/2009",
        "03/09/2009",
        "29/2/2016",
        "31/2/2009",
        "4/5/17",
        "1/1/2010\n",
        "x",
    ],
    "host_superhost": ["t", "t", "f", "f", "T", "true"],
    "host_neighbourhood": _NEIGHBOURHOODS,
    "listing_neighbourhood": _NEIGHBOURHOODS,
    "property_type": ["House", "House", "House", "house"],
    "room_type": ["Entire home", "Entire home", "Entire home", "Private room"],
    "accommodates": [2, 2, 2, 2, 0, 10],
    "price": [50, 75, 100, 100, 101, 125, 150, 0, -45, 10**12],
    "has_availability": ["t", "t", "t", "t", "f", "T"],
    "availability_30": [0, 5, 10, 29, 30, -1, 365],
    "number_of_reviews": [0, 1, 5, 9, -1],
    **dict.fromkeys(schemas.REVIEW_SCORES, [0, 9, 100, 950]),
}


def generate_dirty_snapshots(seed: int, listings: int = 260) -> list[tuple]:
    """Generate snapshots with nulls, ties, duplicates, gaps, short histories and invalid months."""
    rng = random.Random(seed)

    def sample_value(name: str):
        return None if rng.random() < 0.06 else rng.choice(_COLUMN_CHOICES[name])

    rows = []
    for index in range(listings):
        base_values = {name: sample_value(name) for name in _COLUMN_CHOICES}
        if rng.random() < 0.3:
            base_values["host_id"] = str(100 + rng.randrange(listings // 3 + 1))
        start = rng.randrange(len(_MONTHS))
        months = _MONTHS[start : start + rng.choice([1, 1, 1, 2, 4, 8])]
        months += rng.sample([*_MONTHS, "5_2020_", "13_2020", "01_2020\n"], index % 2)
        for month in months:
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                values = base_values | {
                    name: sample_value(name)
                    for name in rng.sample(list(_COLUMN_CHOICES), 3)
                }
                day = date(2019, 10, 1) + timedelta(rng.randrange(0, 450, 15))
                values["scraped_date"] = rng.choice([day, day, date(2020, 1, 31), None])
                listing_id = None if rng.random() < 0.03 else str(index)
                rows += [make_snapshot(listing_id, month, **values)] * rng.choice(
                    [1, 1, 1, 2]
                )
    rng.shuffle(rows)
    return rows


def _generate_archive_snapshots(rng: random.Random) -> list[tuple]:
    """Generate snapshots spanning 30 months with one month missing, skewed by neighbourhood."""

    def sample_value(name: str):
        return None if rng.random() < 0.06 else rng.choice(choices[name])

    choices = _COLUMN_CHOICES | {
        "listing_id": range(60),
        "host_id": [9, 10],
        "price": [50, 90, 400, -5],
    }
    choices |= {
        "listing_neighbourhood": _NEIGHBOURHOODS + ["Alder", None] * 6,
        "availability_30": [0, 9],
    }
    months = [*(label(month) for month in range(30) if month != 8), "13_2020"]
    columns = schemas.EARLIER_READINGS.names[:-1]
    return [(*map(sample_value, columns), rng.choice(months)) for _ in range(1500)]


def _generate_census_rows(rng: random.Random, schema) -> list[tuple]:
    codes = [
        "LGA10001",
        "LGA10001",
        "LGA10002A",
        "LGA10004",
        "10004",
        "LGA",
        "LGA99999",
        None,
    ]
    values = [None, 0, 7, 350, 420, 2000]
    return [(code, *(rng.choice(values) for _ in schema.names[1:])) for code in codes]


def _generate_malformed_records(rng: random.Random, rows) -> list[str]:
    dirty_values = ["\\N", "NULL", "NUL", "2.5", "-2.5", "0.49"]
    dirty_values += ["$120", "1,200", " 5", "5\n", "1e3", "5."]
    records = []
    for row in rows:
        fields = [
            rng.choice(dirty_values) if rng.random() < 0.02 else value for value in row
        ]
        fields = rng.choice([fields] * 8 + [fields[:4], [*fields, None, "a,b"]])
        records.append(
            format_csv_record(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        )
    return records


def generate_dirty_listing_files(seed: int) -> dict[str, list[str]]:
    """Generate listing files with edge-case names, headers and records, plus non-matching files."""
    rng = random.Random(seed)
    records = _generate_malformed_records(
        rng, (row[:-1] for row in generate_dirty_snapshots(seed + 1, 300)[:450])
    )
    headers = {
        "data/10_2020.csv": LISTING_HEADER,
        "data/11_2020_2.csv": LISTING_HEADER.upper(),
        "data/12_2020.csv": LISTING_HEADER + ",extra",
        "data/01_2021.csv": '"first\nline",second',
        "data/1_2021_18.csv": format_csv_record(
            schemas.LISTING_RECORD.names, csv.QUOTE_ALL
        ),
        "data/12_2020 é+%20=/1_.csv": LISTING_HEADER + " ",
        "data/12_2020_old.csv": LISTING_HEADER,
        "data/12_2020_1.CSV": LISTING_HEADER,
    }
    files = {
        name: [header, *records[index :: len(headers)]]
        for index, (name, header) in enumerate(headers.items())
    }
    files["data/10_2020.csv"] += [LISTING_HEADER, '""', "   ", "#1,2"]
    return files | {"data/02_2020.csv": [LISTING_HEADER]}


def write_dirty_market(folder: Path, seed: int) -> str:
    """Write a small market dataset with far more data quality issues than real data."""
    rng = random.Random(seed)
    population = _generate_census_rows(rng, schemas.CENSUS_POPULATION)
    medians = _generate_census_rows(rng, schemas.CENSUS_MEDIANS)
    lookups = {
        "data/lga/NSW_LGA_CODE.csv": LGA_CODES,
        "data/lga/NSW_LGA_CODE_draft.csv": LGA_CODES,
        "data/lga/NSW_LGA_SUBURB.csv": SUBURBS,
        "data/lga/more/NSW_LGA_SUBURB.csv": SUBURBS[:4],
        "data/census/2016Census_G01_NSW_LGA.csv": population,
        "data/census/2016Census_G02_NSW_LGA.csv": medians,
    }
    files = {
        name: ["any,header", *_generate_malformed_records(rng, rows)]
        for name, rows in lookups.items()
    }
    records = make_record_rows(generate_dirty_listing_files(seed))
    rng.shuffle(records)
    return write_market(
        folder,
        listing_snapshots=generate_dirty_snapshots(seed),
        listing_archive=_generate_archive_snapshots(rng),
        lga_codes=LGA_CODES,
        lga_suburbs=SUBURBS,
        census_g01=population,
        census_g02=medians,
        landing_listings=records,
        landing_lookups=make_record_rows(files),
    )
