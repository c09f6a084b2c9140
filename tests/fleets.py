"""Input datasets for tests. All names, values and malformed records are synthetic."""

import random
from decimal import Decimal

from tests.rows import (
    ALL_COLUMNS,
    SCHEMAS,
    attempt,
    iter_dates,
    make_hourly_readings,
    make_response_rows,
)


def make_empty_fleet() -> dict[str, list]:
    return {name: [] for name in SCHEMAS}


def make_simple_fleet() -> dict[str, list]:
    """Build three plants with one reading per month, small enough to verify results by hand."""
    months = [(year, month) for year in (2023, 2024, 2025) for month in range(1, 13)][
        :26
    ]
    mwh_fn_by_plant = {
        1: lambda year, month: 6000 + 10 * month + 105 * (year - 2023),
        2: lambda year, month: 5000,
        3: lambda year, month: 100 * month,
    }
    return {
        "plants": [
            (1, "Alpha", "Geothermal", 10, "North"),
            (2, "Breeze", "Wind", 20, "South", "2023-12-31"),
            (3, "Çay", "Hydroelectric", None, "East"),
        ],
        "readings": [
            (f"{year}-{month:02}-15", 0, plant_id, mwh_fn(year, month))
            for plant_id, mwh_fn in mwh_fn_by_plant.items()
            for year, month in months
        ],
        "annual_reports": [
            (1, 2023, [("Geothermal", 70), ("Hydroelectric", 17.8), ("Wind", 120)]),
            (1, 2024, [("Geothermal", 20), ("Solar", 0), ("Wind", 50)]),
        ],
    }


SKEWED_PLANT_ID = 9

# ID, name, fuel, capacity, location, ownership end date, company and parent.
_EDGE_CASE_PLANTS = [
    (1, "Mill", "Wind", 0.25, "North", None, 1),
    (2, "MILL", "Wind", 4, "North", "2020-06-01", 1, 1),
    (3, "Mill ", "wind", None, "", None, 1, 2),
    (4, 'Weir, "B"\nline', "Hydroelectric", 0, None, None, 1, 3),
    (
        5,
        "\N{FULLWIDTH TILDE} 1.5",
        "Hydroelectric",
        7.3,
        " East-West ",
        "2021-12-31",
        1,
        404,
    ),
    (6, "\N{DROPLET} `x`", "Solar", 3, None, None, None, 7),
    (7, "", "Solar", 9000, "Back\\slash", "2021-12-30", 2, 6),
    (8, "Sold early", "Natural Gas", 5, "South", "1960-01-01", 2, 8),
    (SKEWED_PLANT_ID, "Pool", "Hydroelectric", 2, "North", None, 1),
    (10, "Never ran", "Geothermal", 50, "South", None, 3, 1),
    (11, "Standing", "Natural Gas", -1, "South", None, 1),
]


def _make_edge_case_readings(rng: random.Random) -> list[tuple]:
    def sample_mwh() -> Decimal:
        return Decimal(rng.randrange(-10, 120)) / 20

    def sample_profile(n_days: int) -> list[Decimal]:
        return [sample_mwh() for _ in range(24 * n_days)]

    rows = []
    for day in (
        day for day in iter_dates("2019-11-01", 810) if day[-2:] in ("01", "02", "31")
    ):
        for plant_id in (
            1,
            2,
            3,
            4,
            5,
            6,
            7,
            8,
            SKEWED_PLANT_ID,
            SKEWED_PLANT_ID,
            SKEWED_PLANT_ID,
            SKEWED_PLANT_ID,
            SKEWED_PLANT_ID,
            20,
            23,
            99,
        ):
            if rng.random() < 0.9:
                hourly_mwh = [
                    None if rng.random() < 0.03 else mwh for mwh in sample_profile(1)
                ]
                rows += make_hourly_readings(plant_id, day, hourly_mwh)
        rows += make_hourly_readings(11, day, [-0.01] * 24)
    rows += make_hourly_readings(
        1, "2020-03-10", [2.5] * 6 + [1] + [2.5] * 5 + [None] + [3] * 60, first_hour=21
    )
    rows += make_hourly_readings(
        5, "2020-03-10", [0] * 23 + [1] + [0, -0.1] * 12 + [None] + [0] * 50, 13
    )
    for start_date, n_days, plant_ids in (
        ("2020-04-10", 3, (1, 3, 30, 31)),
        ("2020-05-10", 4, (3, 32)),
        ("2020-07-10", 3, (32, 33)),
        ("2020-08-10", 2, (33, 34)),
    ):
        shared_profile = sample_profile(n_days)
        rows += [
            row
            for plant_id in plant_ids
            for row in make_hourly_readings(plant_id, start_date, shared_profile)
        ]
    rows += rng.sample(rows[:5000], 300)
    rows += [
        (None, 3, 1, 7),
        (None, None, 98, 7),
        ("2021-05-20", None, 4, 1.25),
        ("2021-05-20", None, 4, 1.25),
        ("2021-05-21", 24, 4, 2),
        ("2021-05-21", 24, 4, 3),
        ("2021-05-21", -1, 4, 2),
        ("2021-05-21", 88, 4, 2),
        ("1969-12-31", 22, -5, "0.000001"),
        ("1970-01-01", 2, -5, "-0.000001"),
        ("2021-06-15", 12, 6, "99999999.999999"),
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_feed() -> tuple[list[tuple], list[tuple]]:
    def make_full_response(day: str, attempt_number: int = 1, **kwargs) -> list[tuple]:
        plant_ids = [*range(1, 12), SKEWED_PLANT_ID, SKEWED_PLANT_ID, 77]
        return [
            row
            for i in plant_ids
            for row in make_response_rows(day, i, number=attempt_number, **kwargs)
        ]

    totals = [
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "1,5",
        "2 MWh",
        " 4.5 ",
        "1.2e+01",
        "-0.4",
        "1e12",
    ]
    hours = [None, "", "24:00", "--:--", "7", "07", "7:00"]
    names = [
        None,
        "ALL",
        "12",
        "UNIT-7 ",
        "UNIT-\N{ARABIC-INDIC DIGIT THREE}",
        "U-" + "9" * 20,
    ]
    accepted_days = [
        "2019-05-15",
        "2020-02-01",
        "2020-02-15",
        "2022-02-01",
        "2022-04-30",
        "2022-05-01",
    ]
    attempts = [attempt(day) for day in accepted_days + accepted_days[:2]]
    rows = [
        row for day in accepted_days for row in make_full_response(day, total="0.35")
    ]
    rows += [
        ("2022-02-01", 1, "2022-02-01", "1", "A-B-1-0001", total) for total in totals
    ]
    rows += [("2020-02-01", 1, "2020-02-01 00:00", hour, "A-1", "1") for hour in hours]
    rows += make_response_rows("2022-02-01", 4, n_rows=2, dated="2022-01-31")
    rows += make_full_response("2022-02-02", attempt_number=9)

    for day, name in zip(iter_dates("2022-02-10", len(names)), names, strict=True):
        attempts.append(attempt(day))
        rows += [*make_full_response(day), (day, 1, day, "1", name, "1")]
    bad_dates = [None, "2022-02-30", "2022-2-22"]
    for day, bad_date in zip(
        iter_dates("2022-02-20", len(bad_dates)), bad_dates, strict=True
    ):
        attempts.append(attempt(day))
        rows += [*make_full_response(day), (day, 1, bad_date, "1", "A-77", "1")]
    column_lists = [
        None,
        [],
        [None],
        ["DATE", "POWERPLANTNAME"],
        ALL_COLUMNS[:3],
        [None, *ALL_COLUMNS],
    ]
    for day, columns in zip(
        iter_dates("2022-03-01", len(column_lists)), column_lists, strict=True
    ):
        attempts.append(attempt(day, columns=columns))
        rows += make_full_response(day)
    attempts += [
        attempt("2022-03-10", 4, error=""),
        attempt("2022-03-10", 5),
        attempt("2022-03-10", 7),
        attempt("2022-03-11", 1),
        attempt(
            "2022-03-11",
            2,
            error='Timed "out",\r\n%s \\ \N{DROPLET}' * 20,
            columns=None,
        ),
        attempt("2022-03-12"),
        attempt("2022-03-13"),
        attempt("2022-03-14"),
        attempt("2022-03-15", error=""),
    ]
    rows += (
        make_full_response("2022-03-10", 4)
        + make_full_response("2022-03-10", 7)
        + make_full_response("2022-03-11")
    )
    rows += make_response_rows("2022-03-12", 1) + make_response_rows("2022-03-13", 77)
    return attempts, rows


def make_edge_case_fleet() -> dict[str, list]:
    """Build a small fleet covering the edge cases that the schemas allow.

    The data is skewed: one plant ID accounts for about a third of the rows.
    """
    attempts, feed_rows = _make_edge_case_feed()
    header = "date,hour,pp_id,production_mwh"
    csv_lines = [
        header,
        "2020-02-01,7,1,5",
        "2020-02-20T00:00:00+03:00,07:00,001,1.5",
        "2020-02-20T00:00:00+03:00,07:00,001,1.5",
        '"2021-05-20","07","4","-2.25"',
        '2020-02-21,3,404,"1,5"',
        "2020-02-21,24:00,1,2",
        "2020-02-21,,1,",
        "",
        header,
        " ",
        ",,,",
        "2020-02-30,1,1,1",
        "2020-02-21,1,-1,1",
        "2020-02-21,1," + "9" * 20 + ",1",
        "2020-02-21,1,1",
        "2020-02-21,1,1,1,",
        '2020-02-21,1,1,"1',
        "2020-02-21;1;1;1" * 3000,
    ]
    return {
        "plants": _EDGE_CASE_PLANTS,
        "readings": _make_edge_case_readings(random.Random(1)),
        "fetch_attempts": attempts,
        "feed_rows": feed_rows,
        "fetch_log": [
            ("2020-02-01", "partial_day", None),
            ("2020-02-15", "api_error", "recovers"),
            ("2021-01-10", "api_error", ""),
            ("2021-01-11", "API_ERROR", ' padded, "quoted" \\" '),
            ("2021-01-12", "empty_response", "one\ntwo\r\nthree\r"),
            ("2022-03-14", "api_error", "changes"),
        ],
        "history_lines": [
            (file_name, line_number, line)
            for file_name in ("a.csv", "_odd: name=1/2.csv")
            for line_number, line in enumerate(csv_lines, start=1)
        ],
        "annual_reports": [
            (1, 2018, [("Wind", 50)]),
            (1, 2020, [("Wind", 1.5), ("Wind", 0.5), ("wind", 0), None, (None, 3)]),
            (1, 2021, [("Hydroelectric", 80), ("Coal", 10), ("Solar", None)]),
            (2, 2020, None),
            (2, 2021, [("Solar", 1.6)]),
            (4, 2021, []),
        ],
        "plant_id_changes": [
            (20, 21),
            (21, 22, "2020-01-01"),
            (22, 2),
            (3, 2),
            (23, 24),
            (24, 23),
            (25, 23),
            (26, 26),
            (27, 404),
        ],
    }
