"""Generators for small, low-cardinality random tables with many ties and duplicates.

All data, including the corrupted CSV text, is synthetic.
"""

import random
from datetime import timedelta

from cabtally.schemas import TRIP_COLUMNS
from tests.builders import HEADER, csv_line, make_lines, minute, trip, utc

NAN, INFINITY = float("nan"), float("inf")
MAX_INT = 2**31 - 1

EDGE_CASE_IDS = [
    None,
    "a",
    "A",
    "a ",
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f695",
    "x" * 300,
]
EDGE_CASE_TIMES = [
    None,
    "",
    "n/a",
    "03/14/2024 17:24",
    "1710436800",
    "2024-02-30 10:00:00",
    "2024-01-01 25:00:00",
    "2023",
    "2024-3",
    " 2024-1-2 3:4:5\t",
    "2024-03-31T23:30:00-05:00",
    "2024-04-01 04:30:00Z",
    "2024-01-01 00:30:00 Europe/Paris",
    "2023-12-31 23:59:59.9999999",
    "1969-12-31 23:59:59.5",
    "2031-07-09 12",
]
EDGE_CASE_VALUES = {
    "id": EDGE_CASE_IDS,
    "vendor_id": [None, -1, MAX_INT],
    "pickup_datetime": EDGE_CASE_TIMES,
    "dropoff_datetime": EDGE_CASE_TIMES,
    "passenger_count": [None, 0, -1, 255],
    "pickup_longitude": [None, NAN, INFINITY, 0.0, -0.0, 180.0, -180.5],
    "pickup_latitude": [None, NAN, 0.0, 90.0, 90.5],
    "dropoff_longitude": [None, -INFINITY, 0.0, -0.001],
    "dropoff_latitude": [None, NAN, 0.0, -90.0],
    "store_and_fwd_flag": [None, "", "Y", " "],
    "trip_duration": [None, 0, -5, 1, 86400, 86401, MAX_INT],
}
LINE_CORRUPTIONS = [
    lambda line: "",
    lambda line: " \t",
    lambda line: HEADER,
    lambda line: line + "\r",
    lambda line: f"{line}\r\r{line}",
    lambda line: line + ",",
    lambda line: line + ',"surplus, quoted"',
    lambda line: line + ".5",
    lambda line: line[: len(line) // 2],
    lambda line: ",".join(f'"{field}"' for field in line.split(",")),
    lambda line: line.replace(",N,", ',"Y, by hand",'),
    lambda line: line.replace(",N,", ',"never closed,'),
    lambda line: line.replace(",N,", ',5" wide, '),
    lambda line: line.replace(",N,", ",N,+0"),
    lambda line: line.replace(",1,", ",2147483648,"),
    lambda line: line.replace(",10.", ", 1e1 ,x", 1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for each of the six input tables."""
    rng = random.Random(seed)
    objects, lines = _generate_raw_zone(rng)
    return {
        "trips": _generate_trips(rng, 700),
        "trip_feed": [
            {**row, "received_at": _random_timestamp(rng)}
            for row in _generate_trips(rng, 300)
        ],
        "raw_objects": objects,
        "raw_lines": lines,
        "run_events": _generate_events(rng, [row["object_key"] for row in objects]),
        "run_history": _generate_run_history(rng),
    }


def _random_timestamp(rng):
    day = rng.choice(
        ["2023-03-31", "2023-12-31", "2024-01-01", "2024-03-31", "2024-10-02"]
    )
    seconds = rng.choice([0, 30_000, 86_000]) + rng.choice(
        [30, 60, 61]
    ) * rng.randrange(8)
    return utc(day) + timedelta(seconds=seconds)


def _generate_trips(rng, count):
    rows = []
    while len(rows) < count:
        pickup = _random_timestamp(rng)
        duration = rng.choice([60, 60, 120, rng.randrange(1, 3000)])
        dropoff = pickup + timedelta(seconds=duration + rng.choice([0, 0, 1, -2]))
        row = trip(
            (
                rng.choice([None, "hot"])
                if rng.random() < 1 / 3
                else f"t{rng.randrange(count)}"
            ),
            f"{pickup:%Y-%m-%d %H:%M:%S}",
            duration,
            vendor_id=rng.choice([1, 1, 1, 2, None]),
            dropoff_datetime=f"{dropoff:%Y-%m-%dT%H:%M:%S}",
            pickup_longitude=rng.choice(
                [10.001, round(10.001 + rng.randrange(40) / 200, 3)]
            ),
            pickup_latitude=rng.choice([50.001, 50.001, 50.006, -0.004]),
        )
        for name, values in EDGE_CASE_VALUES.items():
            if rng.random() < 0.06:
                row[name] = rng.choice(values)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def _generate_raw_zone(rng):
    base_lines = [csv_line(row) for row in _generate_trips(rng, 120)]

    def generate_body():
        sampled_lines = [line for line in base_lines if rng.random() < 0.85]
        return [
            rng.choice(LINE_CORRUPTIONS)(line) if rng.random() < 0.2 else line
            for line in sampled_lines
        ]

    duplicate_content = [HEADER, *generate_body()]
    contents = {
        "trips/a.csv": duplicate_content,
        "trips/old/a copy.txt": duplicate_content[:1] + duplicate_content[:0:-1],
        "trips/nearly a.csv": duplicate_content + duplicate_content[-1:],
        "trips/b[1]=%41.csv": [
            "",
            " \r",
            f"\r\ufeff{HEADER.upper()}\r{base_lines[0]}",
            *generate_body(),
        ],
        "trips/c.csv": [" , ".join(reversed(TRIP_COLUMNS)), *generate_body()],
        "trips/\xe9.csv": [
            ",".join(f'"{name}"' for name in TRIP_COLUMNS),
            *generate_body(),
        ],
        "trips/blank.csv": ["", "  "],
        "trips/empty.csv": [],
        "trips/header only.csv": [HEADER + ",note"],
        "trips/short.csv": ["id,vendor_id", *generate_body()[:9]],
        "trips/z.csv": [HEADER.replace(",", ";"), *generate_body()],
        "Trips/other.csv": duplicate_content,
        "trips_test/x.csv": [HEADER, *generate_body()],
        "trips/": [],
        "unused/": [],
        "loose.txt": [],
    }
    modified_times = {key: minute(rng.choice([0, 0.001, 5, 90])) for key in contents}
    modified_times |= dict.fromkeys(["trips/c.csv", "trips/z.csv"], minute(100))
    modified_times |= dict.fromkeys(["trips/", "trips_test/x.csv"], minute(200))
    objects = [
        {"object_key": key, "last_modified": timestamp}
        for key, timestamp in modified_times.items()
    ]
    contents["trips/unlisted.csv"] = [HEADER, *generate_body()]
    lines = [
        line for key, content in contents.items() for line in make_lines(key, content)
    ]
    return objects, rng.sample(lines, len(lines))


def _generate_run_details(rng, object_keys):
    paths = ["hot", "hot", "hot", "Hot", "cold", None]
    stored_message = "Stored as store://raw/" + rng.choice(
        [*object_keys, "lost.csv", ""]
    )
    return {
        "job_name": rng.choice(["ingest_raw"] * 4 + ["load_serving", "", None]),
        "input_path": rng.choice(paths),
        "output_path": rng.choice(paths),
        "records_in": rng.choice([None, -4, 0, 4, 5, 10, 11, 21, 2**40]),
        "records_out": rng.choice([None, 1, 2]),
        "message": rng.choice(
            [None, "", "done", "\uff5e", "\U0001f695", stored_message]
        ),
    }


def _generate_events(rng, object_keys):
    events = []
    for run_id in range(-3, 200):
        start_minute = rng.choice([0, 44_600]) + 10 * rng.randrange(40)
        statuses = ["STARTED"] * rng.choice([0, 1, 1, 1, 1, 2])
        num_other_events = rng.choice([0, 1, 1, 1, 3])
        statuses += rng.choices(
            ["SUCCESS", "FAILED", "RUNNING", "success"],
            [6, 4, 1, 1],
            k=num_other_events,
        )
        for status in statuses:
            delays = (
                [0, 0, 10]
                if status == "STARTED"
                else [-10, 0, 0.0125, 10, 10, 60, 61, 200]
            )
            event_time = minute(start_minute + rng.choice(delays))
            row = {
                "id": run_id,
                "status": status,
                "event_time": event_time,
                **_generate_run_details(rng, object_keys[:6]),
            }
            events += [row] * rng.choice([1, 1, 2])
    return rng.sample(events, len(events))


def _generate_run_history(rng):
    return [
        {
            "id": rng.choice([None, 7, 7, *[rng.randrange(300)] * 6]),
            "status": rng.choice(
                ["STARTED", "SUCCESS", "FAILED"] * 3 + ["SUCCESS ", "", None]
            ),
            "start_time": rng.choice([None, *[minute(-5)] * 8]),
            "end_time": rng.choice([None, minute(10 * rng.randrange(40))]),
            **_generate_run_details(rng, ["trips/empty.csv", "trips/short.csv"]),
        }
        for _ in range(150)
    ]
