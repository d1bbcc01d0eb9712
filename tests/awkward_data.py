"""Input tables with boundary values, nulls, duplicates and one heavily skewed route.

All data is synthetic, including the corrupted text and the model replies.
"""

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.builders import make_trip

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "North", "Harbour", "Core"),
    (3, "South", "Harbour", "Outer"),
    (4, "South", "harbour", "Outer"),
    (5, "south", "Harbour ", None),
    (6, None, 'Île, "Upper"', "Outer"),
    (7, "North", None, "Core"),
    (8, "East", "Ｚ", "Outer"),
    (9, "East", "😀", "Outer"),
    (10, "West", "Unvisited", "Outer"),
    (-4, "West", "Below Zero", "Outer"),
]

ZONE_CSV_LINES = [
    "0,A header,that looks,like data",
    '1,"North","Harbour, Old",Core',
    '2,North,"The ""Spit""",""',
    "3,South,Harbour,Outer",
    "4,First,Version,Outer",
    "4,Second, Version ,",
    '"99",East,Zøllner,Outer',
    "-4,,,",
    "007,North,#7,back\\slash",
    "9223372036854775807,Far,Largest,Outer",
    "9223372036854775808,Far,Too Large,Outer",
    "5.0,South,Fraction,Outer",
    " 5,South,Padded,Outer",
    ",South,No Id,Outer",
    "tbd,South,Word,Outer",
    "20,Too,Few",
    "21,Too,Many,Fields,",
    "",
    "   ",
]

SQL_STATEMENTS = [
    None,
    "",
    " \n",
    ";",
    "select 1;;",
    "SELECT 1; ;",
    "SELECT 'a;b'",
    "  WITH a AS (SELECT 1) SELECT * FROM a　",
    "select*from trips_analytics",
    "selected",
    "select_1",
    "ſelect 1",
    "(SELECT 1)",
    "-- note\nSELECT 1",
    "DROP TABLE trips_analytics",
    "SELECT 'drop', 'insert'",
    "SELECT édrop, drop_, drop9, dropoff_zone, created FROM trips_analytics",
    "SELECT 'drop-off' FROM trips_analytics",
    "SELECT pickup_zone FROM trips_analytics GROUP\tBY 1",
    "SELECT pickup_zone FROM trips_analytics WHERE pickup_zone\n IS  NOT NULL GROUP BY 1",
    "SELECT avg(tip_rate) FROM trips_analytics",
    "SELECT avg(TIP_AMOUNT) FROM trips_analytics WHERE trip_type = 'Green' AND payment_type=1",
]

MODEL_REPLIES = [
    *SQL_STATEMENTS,
    *(
        json.dumps({"sql": statement, "explanation": " why "})
        for statement in SQL_STATEMENTS
    ),
    '```json\n{"sql": "```sql\\nSELECT 1\\n```"}\n```',
    "```SQL\r\nSELECT 2",
    "SELECT 3```",
    "```",
    "````",
    "``````",
    "{}",
    '{"SQL": "SELECT 1"}',
    '{"explanation": null, "sql": "SELECT \\u00e9", "more": {"sql": "other", "seal": [1]}}',
    '{"sql": "SELECT 1", "seal": {"a": 1}}',
    '{"sql": "SELECT 1"} Enjoy!',
    '{"sql": "SELECT 1"}]',
    '{"sql": "SELECT 1"},{"seal": "1"}',
    '{"sql": "SELECT 1"}{"sql": "SELECT 2"}',
    'Sure: {"sql": "SELECT 1"}',
    '{"sql": "SELECT 1",}',
    '{"sql": "SELECT 1", "n": NaN}',
    '{"sql": "SELECT 1", "n": 01}',
    '{"sql": "SELECT\n1"}',
    '{"sql": "SELECT 1", "note": "bad \\x escape"}',
    "{'sql': 'SELECT 1'}",
    '{"sql":',
    '[{"sql": "SELECT 1"}]',
    '"SELECT 1"',
    "null",
]

_PICKUP_TIMES = [
    None,
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 4, 23, 59, 59),
    datetime(2025, 1, 5),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 23, 59, 59, 900_000),
    datetime(2026, 1, 1),
    datetime(2009, 5, 5),
]
_DURATIONS_SECONDS = [
    None,
    -0.5,
    -60,
    0,
    0.999_999,
    1,
    1.5,
    86_400,
    86_400.9,
    86_401,
    86_459.9,
    86_460,
]
_LOCATION_IDS = [None, 0, 99, 2**62, *(zone[0] for zone in ZONES if zone[0] != 10)]
_EDGE_CASE_VALUES = {
    "vendor_id": [None, 2],
    "dropoff_datetime": [datetime(2025, 3, 10), datetime(2025, 3, 9, 3, 10)],
    "passenger_count": [None, 0, 6],
    "trip_distance": [None, nan, 0.0, -0.0, -1.0, 30.0, 30.01, 100.0, 100.01, 9e4, inf],
    "payment_type": [None, 0, 2, 3, 4, 7],
    "fare_amount": [None, nan, 0.0, -0.0, -0.01, 70.0],
    "tip_amount": [None, 0.0, -1.0],
    "extra": [nan, 0.25, 2e9, -inf],
    "total_amount": [None, nan, 0.0, -3.0, 12.0, 100.0, 250.0],
    "cbd_congestion_fee": [nan, 0.0, 0.75, -0.75],
    "airport_fee": [1.75],
    "ehail_fee": [1.25],
    "store_and_fwd_flag": ["", "Y", "y "],
    "dispatching_base_num": [None, "", "  ", " b1 ", "B2", "b3"],
    "affiliated_base_number": ["", "b1", "see the dispatch sheet"],
    "file_month": ["2025-03", "2025-3", "2026-01", "", "March 2025/b=1%", "märz*"],
}
_SCHEMA_DRIFT_VALUES = {
    "pickup_datetime": ["", "unknown", "2025-02-30 10:15:00", " 2025-03-09 02:30:00 "],
    "dropoff_datetime": ["", "n/a", "0000-00-00 00:00:00", "2025-03-09 25:00:00"],
    "fare_amount": [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "12,50",
        "$9.70",
        " 14.25 ",
        "1d",
        "-.5",
        "7",
    ],
    "passenger_count": [
        0.5,
        -0.5,
        1.5,
        2.4,
        2.5,
        0.49999999999999994,
        nan,
        inf,
        1e20,
        2.0**63,
    ],
}


def tables(seed=7):
    rng = random.Random(seed)
    timestamps = [
        datetime(2025, 3, 9, 2, 30) + timedelta(hours=19 * n)
        for n in range(len(MODEL_REPLIES))
    ]
    reply_log = [
        (n, timestamps[n // 3], "Rides per hour", reply)
        for n, reply in enumerate(MODEL_REPLIES)
    ]
    return {
        "yellow_trips": _generate_trips(rng, 900),
        "green_trips": [*_generate_trips(rng, 200), make_trip(tip_amount=nan)],
        "fhv_trips": _generate_trips(rng, 600),
        "yellow_redelivered": _generate_redelivered_trips(rng),
        "taxi_zones": ZONES,
        "zone_csv_lines": [(5 + 2 * n, line) for n, line in enumerate(ZONE_CSV_LINES)][
            ::-1
        ],
        "holiday_calendar": [
            (date(2024, 12, 31), "Eve"),
            (date(2025, 3, 9), "spring"),
            (date(2025, 3, 9), "Thaw"),
            (date(2025, 3, 9), "Thaw"),
            (date(2025, 3, 11), "Lanterns"),
            (date(2026, 1, 1), "New Year"),
        ],
        "model_replies": reply_log + reply_log[::5],
        "submitted_queries": [
            (n, timestamps[n], text) for n, text in enumerate(SQL_STATEMENTS)
        ],
    }


def _generate_trips(rng, count):
    rows = [
        _inject_edge_cases(rng, _generate_typical_trip(rng), _EDGE_CASE_VALUES)
        for _ in range(count)
    ]
    rows += [
        make_trip(start, seconds)
        for start in _PICKUP_TIMES
        for seconds in _DURATIONS_SECONDS
    ]
    rows += [
        {**row, "file_month": rng.choice([row["file_month"], "2025-12"])}
        for row in rows[::15]
    ]
    rows += [
        {
            **row,
            "fare_amount": -row["fare_amount"],
            "total_amount": -row["total_amount"],
        }
        for row in rng.choices(rows, k=count // 10)
        if row["fare_amount"] and row["total_amount"]
    ]
    rows += [make_trip()] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_typical_trip(rng):
    day = datetime(2025, rng.choice([1, 3, 3, 6, 11, 12]), rng.randint(1, 14))
    return make_trip(
        day + timedelta(minutes=10 * rng.randrange(144)),
        seconds=600 * rng.randint(1, 12),
        pu_location_id=rng.choice(_LOCATION_IDS),
        do_location_id=rng.choice(_LOCATION_IDS),
        trip_distance=rng.uniform(0.1, 9),
        fare_amount=rng.choice([52.0, rng.uniform(3, 40)]),
        tip_amount=rng.choice([0.0, rng.uniform(1, 9)]),
    )


def _generate_redelivered_trips(rng):
    rows = [
        _inject_edge_cases(
            rng, _generate_typical_trip(rng), _SCHEMA_DRIFT_VALUES, chance=0.3
        )
        for _ in range(200)
    ]
    invalid_trip = make_trip(trip_distance=0.0, file_month="2025-06")
    return [
        *({**row, "file_month": rng.choice(["2025-03", ""])} for row in rows),
        invalid_trip,
    ]


def _inject_edge_cases(rng, row, edge_case_values, chance=0.12):
    overrides = {
        name: rng.choice(values)
        for name, values in edge_case_values.items()
        if rng.random() < chance
    }
    return {**row, **overrides}
