"""Generate a small synthetic test dataset with a high density of edge cases.

The data is skewed: one hot city has a third of the rows, spread across partitions. Timestamps
include ties, window boundaries and arrivals that are days late. The tables also contain duplicate
rows and null, non-finite or deliberately corrupted values.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hazeflow.sources.tables import SCHEMAS
from tests.builders import (
    make_arrow_table,
    utc_time,
    make_response_body,
    double,
    payload,
    encode_window_key,
)

HOT_CITY = "Alder"
CITIES = [
    "alder",
    " Alder\t",
    "Bïrch",
    "Bïrch",
    "",
    'Cedar, "East"',
    "榆树",
    "\U00020010",
    "Ａ",
]
COORDINATES = [
    [10, 179.95],
    [10.05, -179.9],
    [10.2, -179.8],
    [10, 179.95],
    [89.95, 0],
    [89.95, 170],
]
INVALID_COORDINATES = [
    [],
    ["10", "20"],
    [91, 0],
    [1, 2, 3],
    [1, 2, None],
    [True, False],
    None,
]
NUMERIC_STRINGS = ["57", " 7 ", "1e2", "12d", "0x1p3", "NaN", "-Infinity"]
RAW_AQI_VALUES = [*NUMERIC_STRINGS, "-", "", "nan", True, [1], None]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    '"Quota used up"',
    "[]",
    "{}",
    '{"aqi": 1, "city": "Alder"}',
    '{"aqi":',
]
INVALID_KEYS = [None, b"short", b"plain text key", b"\xff" * 9]
DAYS = 9


def write_edge_case_tables(path: Path) -> None:
    rng = random.Random(7)
    stations = [f"s{i}" for i in range(8)]
    tables = {
        "stations": [(name,) for name in [*stations[1:], "never/polled"]],
        "responses": _with_duplicates(
            rng, _log(rng, 500, lambda ts: _random_response(rng, ts, stations))
        ),
        "raw_records": _log(rng, 700, lambda ts: _random_raw_record(rng, ts)),
        "city_records": _log(rng, 900, lambda ts: _random_city_record(rng, ts)),
        "mean_records": _log(rng, 600, lambda ts: _random_mean_record(rng)),
        "readings": _with_duplicates(
            rng, _log(rng, 2000, lambda ts: _random_reading(rng, ts))
        ),
    }
    tables |= _generate_faulty_run(random.Random(8))
    for name, rows in tables.items():
        rng.shuffle(rows)
        (path / f"{name}.parquet").mkdir()
        for part in range(3):
            table = make_arrow_table(rows[part::3], SCHEMAS[name])
            pq.write_table(table, path / f"{name}.parquet" / f"{part}.parquet")


def _log(rng: random.Random, num_rows: int, make_fields) -> list[tuple]:
    rows, seq_by_partition = [], {0: -40, 1: 0, 7: 0}
    for i in range(num_rows):
        minutes = 10 * (i * DAYS * 144 // num_rows)
        delay = rng.choice([0] * 12 + [20, 1400, 1410, 1440, 1450, 3000])
        ts = utc_time("00:00", day=27) + timedelta(
            minutes=minutes - delay, microseconds=rng.choice([0, 0, -1, 1])
        )
        is_redelivery = rows and rng.random() < 0.05
        partition = rng.choice(list(seq_by_partition))
        seq_by_partition[partition] += rng.choice([1] * 40 + [2, 70_000])
        rows.append(
            (
                partition,
                seq_by_partition[partition],
                *(rows[-1][2:] if is_redelivery else (ts, *make_fields(ts))),
            )
        )
    return rows


def _generate_faulty_run(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate mostly consistent raw, city and mean logs, plus in- and out-of-range offset commits."""
    readings = _log(rng, 300, lambda ts: (_random_city(rng), _random_aqi(rng, ts)))
    logs = {"run_raw_records": [], "run_city_records": [], "run_mean_records": []}
    for partition, seq, ts, city, aqi in readings:
        payload_json = _maybe_edge_case(
            rng, payload(city, json.dumps(aqi)), INVALID_PAYLOADS[1:]
        )
        window_start = ts.replace(minute=ts.minute // 30 * 30, second=0, microsecond=0)
        mean = _maybe_edge_case(
            rng, aqi, [aqi * (1 + 1e-12), aqi * (1 + 1e-8), math.nan]
        )
        key_value_pairs = [
            (None, payload_json.encode()),
            (city.encode(), _encode_or_corrupt(rng, -aqi if aqi == 0 else aqi)),
            (encode_window_key(city, window_start), _encode_or_corrupt(rng, mean)),
        ]
        for rows, key_value in zip(logs.values(), key_value_pairs):
            rows.append((partition, seq, ts, *key_value))
    commits = []
    for commit_id in rng.sample(range(1000), 40):
        consumer = rng.choice(["viewer", "Viewer", "job"])
        log_name = rng.choice([*logs, "gone"])
        partition, seq, ts, *_ = rng.choice(readings)
        position = rng.choice([partition] * 4 + [9]), rng.choice(
            [seq, seq + 1, seq, -99, 2**40]
        )
        commits.append((commit_id, ts, consumer, log_name, *position))
    return logs | {"run_commits": commits}


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 4)
    )


def _random_city(rng: random.Random) -> str:
    return HOT_CITY if rng.random() < 0.35 else rng.choice(CITIES)


def _random_aqi(rng: random.Random, ts: datetime) -> float:
    if ts.day == 29:
        return 77.0
    if rng.random() < 0.05:
        return rng.choice(
            [math.nan, math.inf, -math.inf, -5.0, 0.0, 999.0, 100.0, 150.0, 0.1]
        )
    return (175 if ts.day % 3 == 0 else 95) + rng.randint(-40, 40) / 2


def _random_reading(rng: random.Random, ts: datetime) -> tuple:
    return _maybe_edge_case(rng, _random_city(rng), [None]), _maybe_edge_case(
        rng, _random_aqi(rng, ts), [None]
    )


def _random_payload(rng: random.Random, ts: datetime, city: str) -> str | None:
    measured_at = (ts - timedelta(hours=rng.choice([-1, 0, 3]))).strftime(
        "%Y-%m-%dT%H:00:00"
    )
    aqi = _random_aqi(rng, ts)
    forecast_dates = [
        (ts + timedelta(days=lead_days)).date().isoformat()
        for lead_days in (-1, 0, 1, 1)
    ]
    forecasts = [
        {
            "day": _maybe_edge_case(rng, day, ["2024-02-30", "2024-2-1"]),
            "avg": _maybe_edge_case(rng, rng.random(), ["3"]),
        }
        for day in forecast_dates
    ]
    payload_json = payload(
        city=_maybe_edge_case(rng, city, [75, None, True]),
        aqi=(
            aqi
            if math.isfinite(aqi) and rng.random() < 0.9
            else rng.choice(RAW_AQI_VALUES)
        ),
        geo=rng.choice(
            INVALID_COORDINATES if city == "" or rng.random() < 0.3 else COORDINATES
        ),
        time={
            "iso": measured_at
            + rng.choice(["Z", "+00:00", "+05:30", "-01:00", "", "+0530"])
        },
        iaqi={
            pollutant: _maybe_edge_case(
                rng, {"v": rng.randint(0, 90)}, [{"v": "4"}, {"v": None}, {}, 5]
            )
            for pollutant in ("pm25", "pm10", "no2", "odd.name")
        },
        forecast={"daily": {"pm25": forecasts}},
        **rng.choice([{}, {}, {"iaqi.pm25": {}}, {"Aqi": False, "": {"": None}}]),
    )
    malformed = [
        payload_json + " ok}",
        '{"aqi": 1, "city": 2, ' + payload_json[1:],
        payload_json[:-9],
        f"[{payload_json}]",
    ]
    return _maybe_edge_case(
        rng,
        _maybe_edge_case(rng, payload_json, [*malformed, json.dumps(payload_json)]),
        INVALID_PAYLOADS,
    )


def _random_response(rng: random.Random, ts: datetime, stations: list[str]) -> tuple:
    station_idx = 1 if rng.random() < 0.3 else rng.randrange(len(stations))
    city = CITIES[station_idx + (station_idx in (1, 2, 3, 6) and rng.random() < 0.3)]
    body = make_response_body(_random_payload(rng, ts, city) or "null")
    if rng.random() < 0.3:
        failures = [(None, "timed out"), (body, "HTTP 502"), (body, ""), (None, None)]
        return stations[station_idx], *rng.choice(failures)
    return (
        stations[station_idx],
        _maybe_edge_case(rng, body, ["", "<html>", '{"Data": 1}', body + "x"]),
        None,
    )


def _random_raw_record(rng: random.Random, ts: datetime) -> tuple:
    payload_json = _random_payload(rng, ts, _random_city(rng))
    return None, None if payload_json is None else payload_json.encode()


def _random_city_record(rng: random.Random, ts: datetime) -> tuple:
    return _maybe_edge_case(
        rng, _random_city(rng).encode(), [None]
    ), _encode_or_corrupt(rng, _random_aqi(rng, ts))


def _random_mean_record(rng: random.Random) -> tuple:
    window_start = utc_time("23:00") + rng.randrange(6) * timedelta(minutes=30)
    key = _maybe_edge_case(
        rng, encode_window_key(_random_city(rng), window_start), INVALID_KEYS
    )
    return key, (
        None
        if rng.random() < 0.15
        else _encode_or_corrupt(rng, _random_aqi(rng, window_start))
    )


def _encode_or_corrupt(rng: random.Random, value: float) -> bytes | None:
    return _maybe_edge_case(
        rng, double(value), [None, b"", b"1234", double(value) + b"0"]
    )


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default
