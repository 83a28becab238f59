"""Synthetic test data for a small fleet, covering the edge cases that the input tables may contain.

These include ties, duplicates, retractions, timestamps not aligned to the hour, coordinates that differ
beyond the sixth decimal place, batches that span several hours, and deliberately malformed responses.
"""

import json
import math
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from sunledger.sources import inputs
from tests.rows import make_arrow_table

DAYS = 21
# The period includes the end of European daylight saving time and a month boundary.
FIRST_DAY = datetime(2026, 10, 15, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)

VARIABLES = [
    ("sunshine_duration", "s", 0.0, 3600.0),
    ("shortwave_radiation", "W/m²", 0.0, 700.0),
    ("direct_radiation", "W/m²", None, None),
    ("cloud_cover", "%", 5.0, 100.0),
]
LOCATIONS = [
    (-17.0, 179.98),
    (-17.01, -179.97),
    (-17.05, -179.9),
    (-17.1, 179.9),
    (0.0, -0.0005),
    (60.1234561, 24.5),
]
LOCATIONS_WITHOUT_SITES = [(60.1234562, 24.5), (89.99, 10.0)]
SITES = [
    (1, "Ñaña", *LOCATIONS[0], "Pacific/Fiji", 24, 24),
    (2, None, *LOCATIONS[0], "Asia/Kathmandu", None, 48),
    (3, " padded ", *LOCATIONS[1], " Europe/Madrid", 0, None),
    (4, "", *LOCATIONS[2], "europe/madrid", None, None),
    (5, "five", *LOCATIONS[3], "auto", 24, 24),
    (6, "six", *LOCATIONS[4], "", 24, 24),
    (7, "seven", *LOCATIONS[5], "Europe/Helsinki", 24, 24),
    (8, "no latitude", None, 3.0, "CET", 24, 24),
    (9, "no weather", 45.0, 45.0, "Europe/Nowhere", 24, 24),
    (10, "nothing at all", None, None, None, None, None),
]
DEVICES = [
    *((10 * site, site, "solar_charger", 1000.0 * site) for site in range(1, 9)),
    (11, 1, "solar_charger", None),
    (12, 1, "battery_monitor", 0.0),
    (90, 9, "Solar_Charger", 500.0),
    (990, 99, "solar_charger", 500.0),
]
MALFORMED_RESPONSES = [
    None,
    "",
    "[]",
    "null",
    "<html>down</html>",
    '{"hourly":null}',
    '{"hourly":{"time":["2026-10-20T07:00"],"cloud_cover":7}}',
    '{"hourly":{"time":["2026-10-20T07:00"],"cloud_cover":[7]},"hourly_units":[]}',
    '{"hourly":{"time":["2026-10-20T07:00"],"cloud_cover":[7]}} trailing',
    '{"hourly":{"time":["2026-02-30T07:00"],"cloud_cover":[7]}}',
    '{"hourly":{"time":["2026-10-20T07:00"],"cloud_cover":["NaN"]}}',
    '{"hourly":{"time":["2026-10-20T07:00"],"cloud_cover":[true]}}',
]
EMPTY_RESPONSES = [
    "{}",
    '{"hourly":{}}',
    '{"hourly":{"cloud_cover":[1]}}',
    '{"hourly":{"time":["never paired"]}}',
]
MALFORMED_PLANT_RESPONSES = {
    None: "bad_structure",
    "[]": "bad_structure",
    '{"series":null}': "bad_structure",
    '{"series":{"pv_power_w":0}}': "bad_structure",
    '{"series":{"pv_power_w":null}}': "bad_structure",
    '{"series":{"pv_power_w":[[1793008800,5]]': "bad_structure",
    '{"series":{"pv_power_w":[[1793008800,5]]}} trailing': "bad_structure",
    '{"series":{"pv_power_w":[[1793008800,5],[1793009700]]}}': "bad_structure",
    '{"series":{"pv_power_w":[[1793008800,5],null]}}': "bad_structure",
    '{"series":{"pv_power_w":[[1793008800,5],["soon",5]]}}': "bad_time",
    '{"series":{"pv_power_w":[[1793008800,5],[null,5]]}}': "bad_time",
    '{"series":{"pv_power_w":[[1793008800.5,5]]}}': "bad_time",
    '{"series":{"pv_power_w":[[1793008800,5]],"other":[[1793008800,"n/a"]]}}': "bad_value",
    '{"series":{"pv_power_w":[[1793008800,true]]}}': "bad_value",
}


def build(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    random = Random(seed)
    return {
        inputs.SITES.name: SITES,
        inputs.DEVICES.name: DEVICES,
        inputs.VARIABLES.name: VARIABLES,
        inputs.STORED_WEATHER.name: _generate_stored_weather(random),
        inputs.PAYLOADS.name: _add_duplicates(random, _generate_payloads(random)),
        inputs.READINGS.name: _add_duplicates(random, _generate_readings(random)),
        inputs.TELEMETRY.name: _add_duplicates(random, _generate_telemetry(random)),
        inputs.ISSUED_FORECASTS.name: _generate_issued_forecasts(random),
        inputs.PLANT_LOG.name: _add_duplicates(random, _generate_plant_log(random)),
        inputs.BATTERIES.name: [
            (1, 60.0),
            (2, 0.0),
            (3, None),
            (6, 5.0),
            (88, 9.0),
            (1234, 9.0),
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for source in inputs.ALL_SOURCES:
        pq.write_table(
            make_arrow_table(source.schema, tables.get(source.name, [])),
            data_dir / f"{source.name}.parquet",
        )
    return str(data_dir)


def _add_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + random.choices(rows, k=len(rows) // 10) + [random.choice(rows)] * 40
    random.shuffle(rows)
    return rows


def _compute_brightness(time: datetime) -> float:
    """Return a brightness factor from 0 to 1. Overcast periods span consecutive days."""
    return max(math.sin(math.pi * (time.hour - 6) / 12), 0) * (
        0.6 + 0.4 * math.sin(time.toordinal())
    )


def _generate_weather_value(
    random: Random, variable: str, time: datetime, null_rate: float
) -> float | None:
    if random.random() < null_rate:
        return None
    if variable == "cloud_cover":
        return float(random.choice([0, 19, 20, 55, 80, 100]))
    return round(800 * _compute_brightness(time) * random.choice([0.9, 1, 1, 1.1]), 1)


def _generate_stored_weather(random: Random) -> list[tuple]:
    ids, rows = count(7, 3), []
    for location in LOCATIONS + LOCATIONS_WITHOUT_SITES:
        hours = [
            hour for hour in range(24 * (DAYS + 1)) if location in LOCATIONS or hour < 9
        ]
        for gap_start in random.sample(hours, 6):
            hours = [
                hour
                for hour in hours
                if not gap_start < hour < gap_start + random.choice([2, 5, 6, 7])
            ]
        for hour in [*hours, 30.5, 31.25, -24 * 150 + 12, -24 * 290]:
            time = FIRST_DAY + hour * HOUR
            for variable, unit, *_ in [*VARIABLES, ("Cloud_Cover ", "")][
                : 5 if random.random() < 0.05 else 4
            ]:
                ingested_at = (
                    FIRST_DAY
                    + random.choice([0, 24 * (DAYS - 1) + 1, 24 * DAYS]) * HOUR
                )
                rows.append(
                    (
                        next(ids),
                        time,
                        *location,
                        variable,
                        _generate_weather_value(random, variable, time, 0.03),
                        unit,
                        ingested_at,
                    )
                )
    return rows


def _format_timestamp_randomly(random: Random, time: datetime) -> str:
    if time.hour == 0 and random.random() < 0.5:
        return f"{time:%Y-%m-%d}"
    naive = f"{time:%Y-%m-%dT%H:%M}"
    with_offset = f"{time + 5.5 * HOUR:%Y-%m-%dT%H:%M}+05:30"
    return random.choice(
        [naive] * 12
        + [f"{naive}Z", f"{time:%Y-%m-%d %H:%M:%S}", f"{naive}:00.250", with_offset]
    )


def _generate_weather_response(random: Random, fetched_at: datetime) -> str | None:
    if random.random() < 0.2:
        return random.choice(MALFORMED_RESPONSES + EMPTY_RESPONSES)
    times = [
        fetched_at.replace(minute=0) + step * HOUR
        for step in [*range(-6, 16), *random.choice([[], [], [2]])]
    ]
    hourly = {"time": [_format_timestamp_randomly(random, time) for time in times]}
    for variable in [name for name, *_ in VARIABLES] + random.choice(
        [[], ["température"]]
    ):
        values = [
            _generate_weather_value(random, variable, time, 0.05) for time in times
        ]
        mixed_values = [
            str(value) if value is not None and random.random() < 0.05 else value
            for value in values
        ]
        hourly[variable] = random.choice(
            [mixed_values, mixed_values, mixed_values[:-1], [*mixed_values, "unpaired"]]
        )
    body = {
        "utc_offset_seconds": random.choice([0, 0, None, 7200, -12600]),
        "hourly": dict(random.sample(sorted(hourly.items()), len(hourly))),
        "hourly_units": {
            name: random.choice([unit, unit, None]) for name, unit, *_ in VARIABLES
        },
    }
    return json.dumps(body, indent=random.choice([None, 1]))


def _generate_payloads(random: Random) -> list[tuple]:
    ids = iter(random.sample(range(10_000), 10_000))
    rows = []
    for location in LOCATIONS:
        for hour in [
            24 * day + hour_of_day
            for day in range(DAYS - 4, DAYS)
            for hour_of_day in (0, 11, 22, 23)
        ]:
            for attempt in range(1, random.choice([2, 2, 3, 6])):
                fetched_at = (
                    FIRST_DAY
                    + hour * HOUR
                    + timedelta(minutes=random.choice([0, 0, 5]))
                )
                landed_at = fetched_at + random.choice([0, 0, 1, 1.01, 70]) * HOUR
                status = random.choice([200] * 5 + [None, 429, 503])
                rows.append(
                    (
                        next(ids),
                        *location,
                        fetched_at,
                        landed_at,
                        attempt,
                        status,
                        _generate_weather_response(random, fetched_at),
                    )
                )
    return rows


def _generate_readings(random: Random) -> list[tuple]:
    ingest_seqs = iter(random.sample(range(100_000), 100_000))
    rows = []
    for batch_id in range(40):
        location = random.choice([*LOCATIONS, (33.0, 33.0)])
        ingested_at = (
            FIRST_DAY + (24 * (DAYS - 1) + random.choice([0, 1, 1.5, 3])) * HOUR
        )
        first_hour = random.choice(
            [5, 24 * DAYS - 6, 24 * DAYS, 24 * DAYS + 15 + ingested_at.hour]
        )
        for time in (
            FIRST_DAY + hour * HOUR
            for hour in [*range(first_hour, first_hour + 12), first_hour]
        ):
            for variable, unit, *_ in random.sample(VARIABLES, 3):
                value = _generate_weather_value(
                    random, variable, time, 1 if batch_id % 9 == 0 else 0.1
                )
                rows.append(
                    [
                        next(ingest_seqs),
                        batch_id,
                        time,
                        *location,
                        variable,
                        value,
                        unit,
                        ingested_at,
                    ]
                )
        if batch_id % 7 == 0:
            rows[-1][random.choice([2, 3, 4, 5, 7])] = None
        if ingested_at.hour == 0:
            rows[-1][8] += HOUR
    # One batch retracts every stored reading for a location.
    for hour in [*range(9), 30.5, 31.25, -24 * 150 + 12, -24 * 290]:
        for variable in [*(name for name, *_ in VARIABLES), "Cloud_Cover "]:
            time = FIRST_DAY + hour * HOUR
            ingested_at = FIRST_DAY + 24 * DAYS * HOUR
            rows.append(
                [
                    next(ingest_seqs),
                    99,
                    time,
                    *LOCATIONS_WITHOUT_SITES[1],
                    variable,
                    None,
                    "",
                    ingested_at,
                ]
            )
    return [tuple(row) for row in rows]


def _generate_telemetry(random: Random) -> list[tuple]:
    ingest_seqs = iter(random.sample(range(200_000), 200_000))
    rows = []
    series = [(site, 10 * site, "pv_power_w") for site in range(1, 10)]
    series += [
        (1, 11, "pv_power_w"),
        (77, 10, "pv_power_w"),
        (2, 777, "pv_power_w"),
        (3, 30, "PV_Power_W"),
    ]
    series += [
        (1, 12, "battery_soc_pct"),
        (1, 13, "battery_soc_pct"),
        (1, 12, "load_power_w"),
        (88, 880, "load_power_w"),
    ]
    for site, device, metric in series:
        value = 50.0
        stuck_samples_left = 0
        outage_day = random.randrange(DAYS)
        for slot in range(0, 96 * DAYS - 8, 1 if (site, device) == (1, 10) else 2):
            time = FIRST_DAY + timedelta(
                minutes=15 * slot + random.choice([0] * 30 + [10])
            )
            if slot // 96 == outage_day or random.random() < 0.01:
                continue
            if metric == "battery_soc_pct":
                value = (
                    float(random.choice([10, 19, 20, 25, 25, 29, 30, 99, 100]))
                    if random.random() < 0.05
                    else value
                )
            elif (stuck_samples_left := stuck_samples_left - 1) <= 0:
                value = float(
                    round(
                        900
                        * min(site, 9)
                        * _compute_brightness(time)
                        * random.uniform(0.9, 1.1)
                    )
                )
                value = (
                    random.choice([-3.0, 65535.0]) if random.random() < 0.002 else value
                )
                stuck_samples_left = (
                    random.choice([7, 8, 9])
                    if random.random() < 0.005 and value < 60_000
                    else 0
                )
            ingested_at = (
                time
                + random.choice(
                    [0.25] * 30 + [-1, 6, 50 if slot < 96 * (DAYS - 3) else 1]
                )
                * HOUR
            )
            row = [
                next(ingest_seqs),
                site,
                device,
                time,
                metric,
                0.0 if site == 6 else value,
                ingested_at,
            ]
            rows.append(tuple(row))
            if random.random() < 0.05:
                revision = (
                    random.choice([None, 0.0]),
                    ingested_at + random.choice([0, 0, 1]) * HOUR,
                )
                rows.append((next(ingest_seqs), site, device, time, metric, *revision))
            if random.random() < 0.005:
                row[0], row[random.choice([2, 3, 4])] = next(ingest_seqs), None
                rows.append(tuple(row))
    # Simulate a device clock reset: a single sample dated years ago, retracted on the last day.
    reset_time = datetime(2020, 1, 1, tzinfo=timezone.utc)
    last_ingested_at = max(row[-1] for row in rows)
    rows.append((next(ingest_seqs), 1, 10, reset_time, "pv_power_w", 5.0, FIRST_DAY))
    rows.append(
        (next(ingest_seqs), 1, 10, reset_time, "pv_power_w", None, last_ingested_at)
    )
    return rows


def _generate_issued_forecasts(random: Random) -> list[tuple]:
    ids = iter(random.sample(range(10_000), 10_000))
    return [
        (
            next(ids),
            site,
            day.date(),
            day + random.choice([-30, -5, -5, 0, 2]) * HOUR,
            random.choice([None, *[kwh] * 9]),
        )
        for site in (1, 2, 3, 6, 8, 10, 77)
        for day in (
            FIRST_DAY + 24 * day_offset * HOUR for day_offset in range(DAYS + 3)
        )
        for kwh in (
            random.uniform(0, 6 * min(site, 4))
            for _ in range(random.choice([0, 2, 3, 3, 4]))
        )
    ]


def _generate_plant_response(random: Random, day: datetime) -> str | None:
    if random.random() < 0.3:
        return random.choice(
            [*MALFORMED_PLANT_RESPONSES, "{}", '{"series":{"pv_power_w":[]}}']
        )
    epoch_seconds = [
        int((day + hour * HOUR).timestamp())
        for hour in random.choices(range(-2, 24), k=30)
    ]
    points = [
        [random.choice([time, str(time)]), random.choice([None, "250", 0, 400.5, 900])]
        for time in epoch_seconds
    ]
    return json.dumps(
        {"label": "Ñaña", "series": {"pv_power_w": points, "PV": points[:2]}},
        ensure_ascii=False,
    )


def _generate_plant_log(random: Random) -> list[tuple]:
    ids = iter(random.sample(range(10_000), 10_000))
    rows = []
    for device, site, *_ in [*DEVICES[1:], (777, 2)]:
        for day in (
            FIRST_DAY + 24 * day_offset * HOUR for day_offset in range(DAYS - 5, DAYS)
        ):
            for _ in range(random.choice([0, 1, 1, 2, 5]) if site != 4 else 0):
                fetched_at = day + random.choice([12.25, 24.25, 24.25, 26]) * HOUR
                status = random.choice([200] * 3 + [None, 503])
                rows.append(
                    (
                        next(ids),
                        site,
                        device,
                        day.date(),
                        fetched_at,
                        status,
                        _generate_plant_response(random, day),
                    )
                )
    return rows
