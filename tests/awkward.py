"""Generate small input tables with boundary values, ties, nulls and one skewed key.

All data is synthetic, including the malformed bodies and malicious-looking names.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    NOW,
    ago,
    make_city,
    make_observation,
    make_response,
    make_staged_record,
    write_tables,
)

NAN, INF = float("nan"), float("inf")
TICK = timedelta(microseconds=1)

NAMES = [
    "Aldby",
    "aldby",
    "Aldby ",
    "Port Ismerel",
    "Port_Ismerel",
    "Tolvéssa",
    "Ёлки",
    "a|b",
    "",
]
NAMES += ["x'; DROP TABLE t;--", "😀", "ｚ", *(f"Town {number}" for number in range(8))]
ZONES = [
    "Europe/Berlin",
    "America/Chicago",
    "Australia/Melbourne",
    "europe/berlin",
    "+02:00",
    "",
]
POINTS = [
    (50.0, 10.0),
    (50.01, 10.01),
    (50.1, 10.0),
    (0.0, 179.99),
    (0.0, -179.99),
    (90.0, 0.0),
]
POINTS += [(89.99, 120.0), (0.0005, -0.0), (95.0, 10.0), (50.0, 9.9), (50.0, 10.1)]
EDGE_CASE_TEMPERATURES = [
    None,
    NAN,
    INF,
    -INF,
    -50.0,
    60.0,
    -50.1,
    60.1,
    12.25,
    -0.15,
    2.675,
    0.0,
    -99.9,
]
BOUNDARY_TIMES = [
    NOW,
    ago(hours=1),
    ago(hours=24),
    ago(days=7),
    ago(days=30),
    ago(hours=-6),
    ago(days=3),
]
DST_TRANSITIONS = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 31, 2, 30)]
DST_TRANSITIONS += [datetime(2024, 4, 7, 2, 30)]

EDGE_CASE_NUMBERS = [
    "null",
    "true",
    '"12.5"',
    '" 7 "',
    '"55.5"',
    '"1e2"',
    '""',
    '"NaN"',
    '"1d"',
    "[1]",
]
EDGE_CASE_NUMBERS += [
    "{}",
    "54.5",
    "-54.5",
    "2147483647.4",
    "2147483648",
    "1e999",
    "1e300",
    '"+3"',
    "4",
]
EDGE_CASE_NUMBERS += ['"٣"', '".5"', '"5."', "-0.0", "1" + "0" * 45, '"0x10"']
EDGE_CASE_TIMES = [
    "2024-04-08T09:00",
    "2024-04-08T09:00:30.123456+05:45",
    "2024-04-08T09:00Z",
    "",
]
EDGE_CASE_TIMES += [
    "2024-04-08 09:00",
    "2024-04-08",
    "2024-02-30T09:00",
    "2024-04-08T24:00",
    "T",
]
EDGE_CASE_TIMES += [
    "2024-04-08T09:00:00.1234567",
    "2024-04-08T09:00-00:30",
    "2024-04-08T09:00\n",
]
EDGE_CASE_TIMES += ["2024-04-08T09:00+23:59", "2024-04-08T09:00:60", "0000-01-01T00:00"]
EDGE_CASE_TIMES += [timestamp.isoformat() for timestamp in DST_TRANSITIONS]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"{}"',
    "<html>",
    '{"a":',
    "{} x",
    "{}{}",
    "{},1",
]
MALFORMED_BODIES += ["{}]", "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":[1', '{"a":1,}']


def _random_time(rng: random.Random) -> datetime:
    sample = rng.random()
    if sample < 0.15:
        return (
            rng.choice(BOUNDARY_TIMES + DST_TRANSITIONS)
            + rng.choice([-1, 0, 0, 1]) * TICK
        )
    if sample < 0.75:
        return NOW - timedelta(minutes=30 * rng.randrange(-6, 170))
    if sample < 0.8:
        return ago(days=30, hours=rng.randrange(-6, 60, 3))
    return NOW - timedelta(microseconds=rng.randrange(10**11 * 3))


def generate_observations(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for id in sorted(rng.sample(range(-50, 20 * count), count)):
        name = "Quenvarra" if rng.random() < 0.4 else rng.choice(NAMES)
        time = _random_time(rng)
        is_edge_case = rng.random() < (
            0.2 if name.lower().startswith(("q", "a")) else 0.0
        )
        temperature = (
            rng.choice(EDGE_CASE_TEMPERATURES)
            if is_edge_case
            else round(rng.gauss(10, 2), 1)
        )
        latitude, longitude = rng.choice(POINTS)
        rows.append(
            make_observation(
                id,
                None if name in NAMES[:3] and rng.random() < 0.1 else time,
                name,
                country=rng.choice(["Norland"] * 5 + ["Süd", " "]),
                latitude=latitude,
                longitude=longitude,
                temperature=(
                    None if name == "Town 0" or rng.random() < 0.1 else temperature
                ),
                feels_like=rng.choice([None, NAN, 8.0, 9.5, 1e300]),
                humidity=rng.choice([None, -1, 0, 29, 30, 59, 60, 79, 80, 100, 255]),
                pressure=rng.choice([None, 0.0, 1000.005, 1013.25]),
                windspeed=rng.choice([None, 0.05, 12.25, 500.0, -1.0]),
                cloud_cover=rng.choice([None, 0, 50, 100]),
                weathercode=rng.choice(
                    [None, 0, 0, 0, 3, 3, 4, 45, 51, 99, 100, -(2**31)]
                ),
                weather_description=rng.choice([None, "", "  ", "\t", "Fog"]),
                sunrise=rng.choice([None, "06:00:00"]),
                timezone=rng.choice([*ZONES, None]),
                timestamp=rng.choice(
                    [
                        None,
                        time,
                        time + timedelta(minutes=330),
                        time + timedelta(hours=2),
                    ]
                ),
                created_at=rng.choice(
                    [None, time, _random_time(rng), time + timedelta(minutes=5)]
                ),
            )
        )
    return rows


def generate_forecast_bodies() -> list[str | None]:
    bodies = [*MALFORMED_BODIES, "{}", " {\n} "]
    bodies += ['{"Current":{"weather_code":3}}', '{"a.b":1,"é\\"":[]}']
    for value in EDGE_CASE_NUMBERS:
        for key in ("temperature_2m", "relative_humidity_2m", "weather_code"):
            bodies.append(f'{{"current":{{"{key}":{value},"cloud_cover":1}}}}')
        bodies.append(f'{{"daily":{{"uv_index_max":[{value}]}}}}')
    for value in (
        "null",
        "[]",
        "{}",
        "0",
        "0.0",
        "false",
        '""',
        '"0"',
        "1",
        "[null]",
        '"[]"',
    ):
        bodies += [f'{{"{section}":{value}}}' for section in ("current", "daily")]
        bodies += [
            f'{{"daily":{{"{key}":{value}}}}}' for key in ("sunset", "uv_index_max")
        ]
        bodies.append(f'{{"current":{{"time":{value},"precipitation":{value}}}}}')
    for time in EDGE_CASE_TIMES:
        bodies.append(json.dumps({"current": {"time": time, "temperature_2m": 61}}))
        bodies.append(json.dumps({"daily": {"sunrise": [time, "ignored"]}}))
    return bodies


def _add_redeliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def forecast_responses(rng: random.Random) -> list[dict]:
    responses = [(body, 200, "quenvarra") for body in generate_forecast_bodies()]
    keys = ["quenvarra", "tolvéssa", "port_ismerel", "ёлки", "Aldby", "nowhere"]
    for _ in range(400):
        status = rng.choice([200, 200, 500, 429, 204, None])
        responses.append(
            (rng.choice(generate_forecast_bodies()), status, rng.choice(keys))
        )
    rows = []
    for id, (body, status, key) in enumerate([*responses, ("{}", 200, "quenvarra")]):
        run_at = ago(hours=rng.randrange(40))
        requested_at = run_at + timedelta(seconds=rng.choice([0, 59, 60, 61, 3599]))
        timing = dict(
            run_at=run_at,
            requested_at=requested_at,
            elapsed_ms=rng.choice([None, 5, id]),
        )
        rows.append(make_response(3 * id, body, status, city_key=key, **timing))
    return _add_redeliveries(rng, rows)


def staged_records(rng: random.Random) -> list[dict]:
    numbers = [
        None,
        "",
        " ",
        " 7.25 ",
        "+61",
        "12,5",
        "41F",
        "1e3",
        "1e999",
        "NaN",
        "1d",
    ]
    numbers += [".5", "5.", "\t1", "1\n", "2147483648", "-2147483648", "007"]
    times = [
        None,
        "",
        "2024-04-08T09:00:00",
        " 2024-04-08T09:00:00.5 ",
        "2024-02-30T09:00:00",
    ]
    times += ["2024-04-08T09:00", "2024-04-08T24:00:00", "2024-04-08T09:00:00Z"]
    times += ["2024-04-08T09:00:00.123456-03:30", "2024-04-08T09:00:00.1234567Z"]
    texts = [None, "", " x ", "😀" * 50, "😀" * 51, "é" * 100, "é" * 101]
    choices = dict.fromkeys(
        ("latitude", "temperature", "humidity", "weathercode"), numbers
    )
    choices |= dict.fromkeys(("timestamp", "timestamp_utc"), times)
    choices |= dict.fromkeys(
        ("city_name", "country", "timezone", "weather_description"), texts
    )
    choices["sunset"] = [
        None,
        "",
        " 18:00:00 ",
        "24:00:00",
        "6:00:00",
        "18:00",
        "18:60:00",
    ]
    overrides = [{name: value} for name, values in choices.items() for value in values]
    for _ in range(60):
        overrides.append(
            {name: rng.choice(choices[name]) for name in rng.sample(list(choices), 3)}
        )
    for number in range(150):
        time = f"{_random_time(rng).isoformat()}+00:00"
        overrides.append(
            dict(city_name="Quenvarra", timestamp_utc=time, humidity=str(number))
        )
    return [
        make_staged_record(id, run_at=ago(hours=id % 5), **override)
        for id, override in enumerate(overrides)
    ]


def legacy_responses(rng: random.Random) -> list[dict]:
    valid_fields = {
        "temperature": "1.5",
        "windspeed": "2",
        "winddirection": "3",
        "weathercode": "4",
    }
    variants = [
        valid_fields | {name: value}
        for name in valid_fields
        for value in EDGE_CASE_NUMBERS
    ]
    variants += [
        {key: value for key, value in valid_fields.items() if key != name}
        for name in valid_fields
    ]
    json_members = (
        ",".join(f'"{key}":{value}' for key, value in variant.items())
        for variant in variants
    )
    bodies = [*MALFORMED_BODIES, "{}", '{"current_weather":null}']
    bodies += [f'{{"current_weather":{{{text}}}}}' for text in json_members]
    points = [*POINTS, (1e-7, 2e23), (48.0, -91.277), (0.1 + 0.2, 12345678.9)]
    rows = []
    for id, body in enumerate(bodies):
        latitude, longitude = rng.choice(points)
        status = rng.choice([200] * 8 + [500, None])
        rows.append(
            make_response(id, body, status, latitude=latitude, longitude=longitude)
        )
    return _add_redeliveries(rng, rows)


def roster_responses(rng: random.Random) -> list[dict]:
    people = [
        {"name": "Ünal %s", "craft": "Ring"},
        {"name": None, "craft": None},
        None,
        3,
        [],
    ]
    people += [{"name": "Solo"}, {"name": 1, "craft": "Ring"}, people[0]]
    bodies = [*MALFORMED_BODIES, "{}", '{"number":1}', '{"people":[]}']
    for people_json in (
        json.dumps(people),
        "[]",
        "null",
        '"[]"',
        '{"name":"A","craft":"B"}',
    ):
        for number in ("3", "-1", "3.0", '"3"', "null", "true", "2147483648"):
            bodies.append(f'{{"number":{number},"people":{people_json}}}')
    statuses = [200] * 6 + [304, 399, 400, None]
    rows = [
        make_response(id, body, rng.choice(statuses)) for id, body in enumerate(bodies)
    ]
    return _add_redeliveries(rng, rows)


def _generate_cities(rng: random.Random, count: int) -> list[dict]:
    rows = [make_city(1, "Quenvarra")]
    for id in range(2, count):
        latitude, longitude = rng.choice(POINTS)
        location = dict(
            latitude=latitude, longitude=longitude, timezone=rng.choice(ZONES)
        )
        flags = dict(is_active=rng.choice([True, True, False, None]))
        country = rng.choice(["Norland", "Süd"])
        rows.append(
            make_city(id, rng.choice(NAMES), country=country, **location, **flags)
        )
    return rows


def _generate_city_additions(rng: random.Random) -> list[dict]:
    rows = [row | {"addition_id": row["id"]} for row in _generate_cities(rng, 80)]
    for row in rows[::4]:
        row[rng.choice(["city_name", "country", "timezone"])] = rng.choice(
            [None, "é" * 101]
        )
    return rows


def _generate_legacy_weather(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(200):
        latitude, longitude = rng.choice([*POINTS, (None, 1.0), (50.2, 10.0)])
        time = _random_time(rng) + timedelta(minutes=330) if i % 10 else None
        values = dict(
            temperature=rng.choice(EDGE_CASE_TEMPERATURES),
            weathercode=rng.choice([None, 3]),
        )
        rows.append(
            dict(latitude=latitude, longitude=longitude, timestamp=time, **values)
        )
    return _add_redeliveries(
        rng, [*rows, rows[1] | dict(latitude=50.0, longitude=10.0)]
    )


def _generate_views(rng: random.Random) -> list[dict]:
    rows = [dict(view_id=0, cities="", time_from=datetime.min, time_to=datetime.max)]
    for id in range(1, 120):
        start = _random_time(rng)
        end = rng.choice([start, start + timedelta(minutes=40), _random_time(rng), NOW])
        cities = rng.choice(
            [None, "", "", "|", "|".join(rng.choices(NAMES, k=15)), "Quenvarra"]
        )
        time_range = dict(time_from=start if id % 20 else None, time_to=end)
        rows.append(dict(view_id=id, cities=cities, **time_range))
    return rows


def write_edge_case_tables(output_dir: Path, seed: int = 8) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        weather_data=generate_observations(rng, 1500),
        weather_data_v1=generate_observations(rng, 200),
        cities_config=_generate_cities(rng, 50),
        default_cities=[
            make_city(0, "Quenvarra"),
            make_city(0, "New Town"),
            make_city(0, "new_town"),
        ],
        city_additions=_generate_city_additions(rng),
        forecast_responses=forecast_responses(rng),
        staged_records=staged_records(rng),
        legacy_responses=legacy_responses(rng),
        legacy_weather=_generate_legacy_weather(rng),
        roster_responses=roster_responses(rng),
        roster_fallback=[
            dict(seat=seat, craft="Ring", name=f"Seat {seat}") for seat in (7, 2, 30)
        ],
        dashboard_views=_generate_views(rng),
    )
