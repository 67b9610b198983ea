"""Small input tables covering boundary values, ties, duplicates and malformed records.

All data is synthetic, and the malformed lines and documents are corrupted on purpose.
"""

from __future__ import annotations

import json
from math import inf, nan
from random import Random

from tests.builders import (
    make_asteroid,
    make_asteroid_feed,
    make_catalog_text,
    make_download,
    make_radar_observation,
    make_tle_lines,
    make_encounter,
    make_timestamp,
    night,
    make_metric_point,
    position,
    make_flux_reading,
    record,
)

NAMES = (
    "ALPHA-1",
    "alpha 2",
    "BETA DEB",
    "beta deb",
    "GAMMA r/b",
    "DEB",
    "",
    "-X",
    'O\'N "ß", é',
)
# These two names sort differently by code point and by UTF-16 code unit.
NAMES += ("\uff21", "\U0001f6f0")


def make_all_tables() -> dict[str, list[dict]]:
    return {
        "satellite_positions": positions(),
        "docking_registry": make_docking_rows(),
        "bronze_satellites": make_bronze_rows(),
        "tle_files": make_catalog_files(),
        "neo_files": make_asteroid_files(),
        "flux_files": flux_files(),
        "xray_readings": readings(),
        "run_metrics": points(),
        "past_encounters": make_encounters(),
        "radar_observations": echoes(),
    }


def positions() -> list[dict]:
    rng = Random(1)
    rows = []
    for n, gap_km in enumerate((0, 9.5, 10, 20, 29.5, 30, 49.5, 50, 99.5, 100)):
        rows += [
            position(f"G{n}", 7000.0, 1000.0 * n),
            position(f"H{n}", 7000.0 + gap_km, 1000.0 * n),
        ]
    rows += [position("C1", -1.0, -1.0, 6999.0), position("C2", 1.0, 1.0, 7001.0)]
    rows += [position("P1", 0.0, 0.0, -7000.0), position("P2", -0.0, 0.0, -7005.125)]
    rows += [position("F1", 150000.0), position("F2", 150006.0, 3.0)]
    rows += [position("F3", 42164.0), position("F4", 42169.0, 2.0)]
    rows += [
        position(f"B{n}", -6371.0 - km)
        for n, km in enumerate((399.5, 400, 600, 1999.5, 2000, 35000))
    ]
    rows += [
        position("N1", invalid_x, 0.0, 1.0) for invalid_x in (None, nan, inf, -inf)
    ] + [position("N2", 7000.0, nan)]

    # Cluster positions on a coarse grid so that tied distances and identical positions are common.
    satellite_numbers = [
        "",
        "0",
        "00",
        "01",
        "1",
        "10",
        "A",
        "Z9",
        *(f"K{n}" for n in range(22)),
    ]
    for day in map(night, (0, 1, 2, 4, 5, 9, 10)):
        for _ in range(36):
            number = rng.choice(satellite_numbers)
            row = position(
                number,
                4000 + 7.0 * rng.randint(-14, 14),
                -5000 + 7.0 * rng.randint(-3, 3),
                2500 + 7.0 * rng.randint(-1, 1),
                day=day,
                name=(
                    rng.choice(NAMES)
                    if len(number) < 2
                    else f"{rng.choice(NAMES[:2])}{number}"
                ),
                inclination=rng.choice(
                    (None, nan, -1.0, 0.0, 9.99, 10.0, 98.2, 179.9, 180.0)
                ),
                eccentricity=rng.choice((None, inf, 0.0, 0.7)),
                mean_motion=rng.choice((None, nan, 0.0, -1.0, 1.0027, 15.2)),
                landed_at=make_timestamp(
                    day, rng.choice((5, 5, 59.9, 60, 5000)) if day.day % 2 else 5
                ),
            )
            rows += [row] * rng.choice((1, 1, 1, 2, 4))
    rows += [
        position(f"T{n * 37 % 120:03d}", 45.0 * n, 9000.0, day=night(2))
        for n in range(120)
    ]
    rows += [position("D1", -45.0, 9000.0, day=night(2), name="OLD R/B")]
    rows += [
        position("N3", nan, day=night(6)),
        *(position("L1", x, day=night(7)) for x in (7000.0, 7001.0)),
    ]
    rows += [
        position(number, x, day=night(day))
        for day in (12, 13, 14)
        for number, x in (("Q1", 7e3), ("Q2", -9e4))
    ]
    return rows


def make_docking_rows() -> list[dict]:
    periods = [
        ("G0", "2019-412C", 0, None),
        ("H0", "  2019-412AB ", -9, 1),
        ("H0", "2019-412AB", -9, 1),
        ("G1", "2020-001A", -9, 0),
        ("H1", "2020-001B", -9, None),
        ("G2", None, -9, None),
        ("H2", None, -9, None),
        ("G3", "  ", -9, None),
        ("H3", "", -9, None),
        *((f"K{n}", f"202{n % 2}-007{n}", n % 3, 5 + n % 6) for n in range(22)),
        *((f"K{n}", "1998-067", 2, None) for n in range(6)),
        ("", "1998-067X", 0, None),
    ]
    return [
        {
            "satellite_number": number,
            "designator": designator,
            "docked_from": night(start),
        }
        | {"docked_until": None if end is None else night(end)}
        for number, designator, start, end in periods
    ]


def make_bronze_rows() -> list[dict]:
    rows = []
    for day in (0, 1, 2, 3, 4, 6):
        epoch = f"25{304 + day}.50000000"
        decay = 0.001 * day + 0.0004 * day**2
        tles = [
            make_tle_lines("00001", epoch, motion=15.05 + decay),
            make_tle_lines("00002", epoch, anomaly=10.03, motion=15.05 + decay),
            make_tle_lines(
                "00003", epoch, anomaly=10.2, inclination=53.01, motion=15.05 + decay
            ),
            make_tle_lines("A0004", epoch, anomaly=200, motion=14.0 - 0.02 * (day > 2)),
            make_tle_lines("5", "25290.00000000", "-11606-4", anomaly=77, motion=13.5),
            make_tle_lines(
                "00006",
                epoch,
                " 00000+0",
                inclination=0.05,
                eccentricity=200,
                motion=1.0027,
            ),
            make_tle_lines(
                "00007",
                epoch,
                " 00000+0",
                inclination=0.06,
                eccentricity=210,
                motion=1.00271,
            ),
            make_tle_lines(
                "00008",
                epoch,
                inclination=63.4,
                eccentricity=7200000,
                perigee=270,
                motion=2.006,
            ),
        ]
        rows += [
            record(lines, night(day))
            for n, lines in enumerate(tles)
            if (n, day) not in ((2, 1), (7, 6))
        ]

    # Two objects that cross the same node at midnight, at a relative speed above 1 km/s.
    crossing_elements = {
        "epoch": "25306.00000000",
        "eccentricity": 10,
        "perigee": 0,
        "anomaly": 0,
        "node": 30,
    }
    for number, inclination in (("X1", 5), ("X2", 15)):
        rows.append(
            record(
                make_tle_lines(number, inclination=inclination, **crossing_elements),
                night(1),
            )
        )

    line1, line2 = make_tle_lines("00009")
    rows += [
        rows[0],
        record(
            make_tle_lines("00001", "25304.50000000", motion=15.0501),
            name="RENAMED",
            landed_minutes=4000,
        ),
        record(
            make_tle_lines("00002", "25305.99999999", anomaly=300),
            night(2),
            "Ζ",
            landed_minutes=9000,
        ),
        record(
            make_tle_lines("00002", "25305.99999998", anomaly=300, motion=15.2),
            night(2),
        ),
        record(make_tle_lines("00002", "25305.99999997", anomaly=300), night(2)),
        record(make_tle_lines("", anomaly=10.01)),
        record(make_tle_lines("", anomaly=5), night(5)),
        record(make_tle_lines("00010", motion=0)),
        record(make_tle_lines("00011", "25200.00000000", " 50000-1", motion=16.3)),
        record(make_tle_lines("00012", "25304.90000000", " 30000-2", motion=16.3)),
        record(
            make_tle_lines(
                "00013", "25304.90000000", " 30000-2", anomaly=10.02, motion=16.3
            )
        ),
        record(make_tle_lines("00014", "57001.00000000", " 00000+0")),
        record(make_tle_lines("00014", "56366.99999999", "+00000-0", motion=14.5)),
        record(make_tle_lines("00015", "25000.00000000")),
        record(make_tle_lines("00016", "25###.50000000")),
        record(make_tle_lines("00017", drag=" 1000 -3")),
        record((line1[:-1] + "x", line2)),
        record((line1[:40], line2), night(1)),
        record((line1, line2[:58]), night(2)),
        record((line1, "2 0001" + line2[6:] + " "), night(3)),
        record(
            (
                line1,
                line2.replace("53.0000", "\uff153.0000").replace("0001500", "00?1500"),
            ),
            night(4),
        ),
        record(("1 ", "2 "), night(6)),
    ]
    return rows


def make_catalog_files() -> list[dict]:
    day0_rows, day1_rows = (
        [row for row in make_bronze_rows() if row["run_date"] == night(day)]
        for day in (0, 1)
    )
    text = make_catalog_text(day0_rows[:4])
    missing_name_text = text.replace("SAT-00002\n", "")
    padded_text = (
        "\n \t\n"
        + make_catalog_text(day0_rows[4:], "\u00a0\u2003 \r\n\u3000\r\n\t\u0085")
        + "one\n1 more"
    )
    return [
        make_download(1, text),
        make_download(2, padded_text, source="other"),
        make_download(3, missing_name_text, landed_minutes=90),
        make_download(4, None, landed_minutes=200),
        make_download(5, text, landed_minutes=5, source="Active"),
        make_download(
            6,
            text.replace("\n2 00003", "\n3 00003").replace("\n1 00001", "\n1\t00001"),
            source="Active",
        ),
        make_download(
            7, make_catalog_text(day1_rows, "\r\n"), night(1), landed_minutes=3000
        ),
        make_download(8, "<html>\n<p>Busy\n</html>\nx", night(1), landed_minutes=4000),
        make_download(9, "", night(2)),
        make_download(10, " \n\n", night(2)),
        make_download(
            11, "A\u2028B\rC\n1 \u20031\u2003\u2003\u2003\u2003x\n2 short\n", night(3)
        ),
        make_download(12, make_catalog_text(day0_rows[:1]), night(4)),
    ]


def make_asteroid_files() -> list[dict]:
    distances = (
        "n/a",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        "1_0",
        None,
        "1e3",
        "-5",
        ".5",
        "7.",
        "0",
    )
    approach_lists = ([], None, [{}], [{"miss_distance": None}])
    edge_cases = [
        *(make_asteroid(f"d{n}", km) for n, km in enumerate(distances)),
        *(
            make_asteroid(f"a{n}", close_approach_data=data)
            for n, data in enumerate(approach_lists)
        ),
        *(
            make_asteroid(f"s{n}", estimated_diameter=size)
            for n, size in enumerate((None, {}, {"meters": {}}))
        ),
        make_asteroid(None, "3", is_potentially_hazardous_asteroid=True),
        make_asteroid(
            "h",
            None,
            name='é "\\ \n \U0001f6f0',
            is_potentially_hazardous_asteroid=None,
        ),
        {},
    ]
    duplicates_and_ties = [
        make_asteroid("r", "9"),
        make_asteroid("r", "8"),
        make_asteroid("tie", "9"),
    ]
    hazardous = make_asteroid(
        "r", "n/a", on=None, is_potentially_hazardous_asteroid=True
    )
    feed_dates = (
        "2025-11-02",
        "2025-10-25",
        "2025-10-24",
        "2025-11-1",
        "2025-10-32",
        "2025-11-01T00",
        "",
        "soon",
    )
    valid_body = make_asteroid_feed({"2025-11-01": duplicates_and_ties})
    invalid_bodies = (
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body[:90],
    )
    invalid_bodies += (
        valid_body + "x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
    )
    invalid_bodies += (
        "{}",
        '{"near_earth_objects": null}',
        '{"near_earth_objects": []}',
        valid_body.replace('"', "'"),
        "<html>",
    )
    return [
        make_download(
            1,
            make_asteroid_feed({"2025-11-01": edge_cases, "2025-10-31": []}, indent=2),
        ),
        make_download(
            2,
            make_asteroid_feed(
                {day: [make_asteroid("w", str(n))] for n, day in enumerate(feed_dates)},
                sort_keys=True,
            ),
        ),
        make_download(3, valid_body, landed_minutes=9000),
        make_download(4, valid_body, night(1)),
        make_download(
            5,
            make_asteroid_feed(
                {
                    "2025-11-02": duplicates_and_ties[1:],
                    "2025-11-01": [make_asteroid("r", "7")],
                }
            ),
            night(1),
            70,
        ),
        make_download(
            6,
            make_asteroid_feed(
                {"2025-11-03": [hazardous, make_asteroid("r", "6", "2025-11-03")]}
            ),
            night(2),
        ),
        make_download(
            7, make_asteroid_feed({"2025-11-03": [hazardous | {"id": "h"}]}), night(2)
        ),
        make_download(8, make_asteroid_feed({}), night(4)),
        *(
            make_download(20 + n, body, night(20 + n % 2))
            for n, body in enumerate(invalid_bodies)
        ),
    ]


def flux_files() -> list[dict]:
    def make_body(*fluxes, **json_options) -> str:
        entry = {
            "time_tag": "2025-11-01T00:00:00Z",
            "satellite": 16,
            "energy": "0.1-0.8nm",
            "extra": [{}],
        }
        return json.dumps([entry | {"flux": flux} for flux in fluxes], **json_options)

    valid_body = make_body(1e-3, 2e-3)
    invalid_bodies = (None, "", "\n", "{}", '{"flux": 1.0}', "7", '"[]"')
    invalid_bodies += (
        valid_body[:-1],
        valid_body[:-30],
        valid_body + "]",
        valid_body + valid_body,
        "<p>",
    )
    return [
        *(
            make_download(n, make_body(flux, 1e-9), night(n))
            for n, flux in enumerate((1e-4, 1e-5, 1e-6, 1e-7, 9e-8), start=1)
        ),
        make_download(10, make_body(None, 0, indent=1), night(6)),
        make_download(11, make_body(0.0, -1e-9), night(7), band="long"),
        make_download(
            12,
            '[{}, {"flux": 1e999}, {"time_tag": "late", "satellite": 9007199254740993, "flux": 2}]',
            night(8),
        ),
        make_download(13, "[]", night(9)),
        *(
            make_download(20 + n, body, night(1 + 9 * (n % 2)), band="long")
            for n, body in enumerate(invalid_bodies)
        ),
    ]


def readings() -> list[dict]:
    rng = Random(2)
    fluxes = (
        None,
        nan,
        inf,
        0.0,
        -1e-9,
        9e-8,
        1e-7,
        9.99e-7,
        1e-6,
        1e-6,
        3e-6,
        1e-5,
        1e-4,
    )
    rows = [
        make_flux_reading(minutes, 2e-6, satellite=1)
        for minutes in (1430, 1435, 1440, 1445.001, 1449.9, 1450, 1455)
    ]
    rows += [
        make_flux_reading(None, 1e-3),
        make_flux_reading(3, 1e-3, satellite=None),
        make_flux_reading(4, 1e-3, energy=None),
    ]
    rows += [
        make_flux_reading(5, 1e-5, band="third"),
        make_flux_reading(30000, -2e-9),
        make_flux_reading(40000, 0.0),
    ]
    for _ in range(400):
        minutes = 1440 * rng.randint(-6, 5) + rng.randint(-15, 15)
        row = make_flux_reading(
            minutes, rng.choice(fluxes), satellite=rng.choice((16, 18))
        )
        row |= {
            "band": rng.choice(("short", "long")),
            "energy": rng.choice(("0.1-0.8nm",) * 3 + ("0.05-0.4nm",)),
        }
        rows += [
            row,
            row | {"flux": rng.choice(fluxes), "fetched_date": night(9)},
            row,
        ][: rng.randint(1, 3)]
    return rows


def points() -> list[dict]:
    rng = Random(3)
    rows = [
        make_metric_point(n, minutes, "errors", component="edge")
        for n, minutes in enumerate((0, 30, 60.001, 90, 1425, 1450))
    ]
    metrics = (
        "invocations",
        "errors",
        "duration_ms",
        "requests",
        "client_errors",
        "server_errors",
        "Errors",
    )
    for point_id in range(10, 400):
        value = rng.choice(
            (None, nan, -inf, 0.0, -1.0, 1.0, 1.0, 2.5, 7.0, float(point_id))
        )
        component = rng.choice((None, "score", "Score", "api-gateway", "api-gateway"))
        minutes = 1440 * rng.choice((0, 1, 2, 4)) + 15 * rng.randint(-12, 12)
        row = make_metric_point(
            point_id, minutes, rng.choice(metrics), value, component
        )
        rows += [
            row | {"landed_at": make_timestamp(night(rng.choice((0, 3, 9))))}
        ] * rng.choice((1, 1, 3))
    return rows


def make_encounters() -> list[dict]:
    rng = Random(4)
    rows = []
    for encounter_id in range(300):
        miss_km = rng.randint(0, 100) / 2
        label = rng.choice((None, 2, *[int(miss_km < rng.uniform(0, 25))] * 8))
        row = make_encounter(encounter_id, miss_km, label, night(-rng.randint(0, 360)))
        column_to_corrupt = rng.choice(list(row)[5:-1])
        rows += [
            row
            | {
                column_to_corrupt: rng.choice(
                    (None, nan, inf, 0.0, -1.0, row[column_to_corrupt])
                )
            }
        ] * rng.choice((1, 1, 2))
    return rows + [
        make_encounter(300, nan, 0, night(-100)),
        make_encounter(301, inf, 1),
        make_encounter(302, -0.01, 1),
    ]


def echoes() -> list[dict]:
    rng = Random(5)
    sigmas = (None, nan, inf, 0.0, -1.0, 100.0, 2.1, *[0.05, 0.11, 0.3] * 6)
    rows = []
    for observation_id, target in enumerate(rng.choices(positions(), k=900)):
        x = target["x_km"] and target["x_km"] + rng.choice(
            (0.0, 0.0, 0.125, 0.5, 0.625, 3.0)
        )
        station = rng.choice(("NORTH", "North", "SOUTH", "EAST"))
        row = make_radar_observation(
            observation_id,
            x,
            rng.choice(sigmas),
            station,
            target["run_date"],
            y=target["y_km"],
            z=target["z_km"],
        )
        rows += [row] * rng.choice((1, 1, 2))
    return rows + [make_radar_observation(1000, 7000.0, 0.1, day=night(20))]
