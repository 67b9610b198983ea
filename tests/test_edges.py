"""Test malformed JSON and half-up rounding against hard-coded values. The JSON bodies are corrupted on purpose."""

from __future__ import annotations

from orbitscreen.operators import avoidance, weather
from tests.builders import make_download, make_dataframe, position

EXPECTED_STATUS_BY_BODY = {
    '[{"flux":1e-3}]],"x":[': "malformed",
    '[{"flux":1e-3}]],"closed":true}': "malformed",
    '[{"flux":1e-3}]}}': "malformed",
    '[{"flux":1e-3}],"x":[]': "malformed",
    '[]},"sealed":{"x":[{"flux":1e-3}]': "malformed",
    '[{"flux":1e-3}]},"x":{"y":1': "malformed",
    **{
        f'[{{"flux":1e-3}},{{"flux":{token}}}]': "malformed"
        for token in ("+INF", "-INF", "INF", "+Infinity", "nan", "-NaN")
    },
    '[{"flux":1e-3,"other":+INF}]': "malformed",
    '[{"flux":NaN},{"flux":Infinity},{"flux":-Infinity}]': "ok",
    '[{"energy":"+INF \\" INF \\\\","time_tag":"+Infinity"}]': "ok",
    ' \n{"INF": 1}\t': "wrong_shape",
    "null": "wrong_shape",
}


def test_body_must_be_exactly_one_json_value(spark):
    files_df = make_dataframe(
        spark,
        "flux_files",
        [
            make_download(file_id, body)
            for file_id, body in enumerate(EXPECTED_STATUS_BY_BODY)
        ],
    )
    parsed_df = weather.parse(files_df)
    assert (
        dict(
            zip(
                EXPECTED_STATUS_BY_BODY,
                (row.status for row in parsed_df.orderBy("file_id").collect()),
            )
        )
        == EXPECTED_STATUS_BY_BODY
    )
    assert [row.flux for row in weather.readings(parsed_df).collect()] == [None] * 4


def test_decimal_halves_round_away_from_zero(spark):
    expected_by_z = {
        4096.315: 4096.32,
        4096.325: 4096.33,
        -4096.315: -4096.32,
        1.005: 1.01,
        2.675: 2.68,
        0.12499: 0.12,
    }
    rows = [
        position(f"{z}{suffix}", 7000.0, 0.0, z)
        for z in expected_by_z
        for suffix in "AB"
    ]
    trajectories_df = avoidance.compute_trajectories(
        avoidance.critical_pairs(make_dataframe(spark, "satellite_positions", rows))
    )
    assert {
        float(row.satellite_number[:-1]): row.z_km for row in trajectories_df.collect()
    } == expected_by_z
