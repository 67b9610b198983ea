from __future__ import annotations

import math

from orbitscreen.operators.history import compute_debris_growth
from orbitscreen.operators.nights import get_distinct_nights
from tests.builders import make_dataframe, night, position


def test_surge_requires_prior_run_and_enough_new_pieces_for_family_size(spark):
    daily_counts_by_name = {"ALPHA DEB": (40, 50, 62), "beta-2 deb": (0, 9, 19)}
    rows = [
        position(f"{name[0]}{piece}", 7000.0 + piece, day=night(day), name=name)
        for name, counts in daily_counts_by_name.items()
        for day, count in enumerate(counts)
        for piece in range(count)
    ]
    ignored_rows = [
        position("", 7000.0, name="ALPHA DEB"),
        position("7", math.nan, name="ALPHA DEB"),
        position("8", 7000.0),
    ]
    positions_df = make_dataframe(spark, "satellite_positions", rows * 2 + ignored_rows)

    growth = (
        compute_debris_growth(positions_df, get_distinct_nights(positions_df))
        .orderBy("family", "run_date")
        .collect()
    )

    assert [
        (row.family, row.known_pieces, row.new_pieces, row.is_surge) for row in growth
    ] == [
        ("ALPHA", 0, 40, False),
        ("ALPHA", 40, 10, True),
        ("ALPHA", 50, 12, False),
        ("BETA", 0, 9, False),
        ("BETA", 9, 10, True),
    ]
    assert (growth[1].lowest_km, growth[1].highest_km) == (669, 678)
