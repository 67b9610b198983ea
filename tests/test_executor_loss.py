"""Multi-step jobs must produce the same rows when all executor state is lost between steps."""

from __future__ import annotations

import pytest
from orbitscreen.runtime import cached, materialize
from tests.faults import simulate_executor_loss


def test_executor_loss_recomputes_cached_and_shuffled_but_not_materialized_rows(spark):
    timestamp_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime') AS computed_at")
        .repartition(2)
    )
    materialized_df = materialize(timestamp_df)
    with cached(timestamp_df):
        cached_row = timestamp_df.select("computed_at").first()
        materialized_row = materialized_df.first()
        assert timestamp_df.select("computed_at").first() == cached_row
        simulate_executor_loss(spark)
        assert timestamp_df.select("computed_at").first() != cached_row
        assert materialized_df.first() == materialized_row
