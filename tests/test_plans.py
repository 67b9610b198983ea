"""Tests for physical plan and runtime properties that are not visible in query results."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from orbitscreen import runtime
from orbitscreen.jobs.dashboard import Dashboard
from orbitscreen.jobs.gold import build_gold
from orbitscreen.operators import catalog_files, neighbours, positions
from orbitscreen.plans import advice, feeds, gold, history, models, screening
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_bronze, read_input, read_positions
from tests.builders import night


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        screening.nearest_neighbour,
        screening.docked_filtered_conjunctions,
        screening.debris_threat_screening,
        screening.screening_radius_sweep,
        gold.altitude_shell_heatmap,
        advice.all_critical_avoidance,
        history.approx_frequent_threats,
        models.solar_drag_correlation,
        models.covariance_collision_probability,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", plan_of(query(spark, sample_dir))
    )


def test_sparse_screening_uses_single_join_with_column_pruning_and_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(gold.distance_distribution(spark, sample_dir))
    assert (
        count_operators(plan, "SortMergeJoin"),
        count_operators(plan, "Exchange"),
    ) == (1, 3)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<satellite_number:string,x_km:double,y_km:double,z_km:double,run_date:date>"
    }
    assert all(
        "LessThan(x_km,Infinity)" in filters
        for filters in re.findall("PushedFilters: (.*)", plan)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_of(gold.most_dangerous_satellites(spark, sample_dir)),
    )


def test_nearest_neighbours_do_not_shuffle_derived_sort_keys(
    spark, sample_dir, plan_of, monkeypatch
):
    intermediate_dfs = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: intermediate_dfs.append(df) or runtime.materialize(df),
    )
    result_df = screening.nearest_neighbour(spark, sample_dir)

    def get_last_shuffle_columns(df) -> set[str]:
        columns = re.findall(
            r"^\(\d+\) Exchange\nInput .*: (.*)", plan_of(df), re.MULTILINE
        )[-1]
        return set(re.findall(r"(\w+)#", columns))

    assert get_last_shuffle_columns(intermediate_dfs[0]) == {
        "run_date",
        "satellite_number",
        "x_km",
        "y_km",
        "z_km",
    }
    assert get_last_shuffle_columns(result_df) == {
        "run_date",
        "satellite_number",
        "neighbour_number",
        "distance_km",
    }


def test_propagation_udf_runs_once_despite_downstream_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        positions.clean(
            positions.build_position_snapshot(read_bronze(spark, sample_dir))
        )
    )
    assert (
        count_operators(plan, "ArrowEvalPython"),
        count_operators(plan, "Exchange"),
    ) == (1, 0)


def test_json_document_is_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(feeds.flux_feed_union(spark, sample_dir)).count("from_json") == 1


def test_file_body_is_pruned_after_splitting_into_records(spark, sample_dir, plan_of):
    plan = plan_of(
        catalog_files.line_groups(read_input(spark, sample_dir, "tle_files"))
    )
    post_split_input = re.findall(r"^Input .*", plan, re.MULTILINE)[-1]
    assert "record_no" in post_split_input
    assert not re.search("lines#|body#", post_split_input)


def test_dashboard_panel_reads_single_partition(spark, warehouse, odd_dir):
    build_gold(warehouse, read_positions(spark, odd_dir), wanted=[tables.CONJUNCTIONS])
    files = Dashboard(warehouse, night(1)).conjunctions().inputFiles()
    assert files and all(f"run_date={night(1)}" in file for file in files)


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, plan_of, monkeypatch, size, join
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    assert (
        count_operators(
            plan_of(
                spark.range(1000).join(
                    runtime.materialize_lookup(spark.range(size)), "id"
                )
            ),
            join,
        )
        == 1
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert runtime.new_scratch_path(configured_session, "model").startswith(
        "hdfs:///shared/model-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
