"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from flightlens.operators.connections import hub_connection_risk
from flightlens.queries import (
    analysis,
    dashboard,
    estimates,
    ingestion,
    marts,
    network,
    quality,
)
from flightlens.queries.quality_sql import (
    DUPLICATE_FLIGHT_AUDIT_SQL,
    UNIFIED_FLIGHTS_SQL,
)
from flightlens.storage import scratch, sizes
from tests.builders import flight, flights
from tests.compare import assert_matches_sql


@pytest.fixture
def plan(spark, archives, capsys):
    def explain(query, condition="true"):
        query(spark, f"{archives}/sf0.001").where(condition).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [marts.fct_delays, marts.route_performance, marts.congestion]
)
def test_mart_uses_one_pruned_scan_and_one_shuffle_of_partial_aggregates(plan, query):
    plan_text = plan(query)
    assert plan_text.count("flight_history.parquet") == 1
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "HashAggregate"),
    ) == (1, 2)
    assert not re.search(
        r"ReadSchema:.*(flight_num|origin_city|dep_timestamp)", plan_text
    )


@pytest.mark.parametrize(
    "query", [marts.stg_flights, dashboard.flight_star, quality.not_null_failures]
)
def test_flight_level_views_do_not_shuffle(plan, query):
    assert count_plan_nodes(plan(query), "Exchange") == 0


def test_lookup_tables_are_broadcast_only_within_size_limit(spark, plan, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert count_plan_nodes(plan(dashboard.flight_star), "BroadcastHashJoin") == 2
        monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 100)
        assert count_plan_nodes(plan(dashboard.flight_star), "BroadcastHashJoin") == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters:.*EqualTo\(origin,ATL\)",
        plan(dashboard.hub_drilldown, "hub = 'ATL'"),
    )
    assert re.search(
        r"PushedFilters:.*IsNull\(carrier\)", plan(quality.not_null_failures)
    )
    assert re.search(
        r"PushedFilters:.*GreaterThan\(arr_delay,15\)",
        plan(analysis.worst_routes_per_carrier),
    )


def test_top_routes_avoid_global_sort(plan):
    plan_text = plan(dashboard.top_routes)
    assert (
        count_plan_nodes(plan_text, "TakeOrderedAndProject"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1)


def test_json_and_csv_are_parsed_once(plan):
    json_parse_pattern = r"concat\([^)]*record_json"
    assert len(re.findall(json_parse_pattern, plan(ingestion.flatten_feed))) == 1
    plan_text = plan(quality.feed_log_reconciliation)
    assert (
        len(re.findall(json_parse_pattern, plan_text)),
        plan_text.count("from_csv("),
    ) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        analysis.airport_peak_hour,
        analysis.congestion_delay_curve,
        analysis.hub_connection_risk,
        analysis.carrier_peer_benchmark,
        analysis.carrier_delay_percentiles,
        analysis.carrier_rolling_punctuality,
    ],
)
def test_analysis_queries_scan_once_without_joins_or_python_udfs(plan, query):
    plan_text = plan(query)
    assert count_plan_nodes(plan_text, "Scan parquet") == 1
    assert (
        count_plan_nodes(plan_text, r"\w*(Join|Cartesian|Python|Pandas|Arrow)\w*") == 0
    )
    assert plan_text.index(") HashAggregate") < plan_text.index(") Exchange")


@pytest.mark.parametrize(
    "flights_per_core, tasks_per_core", [(0, 1), (200_000, 1), (1_000_000, 5)]
)
def test_connection_sort_partitions_scale_with_flight_count(
    spark, capsys, flights_per_core, tasks_per_core
):
    cores = spark.sparkContext.defaultParallelism
    flights_df = spark.range(cores * flights_per_core).crossJoin(
        flights(spark, flight()).hint("broadcast")
    )
    hub_connection_risk(flights_df).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*slice#\w+, (\d+)\), (\w+)",
        capsys.readouterr().out,
    )
    assert shuffles == [(str(cores * tasks_per_core), "REPARTITION_BY_NUM")]


def count_wide_exchanges(node):
    """Return whether the node still covers the full history, and how many full-history shuffles include origin_city."""
    child_results = [
        count_wide_exchanges(node.children().apply(n))
        for n in range(node.children().size())
    ]
    is_full_history = (
        any(full for full, _ in child_results)
        if child_results
        else "flight_history" in node.verboseStringWithOperatorId()
    )
    if node.nodeName() == "BroadcastHashJoin" and node.joinType().toString() in (
        "Inner",
        "LeftSemi",
    ):
        is_full_history = False
    is_wide = (
        is_full_history
        and node.nodeName() == "Exchange"
        and "origin_city" in node.schema().catalogString()
    )
    return is_full_history, is_wide + sum(count for _, count in child_results)


@pytest.mark.parametrize(
    "query, expected",
    [
        (estimates.stratified_flight_sample, 0),
        (quality.duplicate_flight_audit, 0),
        (quality.unified_flights, 0),
        (network.earliest_arrivals, 0),
        (lambda spark, data_dir: marts.stg_flights(spark, data_dir).distinct(), 1),
    ],
)
def test_full_history_shuffles_avoid_wide_rows(
    spark, archives, monkeypatch, query, expected
):
    dfs, original_write = [], scratch.write_parquet
    monkeypatch.setattr(
        scratch,
        "write_parquet",
        lambda df, *a, **kw: dfs.append(df) or original_write(df, *a, **kw),
    )
    dfs.append(query(spark, f"{archives}/sf0.001"))
    plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
    adaptive_plans = [
        plan.executedPlan() for plan in plans if plan.nodeName() == "AdaptiveSparkPlan"
    ]
    assert sum(count_wide_exchanges(plan)[1] for plan in adaptive_plans) == expected


def test_duplicate_flights_are_detected_when_keys_exceed_broadcast_limit(
    spark, archives, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    data_dir = f"{archives}/sf0.001"
    assert_matches_sql(
        quality.duplicate_flight_audit(spark, data_dir),
        DUPLICATE_FLIGHT_AUDIT_SQL,
        data_dir,
    )
    assert_matches_sql(
        quality.unified_flights(spark, data_dir), UNIFIED_FLIGHTS_SQL, data_dir
    )
