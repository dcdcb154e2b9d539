"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from almanac.catalog import QUERIES
from almanac.operators.lookup import skew_safe_join
from almanac.session import session_settings
from almanac.weather import observations as feed
from almanac.weather import responses, station_xml


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["rain_spells"](spark, data_dir))
    assert "GreaterThan(rain,0.0)" in plan
    assert (
        "ReadSchema: struct<coordinate_id:bigint,forecast_datetime:timestamp_ntz,rain:double>"
        in plan
    )


def test_monthly_summary_applies_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(QUERIES["monthly_price_summary"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name", ["flatten_forecast_json", "failed_locations", "parse_observations_json"]
)
def test_json_bodies_are_parsed_once_in_the_jvm(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert plan.count("parseJson") == 1
    assert "Arrow" not in plan and "Python" not in plan


def test_xml_payloads_are_scanned_once_and_rarely_fall_back_to_python(
    spark, data_dir, plan_of, monkeypatch
):
    payloads_df = spark.read.parquet(f"{data_dir}/observation_payloads.parquet").where(
        feed.detect_payload_format() == "xml"
    )
    fields = (
        list(feed.STATION_FIELDS.values()),
        [feed.TIME_FIELD, *feed.MEASURE_FIELDS.values()],
    )
    fallback_inputs = []
    plan = plan_of(station_xml.extract_observations(payloads_df, *fields))
    assert (
        plan.count("RLIKE") == plan.count("Location:") == 1 and "Exchange" not in plan
    )
    assert "from_xml" in plan_of(QUERIES["parse_observations_xml"](spark, data_dir))

    monkeypatch.setattr(
        station_xml, "_parse_any", lambda body, *_: fallback_inputs.append(body) or body
    )
    monkeypatch.setattr(station_xml, "_parse_usual", lambda *_: fallback_inputs[0])
    fallback_df = station_xml.extract_observations(payloads_df, *fields)
    null_count, fallback_count = fallback_df.selectExpr(
        "count_if(observations IS NULL)", "count(observations)"
    ).first()
    assert null_count > 10 * fallback_count > 0


def test_only_duplicate_response_bodies_are_sorted_or_shuffled(
    spark, data_dir, plan_of
):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        plan_tree = plan_of(QUERIES["flatten_forecast_json"](spark, data_dir)).split(
            "\n\n"
        )[0]
    above_union, _, union_branches = plan_tree.partition("Union")
    unique_branch, _, duplicate_branch = union_branches.partition("Window")
    assert "LeftAnti" in unique_branch and not re.search(
        "Sort| Exchange", above_union + unique_branch
    )
    assert (
        "Sort" in duplicate_branch
        and "Sort" not in duplicate_branch.partition("BroadcastHashJoin LeftSemi")[2]
    )


def test_request_outcomes_do_not_shuffle_response_bodies(spark, data_dir, plan_of):
    plan = plan_of(
        responses.get_request_outcomes(
            spark.read.parquet(f"{data_dir}/forecast_responses.parquet")
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not re.search("body#|document#", "".join(shuffle_inputs))
    assert "EqualTo(status,200)" in plan and plan.count("parseJson") == 1


def test_price_board_keeps_two_days_per_product_before_second_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 2, Partial" in plan_of(
        QUERIES["latest_price_board"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["nearest_coordinate", "plan_forecast_requests", "translation_suggestions"]
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(QUERIES[name](spark, data_dir))
    )


def test_skewed_partition_is_split_when_joining_to_an_aggregate(spark, plan_of):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id) AS k"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with session_settings(spark, low_threshold_conf):
        joined_df = (
            skew_safe_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
            .groupBy("k", "count")
            .max("id")
            .where("count > 1")
        )
        assert joined_df.collect() == [(None, 30_000, 59_998)]
    assert "skew=true" in plan_of(joined_df)
