from datetime import date, datetime, timedelta

import pytest

from almanac.functions.times import local_now
from almanac.session import create_isolated_session
from almanac.sources.catalog_entries import passing_namespace
from almanac.sources.store import Store
from almanac.streaming.loads import LIVE_FORECASTS
from almanac.tables import COORDINATES, HOURLY_FORECASTS
from almanac.weather import outlooks, quality, views
from tests.samples import NAN, RUN_TS, collect_sorted

STEP_SCHEMA = "coordinate_id bigint, forecast_datetime timestamp_ntz, tc double, created_at timestamp_ntz"
TODAY = date(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12)


@pytest.fixture
def namespace(spark, store, frame):
    store.table(COORDINATES).replace(
        frame("coordinates", [(1, NAN, 100.0, "a", True), (2, 14.0, 100.0, "b", False)])
    )
    with passing_namespace(spark) as name:
        yield name


def test_views_default_to_local_date_when_as_of_date_is_unset(
    spark, store, frame, namespace
):
    # Pick the time zone with more time left until midnight so the date cannot roll over mid-test.
    zone = min(
        ("Pacific/Kiritimati", "Pacific/Auckland"),
        key=lambda name: local_now(name).hour,
    )
    midnight = local_now(zone).replace(hour=0, minute=0, second=0, microsecond=0)
    timestamps = [midnight - timedelta(seconds=1), midnight]
    table = store.table(HOURLY_FORECASTS).replace(
        frame(STEP_SCHEMA, [(1, ts, None, ts - timedelta(days=7)) for ts in timestamps])
    )
    views.register_shared_views(store, namespace, zone=zone)
    views.set_as_of_date(create_isolated_session(spark), TODAY)
    expected_by_view = {
        views.LATEST: outlooks.get_upcoming_forecasts(
            table.read(), store.table(COORDINATES).read(), midnight.date()
        ),
        views.QUALITY: quality.compute_daily_completeness(
            table.read(), midnight.date()
        ),
    }
    for name, expected_df in expected_by_view.items():
        view_df = views.read_view(spark, name, namespace)
        assert view_df.dtypes == expected_df.dtypes and view_df.collect() == [
            expected_df.first()
        ]
    plan = (
        spark.table(f"{namespace}.{views.LATEST}")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "PartitionFilters: [isnotnull(partition_day" in plan
        and f">= {midnight.date()})]" in plan
    )


def test_views_deduplicate_streaming_table_rows(spark, store, frame, namespace):
    for response_id in (1, 2):
        row = (1, NOON, float(response_id), RUN_TS, RUN_TS, response_id, 0, 0)
        schema = f"{STEP_SCHEMA}, run_ts timestamp_ntz, response_id bigint, block_no int, step_no int"
        store.table(LIVE_FORECASTS).keep_best(frame(schema, [row]))
    views.register_shared_views(store, namespace, LIVE_FORECASTS)
    views.set_as_of_date(reader_session := create_isolated_session(spark), TODAY)
    assert collect_sorted(
        views.read_view(reader_session, views.LATEST, namespace), "tc"
    ) == [(2.0,)]


def test_rejects_name_already_registered_for_another_location(
    spark, store, namespace, tmp_path
):
    views.register_shared_views(store, namespace)
    with pytest.raises(ValueError, match="is not the one"):
        views.register_shared_views(Store(spark, str(tmp_path / "other")), namespace)
