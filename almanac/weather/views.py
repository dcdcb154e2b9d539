"""Views for dashboards and SQL users: ``latest_forecasts`` and ``forecast_data_quality``.

The catalog views are plain SQL over regular tables, so any session can query them by name, and their as-of date is
evaluated at query time. Writers do not need to maintain them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from almanac.schemas import LOCAL_ZONE, POSITION, TableSpec, quoted
from almanac.session import session_settings
from almanac.sources.store import Store
from almanac.sources.table_files import DAY
from almanac.tables import COORDINATES, HOURLY_FORECASTS
from almanac.weather.outlooks import get_upcoming_forecasts
from almanac.weather.quality import (
    RECENT_DAYS,
    MONITORED_MEASURES,
    compute_daily_completeness,
)

LATEST = "latest_forecasts"
QUALITY = "forecast_data_quality"
TODAY_CONF_KEY = "spark.almanac.today"


def register_shared_views(
    store: Store,
    namespace: str = "default",
    forecast_spec: TableSpec = HOURLY_FORECASTS,
    zone: str = LOCAL_ZONE,
) -> None:
    """Register the forecast and coordinate tables in the catalog and create both views. Idempotent."""
    spark = store.spark
    table = store.table(forecast_spec)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    table.register(f"{namespace}.{forecast_spec.name}")
    store.table(COORDINATES).register(f"{namespace}.{COORDINATES.name}")
    # Disable variable substitution so the views keep the as-of date placeholder for each reading session to resolve.
    with session_settings(spark, {"spark.sql.variable.substitute": "false"}):
        for name, query in _build_view_definitions(namespace, table.spec, zone).items():
            spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")


def read_view(spark: SparkSession, name: str, namespace: str = "default") -> DataFrame:
    """Read a shared view, refreshing its tables first because Spark caches file listings per session.

    Sessions from :func:`almanac.session.build_session` do not cache file listings and can query the views directly.
    """
    for table in spark.sql(
        f"SHOW TABLES IN {namespace} LIKE '{COORDINATES.name}|{HOURLY_FORECASTS.name}*'"
    ).collect():
        if not table.isTemporary:
            spark.catalog.refreshTable(f"{namespace}.{table.tableName}")
    spark.catalog.refreshTable(f"{namespace}.{name}")
    return spark.table(f"{namespace}.{name}")


def set_as_of_date(spark: SparkSession, as_of: date | None) -> None:
    """Set the shared views' as-of date for this session only. Pass None to revert to the current local date."""
    spark.conf.set(TODAY_CONF_KEY, str(as_of or ""))
    spark.conf.set("spark.sql.legacy.useCurrentConfigsForView", as_of is not None)


def register_latest_forecasts(
    forecasts: DataFrame, coordinates: DataFrame, as_of: date
) -> DataFrame:
    """Register ``latest_forecasts`` as a temporary view over static tables and return it."""
    return _register_temp_view(
        LATEST, get_upcoming_forecasts(forecasts, coordinates, as_of)
    )


def register_data_quality(forecasts: DataFrame, as_of: date) -> DataFrame:
    """Register ``forecast_data_quality`` as a temporary view over a static table and return it."""
    return _register_temp_view(QUALITY, compute_daily_completeness(forecasts, as_of))


def _register_temp_view(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def _build_view_definitions(
    namespace: str, spec: TableSpec, zone: str
) -> dict[str, str]:
    utc_now = "TIMESTAMP_NTZ '1970-01-01' + unix_seconds(current_timestamp()) * INTERVAL '1' SECOND"
    today = f"coalesce(try_cast('${{{TODAY_CONF_KEY}}}' AS date), date(convert_timezone('UTC', '{zone}', {utc_now})))"
    source = f"{namespace}.{spec.name}"
    if spec.preference:
        rank_expr = f"row_number() OVER (PARTITION BY {DAY}, {quoted(*spec.key)} ORDER BY {', '.join(spec.preference)})"
        source = f"(SELECT * FROM (SELECT *, {rank_expr} AS version FROM {source}) WHERE version = 1)"

    forecast_cols = ", ".join(f"f.{quoted(name)}" for name in spec.schema)
    position_cols = ", ".join(f"nanvl(c.{name}, NULL) AS {name}" for name in POSITION)
    count_cols = ", ".join(
        f"count({column}) AS records_with_{name}"
        for name, column in MONITORED_MEASURES.items()
    )
    # Use integer arithmetic to round half up without floating-point error.
    completeness_cols = ", ".join(
        f"(count({column}) * 20000 + count(*)) div (count(*) * 2) / 100 AS {name}_completeness_pct"
        for name, column in MONITORED_MEASURES.items()
    )
    return {
        LATEST: f"""
            SELECT {forecast_cols}, date(f.forecast_datetime) AS date, hour(f.forecast_datetime) AS hour,
                c.location_name, {position_cols}
            FROM {source} f JOIN {namespace}.{COORDINATES.name} c ON f.coordinate_id = c.id
            WHERE c.is_active AND f.{DAY} >= {today}""",
        QUALITY: f"""
            SELECT date(created_at) AS ingestion_date, count(*) AS total_records, {count_cols}, {completeness_cols}
            FROM {source} WHERE created_at >= CAST(date_sub({today}, {RECENT_DAYS}) AS timestamp_ntz)
            GROUP BY date(created_at)""",
    }
