"""Column expressions for local (wall-clock) timestamps.

All operations use ``timestamp_ntz`` and ``date``. ``date_trunc`` and Python datetime literals are avoided
because they convert through the session time zone, which shifts timestamps in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac.schemas import LOCAL_ZONE

# Group 1 captures the date and time; group 2 captures the optional UTC offset.
TIMESTAMP_PATTERN = (
    r"(?U)\A\s*+([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?)"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\s*+\z"
)


def local_now(zone: str = LOCAL_ZONE) -> datetime:
    """Return the current time in ``zone`` as a naive datetime, truncated to seconds."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def local_literal(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def parse_local_time(text: str, zone: str = LOCAL_ZONE) -> Column:
    """Parse an ISO timestamp to local time in ``zone``, or null if invalid. Values without an offset are local."""
    naive_ts = (
        f"try_cast(regexp_extract({text}, r'{TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)"
    )
    # "-05:30" becomes -530, so that hours and minutes both carry the sign. A missing offset gives null.
    offset = f"int(nullif(translate(regexp_extract({text}, r'{TIMESTAMP_PATTERN}', 2), 'Z:', '0'), ''))"
    utc_ts = (
        f"{naive_ts} - CAST({offset} div 100 * 60 + {offset} % 100 AS INTERVAL MINUTE)"
    )
    return F.expr(
        f"coalesce(convert_timezone('UTC', '{ZoneInfo(zone)}', {utc_ts}), {naive_ts})"
    )


def to_local_time(timestamp: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a time-zone-aware timestamp to local time in ``zone``."""
    utc_ts = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    return F.expr(f"convert_timezone('UTC', '{ZoneInfo(zone)}', {utc_ts})")


def to_local_date(moment: str) -> Column:
    """Extract the date from a local timestamp."""
    return F.expr(f"date({moment})")


def cut_to_second(moment: str) -> Column:
    """Truncate a local timestamp to the second."""
    midnight = f"CAST(date({moment}) AS timestamp_ntz)"
    return F.expr(
        f"{midnight} + CAST(bigint(({moment}) - {midnight}) AS INTERVAL SECOND)"
    )


def cut_to_hour(moment: str) -> Column:
    """Truncate a local timestamp to the hour."""
    return F.expr(
        f"CAST(date({moment}) AS timestamp_ntz) + CAST(hour({moment}) AS INTERVAL HOUR)"
    )


def hour_number(moment: str) -> Column:
    """Convert a local timestamp to whole hours since 1970-01-01, so that consecutive hours differ by one."""
    return F.expr(f"unix_date(date({moment})) * 24L + hour({moment})")


def hour_start(number: str) -> Column:
    """Convert an :func:`hour_number` to the local timestamp at the start of that hour."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + CAST({number} AS INTERVAL HOUR)")
