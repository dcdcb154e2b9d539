"""Compass labels for wind directions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 16 points of the compass, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW"
SECTOR_DEGREES = 22.5


def _sector_sql(degrees: str) -> str:
    half_sectors = f"floor(({degrees}) % 360 / {SECTOR_DEGREES / 2}D)"
    return f"if(abs({degrees}) < double('inf'), int(pmod(shiftright({half_sectors} + 1, 1), 16)), NULL)"


def compass_sector(degrees: str) -> Column:
    """Map a finite angle to a sector index, 0 (north) to 15. Boundary values fall in the next sector clockwise."""
    return F.expr(_sector_sql(degrees))


def sector_label(sector: str) -> Column:
    """Return the compass label for a sector index."""
    return F.expr(f"get(split('{COMPASS_POINTS}', ' '), {sector})")


def wind_compass(degrees: str) -> Column:
    """Return the 16-point compass label for a wind direction, or null if the angle is not finite."""
    return sector_label(_sector_sql(degrees))


def wind_label(source_label: str, degrees: str) -> Column:
    """Return the service's label, even if empty, falling back to the compass label when it is null."""
    return F.coalesce(F.expr(source_label), wind_compass(degrees))
