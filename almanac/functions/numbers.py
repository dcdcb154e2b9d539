"""Column expressions for numeric feed values and coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point and exponent. Surrounding Unicode whitespace is allowed.
NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def is_finite(*numbers: str) -> Column:
    """Check that no value is infinite or NaN, which Spark orders above infinity. A null value evaluates to null."""
    return F.expr(" AND ".join(f"abs({number}) < double('inf')" for number in numbers))


def parse_number(text: str) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid.

    A plain cast is too permissive for feed values: it accepts ``1d``, ``0x1p3`` and ``NaN``.
    """
    # Filtering a single-element array evaluates the regex once; a CASE would evaluate it twice.
    return F.expr(
        f"get(filter(array({parse_number_sql(text)}), number -> abs(number) < double('inf')), 0)"
    )


def parse_number_sql(text: str) -> str:
    """Build SQL that parses ``text`` as a double. The result may overflow to infinity."""
    return f"try_cast(regexp_extract({text}, r'{NUMBER_PATTERN}', 1) AS double)"


def finite_or_null(number: str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.expr(f"if(abs({number}) < double('inf'), {number}, NULL)")


def whole_number(number: str) -> Column:
    """Cast ``number`` to an int, returning null if it has a fractional part or overflows."""
    return F.expr(f"if(({number}) = rint({number}), try_cast({number} AS int), NULL)")


def nan_to_null(number: str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.expr(f"nanvl({number}, NULL)")


def to_six_places(degrees: str) -> Column:
    """Round ``degrees`` half to even to six decimal places, using double arithmetic."""
    return F.expr(f"rint(({degrees}) * 1e6) / 1e6")


def has_valid_coordinates() -> Column:
    """Check that a row's ``latitude`` and ``longitude`` are both finite."""
    return is_finite("latitude", "longitude")


def squared_distance(lat_diff: str, lon_diff: str) -> Column:
    """Compute the squared Euclidean distance in degrees, the metric used for nearest-neighbour searches."""
    return F.expr(f"({lat_diff}) * ({lat_diff}) + ({lon_diff}) * ({lon_diff})")


def rounded_percentage(part: str, total: str) -> Column:
    """Compute ``100 * part / total`` for counts, rounded half up to two decimals without floating-point error."""
    return F.expr(f"((({part}) * 20000 + ({total})) div (({total}) * 2)) / 100")
