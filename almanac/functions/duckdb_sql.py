"""DuckDB SQL equivalents of the column expressions, for queries that cross-check the Spark jobs."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?"
COMPASS_POINTS_SQL = "['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']"
HAS_VALID_COORDINATES = "isfinite(latitude) AND isfinite(longitude)"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number(text: str) -> str:
    parsed = f"try_cast(regexp_extract({text}, '^{WHITESPACE_PATTERN}*({NUMBER_PATTERN}){WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"
    return f"nullif(nullif({parsed}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def parse_local_time(text: str) -> str:
    text = trim_whitespace(text)
    return f"""CASE
        WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}(Z|[+-]\\d\\d:\\d\\d)')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) + INTERVAL 7 HOUR
    END"""


def compass_sector(degrees: str) -> str:
    return f"(floor((({degrees} % 360 + 360) % 360 + 11.25) / 22.5)::INT % 16)"


def compass_label(degrees: str) -> str:
    return f"{COMPASS_POINTS_SQL}[{compass_sector(degrees)} + 1]"


def nan_to_null(*columns: str) -> str:
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


def document(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def elements(array: str, value_alias: str, position_alias: str) -> str:
    """Build SELECT expressions that explode a JSON array with positions; non-arrays produce no rows."""
    items = f"json_extract({array}, '$[*]')"
    return f"unnest({items}) AS {value_alias}, (generate_subscripts({items}, 1) - 1)::INT AS {position_alias}"


def squared_distance(a: str, b: str) -> str:
    return " + ".join(
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})"
        for axis in ("latitude", "longitude")
    )


def nearest_value(row: str, candidates: str, value: str, tiebreaker: str) -> str:
    """Build a brute-force subquery that selects ``value`` from the candidate ``c`` nearest to ``row``."""
    return f"""(
        SELECT {value} FROM {candidates} c
        WHERE isfinite(c.latitude + c.longitude) AND isfinite({row}.latitude + {row}.longitude)
        ORDER BY {squared_distance(row, "c")}, {tiebreaker} LIMIT 1)"""
