from datetime import date, datetime

from pyspark.sql import functions as F

from almanac.operators import constraints, frames
from almanac.operators.lookup import skew_safe_join
from tests.samples import collect_sorted


def test_conform_to_schema_renames_simultaneously_and_fills_missing_columns(frame):
    df = frame("a string, b string, extra int", [("1", "2", 3)])
    result_df = frames.conform_to_schema(
        df, {"b": "int", "c": "string", "d": "double"}, {"b": "a", "c": "b"}
    )
    assert result_df.dtypes == [("b", "int"), ("c", "string"), ("d", "double")]
    assert collect_sorted(result_df) == [(1, "2", None)]


def test_filter_date_range_ends_at_start_of_end_date(frame):
    df = frame(
        "at timestamp_ntz",
        [(datetime(2024, 1, 2),), (datetime(2024, 1, 2, 0, 0, 1),), (None,)],
    )
    assert collect_sorted(
        frames.filter_date_range(df, "at", date(2024, 1, 1), date(2024, 1, 2))
    ) == [(datetime(2024, 1, 2),)]
    assert frames.filter_date_range(df, "at", date(2024, 1, 3), None).count() == 3


def test_with_defaults_fills_only_missing_columns(frame):
    df = frames.with_defaults(frame("a int", [(None,)]), {"a": F.lit(1), "b": F.lit(2)})
    assert collect_sorted(df) == [(None, 2)]


def test_skew_safe_join_matches_null_keys_and_keeps_unmatched_rows(frame):
    df = frame("k string", [("a",), (None,), ("q",)])
    lookup_df = frame("k string, v int", [("a", 1), (None, 3), ("", 4)])
    assert collect_sorted(skew_safe_join(df, lookup_df, ["k"])) == [
        (None, 3),
        ("a", 1),
        ("q", None),
    ]


def test_find_violations_lists_each_violated_constraint_per_row(frame):
    df = frame(
        "n int, parent int, hour int, name string",
        [
            (1, 1, 24, "ไทย"),
            (2, 9, 1, "long"),
            (3, 1, 5, None),
            (4, 1, 5, "a"),
            (5, None, None, "a"),
            (6, None, None, "a"),
        ],
    )
    rules = [
        constraints.check("hour_range", F.col("hour").between(0, 23)),
        constraints.foreign_key("parent", frame("id int", [(1,)])),
        constraints.max_length("name", 3),
        constraints.not_null("name"),
        constraints.unique("parent", "hour"),
    ]
    assert collect_sorted(constraints.find_violations(df, rules, ["n"])) == [
        ("foreign_key", 2),
        ("hour_range", 1),
        ("length", 2),
        ("not_null", 3),
        ("unique", 3),
        ("unique", 4),
    ]
