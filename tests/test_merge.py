import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.operators import merge
from tests.samples import collect_sorted

values = st.none() | st.integers(0, 3)
keys = st.none() | st.integers(0, 5)
stored_rows = st.dictionaries(keys, st.tuples(values, values), min_size=1)
batches = st.lists(st.tuples(keys, values, values), min_size=4, max_size=16)
examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def reference_upsert(stored, batch, update_columns, set_on_update):
    target_rows = [{"k": k, "a": a, "b": b} for k, (a, b) in stored.items()]
    for row in (dict(zip("kab", row)) for row in batch):
        match = next(
            (
                existing
                for existing in target_rows
                if row["k"] is not None and existing["k"] == row["k"]
            ),
            None,
        )
        if match is None:
            target_rows.append(row)
        else:
            match.update({name: row[name] for name in update_columns}, **set_on_update)
    return target_rows


@pytest.mark.parametrize(
    ("updated", "touch"), [(["a", "b"], {}), (["a"], {}), (["a"], {"b": 99})]
)
@examples
@given(stored=stored_rows, batch=batches)
def test_upsert_matches_row_by_row_reference(frame, updated, touch, stored, batch):
    target_df = frame("k int, a int, b int", [(k, *row) for k, row in stored.items()])
    source_df = frame(
        "seq int, k int, a int, b int", [(seq, *row) for seq, row in enumerate(batch)]
    )
    merged_df = merge.upsert(
        target_df,
        source_df,
        ["k"],
        ["seq"],
        updated,
        {name: F.lit(value) for name, value in touch.items()},
    )
    assert collect_sorted(merged_df) == collect_sorted(
        frame("k int, a int, b int", reference_upsert(stored, batch, updated, touch))
    )


@examples
@given(stored=stored_rows, batch=batches)
def test_insert_ignore_matches_row_by_row_reference(frame, stored, batch):
    target_df = frame("k int, a int, b int", [(k, *row) for k, row in stored.items()])
    source_df = frame(
        "seq int, k int, a int, b int", [(seq, *row) for seq, row in enumerate(batch)]
    )
    inserts_df = merge.get_rows_to_insert(target_df, source_df, ["k"], ["seq"]).drop(
        "seq"
    )
    assert collect_sorted(target_df.unionByName(inserts_df)) == collect_sorted(
        frame("k int, a int, b int", reference_upsert(stored, batch, [], {}))
    )


def test_upsert_preserves_columns_missing_from_source(frame):
    target_df = frame("k int, a int, b int", [(1, 1, 1)])
    source_df = frame("k int, a int", [(1, None), (2, 5)])
    assert collect_sorted(merge.upsert(target_df, source_df, ["k"])) == [
        (1, None, 1),
        (2, 5, None),
    ]
    with pytest.raises(ValueError, match="'b'"):
        merge.upsert(target_df, source_df, ["k"], update_columns=["b"])
