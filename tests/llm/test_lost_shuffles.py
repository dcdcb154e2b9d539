"""Test that operators that sample partition boundaries return complete results when shuffles are recomputed."""

import pytest

from almanac.llm import duckdb_sql, queries
from tests.comparison import find_first_difference, run_reference_query
from tests.shuffle_loss import losing_shuffles


def triples(spark, data_dir):
    return queries.training_triples(queries.read_table(spark, data_dir, "embeddings"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_duplicates, duckdb_sql.EXACT_DUPLICATES, id="duplicates"
        ),
        pytest.param(
            queries.phrase_collocations,
            duckdb_sql.PHRASE_COLLOCATIONS,
            id="collocations",
        ),
        pytest.param(triples, duckdb_sql.TRAINING_TRIPLES, id="triples"),
    ],
)
def test_query_matches_reference_sql_after_shuffle_loss(
    spark, data_dir, query, statement
):
    with losing_shuffles(spark):
        actual = query(spark, data_dir).toArrow()
    assert (
        find_first_difference(actual, run_reference_query(data_dir, statement)) is None
    )
