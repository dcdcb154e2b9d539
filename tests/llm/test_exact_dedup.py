import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from almanac.llm import duckdb_sql, exact_dedup, queries
from almanac.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from almanac.session import session_settings
from tests.comparison import find_first_difference, run_reference_query
from tests.llm.samples import DOCS_SCHEMA, generate_text


def reference_dedup(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).digest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


def grouped(docs, num_ranges=None):
    return Counter(
        (*row[:4], bytes(row.digest))
        for row in exact_duplicate_groups(docs, num_ranges).collect()
    )


def make_skewed_rows():
    """Build skewed rows: one third are duplicates of a single text and another third share a long prefix."""
    rng, prefix = random.Random(0), generate_text(0)
    texts = ["the  same"] * 200 + [f"{prefix} {rng.randrange(60)}" for _ in range(200)]
    texts += [generate_text(rng.randrange(150), 10) for _ in range(200)]
    return list(zip(rng.sample(range(-300, 300), 600), texts))


def test_query_matches_duckdb_reference(spark, data_dir):
    actual = queries.exact_duplicates(spark, data_dir).toArrow()
    assert (
        find_first_difference(
            actual, run_reference_query(data_dir, duckdb_sql.EXACT_DUPLICATES)
        )
        is None
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_span_partitions_and_batches_despite_checksum_collisions(
    spark, frame, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_checksum", lambda content: F.length(content) * 0
        )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert grouped(frame(DOCS_SCHEMA, make_skewed_rows()), 13) == reference_dedup(
            make_skewed_rows()
        )


def test_range_partitions_stay_balanced_with_duplicates_and_shared_prefixes(
    frame, monkeypatch
):
    materialized_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda rows: materialized_dfs.append(original_materialize(rows))
        or materialized_dfs[-1],
    )
    exact_duplicate_groups(frame(DOCS_SCHEMA, make_skewed_rows()), 12)
    assert (
        materialized_dfs[0]
        .groupBy(F.shiftright("run", 40))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 80
    )


def test_handles_edge_case_rows(frame):
    long_text = generate_text(1, 300_000)
    texts = [
        None,
        "",
        " ",
        "\t\r\n",
        "a b",
        "a\x0b\x0cb",
        " a b",
        "A b",
        "a\xa0b",
        "a\0b",
        "é",
        long_text,
        long_text + "x",
        long_text,
    ]
    rows = [
        *enumerate(texts),
        (4, "a b"),
        (None, "a  b"),
        (None, "alone"),
        (None, "alone"),
    ]
    assert grouped(
        frame(f"{DOCS_SCHEMA}, run string, content int, kept int", rows), 3
    ) == reference_dedup(rows)
    assert not grouped(frame(DOCS_SCHEMA, []))


def test_drop_duplicates_preserves_original_text_and_conflicting_columns(frame):
    rows = [
        (2, "a b", "x", 1),
        (1, "a\nb", "y", 2),
        (1, "a\nb", "y", 2),
        (3, None, None, 3),
        (4, "", "z", 4),
    ]
    docs = frame(f"{DOCS_SCHEMA}, kept string, `con.tent` int", rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and sorted(
        map(tuple, deduplicated_df.collect())
    ) == [rows[1], rows[3]]
