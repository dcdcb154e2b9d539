import heapq
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from almanac.llm import queries
from almanac.llm.sharding import plan_shard_ranges, shard_documents, write_shards
from tests.llm.samples import DOCS_SCHEMA
from tests.samples import collect_sorted


def reference_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return Counter({shard: load for load, shard in heap})


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 20) | st.integers(0, 5000), st.integers(1, 200), max_size=8
    ),
    st.integers(1, 9),
)
def test_range_assignment_matches_greedy_per_group_assignment(size_counts, num_shards):
    sizes = sorted(Counter(size_counts).elements(), reverse=True)
    loads = Counter()
    assigned_indices = []
    for first, last, shard in plan_shard_ranges(
        sorted(size_counts.items(), reverse=True), num_shards
    ):
        loads[shard] += sum(sizes[first : last + 1])
        assigned_indices += range(first, last + 1)
    assert assigned_indices == list(
        range(len(sizes))
    ) and loads == reference_shard_loads(sizes, num_shards)


def test_plan_scales_with_distinct_sizes_not_group_count():
    assert (
        len(list(plan_shard_ranges([(10**13, 1), (7, 10**12), (3, 10**14)], 8)))
        == 1 + 7 + 8
    )


def test_colocates_duplicates_and_assigns_contiguous_slots(spark, frame, tmp_path):
    texts = [
        None,
        "",
        "é" * 300_000,
        *["hot" * 1000] * 100,
        *(str(n) * n for n in range(200)),
    ]
    rows = [(n if n % 9 else None, text, "old", "mine") for n, text in enumerate(texts)]
    sharded_df = shard_documents(
        frame(f"{DOCS_SCHEMA}, shard string, size string", rows + rows[-3:]), 4
    )
    assert sharded_df.columns == ["doc_id", "text", "shard", "size", "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")),
        "shard",
        "slot",
        "coalesce(text, '')",
    )

    group_sizes, loads = Counter(), Counter()
    for shard, _, text in actual:
        group_sizes[text] += len(text.encode()) + 1
        loads[shard] += len(text.encode()) + 1
    assert len(actual) == len(rows) + 3 and len(
        {(shard, text) for shard, _, text in actual}
    ) == len(group_sizes)
    assert loads == reference_shard_loads(group_sizes.values(), 4)
    row_counts = Counter(shard for shard, _, _ in actual).values()
    assert [slot for _, slot, _ in actual] == [
        slot for count in row_counts for slot in range(count)
    ]


def test_handles_empty_input(frame):
    assert shard_documents(frame(DOCS_SCHEMA, []), 3).isEmpty()


def test_query_covers_all_documents_and_balances_shard_sizes(spark, data_dir):
    actual = collect_sorted(
        queries.balanced_shards(spark, data_dir),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
    )
    texts = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "binary(text)"
    )
    assert [row[:3] for row in actual] == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts
    ]
    loads = [
        sum(size for _, size, _, shard in actual if shard == shard_id)
        for shard_id in range(8)
    ]
    assert max(loads) < 1.001 * min(loads)
