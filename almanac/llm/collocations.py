"""Collocation mining from exact n-gram counts stored in weighted acyclic automata.

Each text shard becomes an automaton that maps a language and up to three words to a count. The automata are
range-partitioned by prefix using sampled splitters, then merged within each range by summing weights. Each range then
requests the subphrase counts it needs by building a transducer from subphrase to range id. The transducers are
partitioned by the same splitters and composed with the counts, so a subphrase shared by many phrases is looked up only
once per range.

An automaton is never split into more than ``fan_out`` fragments. If there are more ranges than that, the shuffle runs
in multiple stages, each merging a bounded number of fragments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.arrays import RaggedArray
from almanac.llm.automata import (
    OUTPUT_PREFIX,
    Automaton,
    PrefixTree,
    compose,
    dictionary_encode_words,
    union,
)
from almanac.llm.tasks import truncate_lineage, partition_count, batch_slices
from almanac.llm.words import between, find_words
from almanac.operators.frames import repartition_across_cores
from almanac.operators.numbering import with_row_numbers
from almanac.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Each byte is a non-delimiter (0), a word delimiter, or a segment delimiter. Phrases never span segments.
ENDS_WORD, ENDS_PIECE = 1, 2
BYTE_DELIMITER_FLAGS = bytes(
    ENDS_PIECE * (byte in b".,;:!?\n\v\f\r") + ENDS_WORD * (byte in b" \t")
    for byte in range(256)
)

SAMPLES_PER_RANGE, SAMPLE_BYTES = 32, 48
EMPTY_WORDS = pa.array([], pa.binary())

AUTOMATA_SCHEMA = "range long, automaton binary"
PHRASES_SCHEMA = "range long, lang string, phrase string, count long"

# Builds the tries for a record batch, each paired with the labels it assigns to the given words.
TrieBuilder = Callable[
    [pa.RecordBatch, pa.Array], Iterable[tuple[PrefixTree, np.ndarray]]
]


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect results. Each shard or range covers about ``shard_bytes`` of text."""

    shard_bytes: int = 5 * 2**20
    fan_out: int = 256


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    limit: int = 2000,
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return the top ``limit`` collocations for each language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``count``, ``left``, ``right``, ``total`` and ``score``,
    where ``total`` is the language's word count.

    ASCII letters in ``text`` are lowercased. Phrases are delimited by ``.,;:!?`` and line breaks, and words by spaces
    and tabs. A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times, including overlaps.
    A split into two subphrases with counts ``left`` and ``right`` scores ``floor(10^6 * count^2 / (left * right))``,
    computed exactly. The lowest-scoring split is used, with ties going to the first. A candidate is dropped if a longer
    one accounts for at least ``absorbed_percent`` percent of its occurrences. Equal scores are ranked by descending
    count, then by UTF-8 byte order.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are each counted, and other columns are
    ignored. Empty input and languages with no candidates produce no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase needs two words and one occurrence")
    texts = docs.where("text IS NOT NULL").select(
        F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.make_valid_utf8("text").alias("text"),
    )
    partitioner = PrefixRangePartitioner(texts, sizes)
    merged = partitioner.unite(
        texts,
        lambda rows, words: count_ngrams_by_shard(
            rows, words, max_words, sizes.shard_bytes
        ),
        min_count,
    )
    counts = truncate_lineage(merged)
    requests = partitioner.unite(counts, _build_subphrase_requests, 1)
    subphrase_counts = materialize(
        requests.groupBy("range")
        .cogroup(counts.groupBy("range"))
        .applyInArrow(_lookup_subphrase_counts, PHRASES_SCHEMA)
    )
    phrases = materialize(counts.mapInArrow(_enumerate_phrases, PHRASES_SCHEMA))

    splits = materialize(_join_split_counts(phrases, subphrase_counts))
    min_split = F.min(F.struct("score", "cut", "left", "right")).alias("lowest")
    candidates = (
        splits.groupBy("range", "lang", "phrase", "count")
        .agg(min_split)
        .select("*", "lowest.*")
        .drop("lowest")
    )
    top_k = _top_k_per_language(
        candidates.join(
            _find_subsumed_phrases(splits, absorbed_percent), ["lang", "phrase"], "anti"
        ),
        partitioner,
        limit,
    )
    totals = phrases.where("phrase = ''").selectExpr("lang", "count AS total")
    return top_k.join(totals, "lang").select(
        "lang", "rank", "phrase", "count", "left", "right", "total", "score"
    )


class PrefixRangePartitioner:
    """Partitions ``(lang, word, word, ...)`` sequences into ranges with roughly equal shares of a corpus's n-grams.

    ``spans`` holds the number of final ranges covered by one range at each shuffle stage. Only the first stage's
    splitters (fewer than ``fan_out``) are collected to the driver.
    """

    def __init__(self, texts: DataFrame, sizes: PartitionConfig):
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        num_ranges = max(
            partition_count(total_bytes, sizes.shard_bytes),
            2 * texts.sparkSession.sparkContext.defaultParallelism,
        )
        depth = math.ceil(math.log(num_ranges, sizes.fan_out))
        self._fan_out = math.ceil(num_ranges ** (1 / depth))
        self.spans = [self._fan_out**level for level in reversed(range(depth))]

        stride = partition_count(total_bytes, num_ranges * SAMPLES_PER_RANGE)
        with_offsets = texts.selectExpr(
            "*",
            f"1 + pmod(xxhash64(text), {stride}) AS first",
            "octet_length(text) AS size",
        )
        snippets_expr = f"transform(sequence(first, size, {stride}), at -> substring(binary(text), at, {SAMPLE_BYTES}))"
        words_expr = r"slice(split(lower(make_valid_utf8(string(snippet))), '[\\s.,;:!?]+'), 2, 3)"
        sample = with_offsets.where("first <= size").selectExpr(
            "lang", f"explode({snippets_expr}) AS snippet"
        )
        sample = materialize(
            sample.selectExpr(
                f"CAST(array(lang) || {words_expr} AS array<binary>) AS splitter"
            ).distinct()
        )
        interval = partition_count(
            sample.count(), min(num_ranges, self._fan_out**depth)
        )
        splitters = with_row_numbers(sample, ["splitter"], "place", start=0).where(
            f"place > 0 AND place % {interval} = 0"
        )
        self._splitters = splitters.selectExpr(
            f"place div {interval} AS opens", "splitter"
        )

    def unite(
        self, rows: DataFrame, build_tries: TrieBuilder, min_weight: int
    ) -> DataFrame:
        """Merge the tries built from ``rows`` into one ``automaton`` per ``range``.

        Weights are summed, and sequences whose total is below ``min_weight`` are dropped.
        """
        fan_out = self._fan_out
        top_splitters = self._inner_splitters(self.spans[0]).toArrow()

        def split_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                fragment
                for batch in batches
                for fragment in _split_by_range(
                    top_splitters, lambda words: build_tries(batch, words), 0
                )
            )

        def merge_and_split(
            key: tuple, fragments: pa.Table, splitters: pa.Table
        ) -> pa.Table:
            batches = _split_by_range(
                splitters,
                lambda words: [union(_deserialize_automata(fragments), words)],
                key[0].as_py() * fan_out,
            )
            subranges = (
                pa.Table.from_batches(batches)
                if len(fragments)
                else fragments.drop_columns("team")
            )
            return subranges.append_column("team", pa.repeat(key[1], len(subranges)))

        def merge_fragments(fragments: pa.Table) -> pa.Table:
            trie, _ = union(_deserialize_automata(fragments), EMPTY_WORDS)
            return pa.table(
                {
                    "range": fragments["range"][:1],
                    "automaton": [trie.minimal(min_weight).to_bytes()],
                }
            )

        # The "team" column is a salt: a range covering N final ranges is spread over N groups, each of which merges
        # the fragments from a subset of the tasks.
        fragments = rows.mapInArrow(split_tries, AUTOMATA_SCHEMA).withColumn(
            "team", F.spark_partition_id().cast("long")
        )
        for span in self.spans[:-1]:
            salted_groups = fragments.withColumn("team", F.col("team") % span).groupBy(
                "range", "team"
            )
            salted_splitters = self._inner_splitters(span // fan_out).selectExpr(
                "*", f"explode(sequence(0L, {span - 1}L)) team"
            )
            fragments = salted_groups.cogroup(
                salted_splitters.groupBy("range", "team")
            ).applyInArrow(merge_and_split, f"{AUTOMATA_SCHEMA}, team long")
        return (
            repartition_across_cores(fragments, "range")
            .groupBy("range")
            .applyInArrow(merge_fragments, AUTOMATA_SCHEMA)
        )

    def _inner_splitters(self, span: int) -> DataFrame:
        """Return the splitters between ranges of size ``span``, each with its parent ``range`` in the prior stage."""
        parent_span = span * self._fan_out
        inner = self._splitters.where(
            f"opens % {span} = 0 AND opens % {parent_span} > 0"
        )
        return inner.selectExpr(
            f"opens div {parent_span} AS range", "opens", "splitter"
        )


def count_ngrams_by_shard(
    rows: pa.RecordBatch, more_words: pa.Array, max_words: int, shard_bytes: int
) -> Iterator[tuple[PrefixTree, np.ndarray]]:
    """Count the n-grams in ``text`` by ``lang``, yielding one trie per shard. Long texts span multiple shards."""
    words_per_shard = partition_count(shard_bytes, 5)
    for batch in (
        rows[row_slice] for row_slice in batch_slices(rows["text"], shard_bytes)
    ):
        words, row_indices, is_segment_start = _tokenize(
            RaggedArray.of_bytes(batch["text"])
        )
        for start in range(0, len(words), words_per_shard):
            columns = (
                words[start : start + words_per_shard + max_words - 1],
                batch["lang"].cast(pa.binary()),
                more_words,
            )
            yield _count_ngrams(
                columns,
                row_indices[start : start + words_per_shard],
                is_segment_start[start:],
                max_words,
            )


def _count_ngrams(
    columns: tuple[pa.Array, pa.Array, pa.Array],
    row_indices: np.ndarray,
    is_segment_start: np.ndarray,
    max_words: int,
) -> tuple[PrefixTree, np.ndarray]:
    """Build a trie, one layer per word, of the n-grams that start at the words covered by ``row_indices``."""
    alphabet, (labels, languages, extra_labels) = dictionary_encode_words(*columns)
    trie = PrefixTree(alphabet)
    positions = np.arange(len(row_indices), dtype=np.int32)
    states = trie.extend(np.zeros(len(positions), np.int64), languages[row_indices])
    for _ in range(max_words):
        states = trie.extend(states, labels[positions])
        active = ~is_segment_start[positions + 1]
        states = states[active]
        positions = positions[active] + 1
    return trie, extra_labels


def _tokenize(texts: RaggedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words, each word's row index, and a segment-start mask with a trailing sentinel."""
    flags = np.frombuffer(
        texts.values.tobytes().translate(BYTE_DELIMITER_FLAGS), np.uint8
    )
    word_spans = find_words(texts, flags == 0)
    word_bytes = texts.values[flags == 0]
    word_bytes |= between(word_bytes, "A", "Z").view(np.uint8) << 5
    is_segment_start = np.zeros(len(word_spans.starts) + 1, bool)
    is_segment_start[
        np.searchsorted(word_spans.starts, np.flatnonzero(flags == ENDS_PIECE))
    ] = True
    is_segment_start[word_spans.offsets] = True
    row_indices = RaggedArray(word_spans.starts, word_spans.offsets).owners.astype(
        np.int32
    )
    return (
        RaggedArray.of_lengths(word_bytes, word_spans.lengths).to_binary(),
        row_indices,
        is_segment_start,
    )


def _split_by_range(
    splitters: pa.Table,
    build_tries: Callable[[pa.Array], Iterable[tuple[PrefixTree, np.ndarray]]],
    first_range: int,
) -> Iterator[pa.RecordBatch]:
    bounds = splitters.sort_by("opens")["splitter"].combine_chunks()
    for trie, labels in build_tries(bounds.flatten()):
        splitter_labels = RaggedArray.of_lengths(
            labels, bounds.value_lengths().to_numpy()
        )
        fragments = {
            range_id: fragment.to_bytes()
            for range_id, fragment in trie.cut(splitter_labels)
        }
        # Free this trie and Arrow's unused memory so they are not held while the next trie is built.
        del trie, labels, splitter_labels
        pa.default_memory_pool().release_unused()
        serialized = pa.array(fragments.values(), pa.binary())
        yield pa.record_batch(
            {
                "range": first_range + np.array(list(fragments), np.int64),
                "automaton": serialized,
            }
        )


def _deserialize_automata(fragments: pa.Table | pa.RecordBatch) -> list[Automaton]:
    return [
        Automaton.from_bytes(serialized.as_py())
        for serialized in fragments["automaton"]
    ]


def _build_subphrase_requests(
    counts: pa.RecordBatch, more_words: pa.Array
) -> Iterator[tuple[PrefixTree, np.ndarray]]:
    """For each range, yield a transducer that maps every subphrase of its phrases to the range id."""
    for row, range_id in enumerate(counts["range"].to_pylist()):
        output_word = pa.array([OUTPUT_PREFIX + str(range_id).encode()])
        trie, labels = union(
            _deserialize_automata(counts[row : row + 1]),
            pa.concat_arrays([output_word, more_words]),
        )
        width, requests = len(trie.layers), []
        for paths, _ in trie.paths():
            language, words = paths[:, :1], paths[:, 1:]
            for subphrase in (
                side
                for split in range(1, words.shape[1])
                for side in np.hsplit(words, [split])
            ):
                request = np.column_stack(
                    (language, subphrase, np.full(len(subphrase), labels[0]))
                )
                requests.append(
                    np.pad(
                        request,
                        ((0, 0), (0, width - request.shape[1])),
                        constant_values=-1,
                    )
                )
        if requests:
            paths = np.concatenate(requests)
            yield PrefixTree.of_paths(
                trie.alphabet, paths, np.ones(len(paths), np.int64)
            ), labels[1:]


def _lookup_subphrase_counts(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the subphrases requested from one range and return their counts, keyed by the requesting range."""
    results = [
        _build_phrase_batch(
            EMPTY_WORDS, np.zeros((0, 1), np.int64), *np.zeros((2, 0), np.int64)
        )
    ]
    for transducer, count_automaton in zip(
        _deserialize_automata(asked), _deserialize_automata(counts)
    ):
        for paths, weights in compose(transducer, count_automaton):
            outputs = pc.binary_replace_slice(
                transducer.alphabet.take(paths[:, -1]), 0, len(OUTPUT_PREFIX), ""
            )
            requester_ids = outputs.cast(pa.string()).cast(pa.int64()).to_numpy()
            results.append(
                _build_phrase_batch(
                    transducer.alphabet, paths[:, :-1], weights, requester_ids
                )
            )
    return pa.Table.from_batches(results)


def _enumerate_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the phrases of two or more words, plus the empty phrase, which holds the language's total word count."""
    for counts in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        trie, _ = union(_deserialize_automata(counts), EMPTY_WORDS)
        for paths, weights in trie.paths():
            if paths.shape[1] != 2:
                yield _build_phrase_batch(
                    trie.alphabet,
                    paths,
                    weights,
                    np.full(len(paths), counts["range"][0].as_py()),
                )


def _build_phrase_batch(
    alphabet: pa.Array, paths: np.ndarray, weights: np.ndarray, range_ids: np.ndarray
) -> pa.RecordBatch:
    language, *words = (alphabet.take(labels).cast(pa.string()) for labels in paths.T)
    phrases = (
        pc.binary_join_element_wise(*words, " ") if words else pa.repeat("", len(paths))
    )
    return pa.record_batch(
        {"range": range_ids, "lang": language, "phrase": phrases, "count": weights}
    )


def _join_split_counts(phrases: DataFrame, subphrase_counts: DataFrame) -> DataFrame:
    """Return one row per phrase and split point, with both subphrases, their counts, and the split's score."""
    multiword = phrases.withColumn("gaps", F.regexp_count("phrase", F.lit(" "))).where(
        "gaps > 0"
    )
    splits = multiword.selectExpr("*", "explode(sequence(1, gaps)) AS cut").selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS left_part",
        "substring_index(phrase, ' ', cut - gaps - 1) right_part",
    )
    for side in ("left", "right"):
        splits = splits.join(
            subphrase_counts.toDF("range", "lang", f"{side}_part", side),
            ["range", "lang", f"{side}_part"],
        )
    count, left, right = (
        f"CAST(`{name}` AS decimal(19))" for name in ("count", "left", "right")
    )
    return splits.selectExpr(
        "*", f"(1000000 * {count} * {count}) div ({left} * {right}) AS score"
    )


def _find_subsumed_phrases(splits: DataFrame, min_percent: int) -> DataFrame:
    """Return the phrases subsumed by a longer phrase.

    Checking splits is sufficient: any subsumed phrase is also subsumed by a one-word extension at either end.
    """
    subphrases = splits.selectExpr(
        "lang",
        "count",
        "stack(2, left_part, `left`, right_part, `right`) AS (phrase, own)",
    )
    return (
        subphrases.where(f"100 * count >= {min_percent} * own")
        .select("lang", "phrase")
        .distinct()
    )


def _top_k_per_language(
    candidates: DataFrame, partitioner: PrefixRangePartitioner, limit: int
) -> DataFrame:
    """Return the top ``limit`` candidates per language.

    Ranking over progressively wider ranges limits each task to the top rows of ``fan_out`` ranges per language.
    """
    for partition_expr in (
        *(f"range div {span}" for span in reversed(partitioner.spans)),
        "lang",
    ):
        window = Window.partitionBy("lang", F.expr(partition_expr)).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        candidates = candidates.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= limit
        )
    return candidates.withColumn("rank", F.col("rank").cast("long"))
