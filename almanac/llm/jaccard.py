"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Prefix filter: with shingles ordered by corpus frequency, two similar sets share a shingle in their prefixes (their
   rarest shingles). Sets connected by prefix shingles form a *neighbourhood*; most documents are in none and are pruned.
2. Blocking: identical sets are deduplicated. Each neighbourhood is sorted by set size and split into bounded *bands*.
   For a pair of bands that passes the length filter, the sets that share a prefix shingle with the other band form a
   *tile*, which is processed by a single task.
3. Bitmap filter: within a tile, the Hamming distance between two hashed bitmaps gives an upper bound on the overlap
   (Sandes et al., 2020). The remaining candidate pairs are verified by intersecting their sorted arrays.
4. Clique shortcut: a large cluster of near-duplicates needs no tiles. By the triangle inequality, all sets close to
   its consensus set (the pivot) match each other.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    run_start_mask,
    concat_ranges,
    count_by_key,
)
from almanac.llm.corpus_counts import CountLookup, apply_with_corpus_counts
from almanac.llm.tasks import truncate_lineage
from almanac.llm.words import between, find_words, is_ascii_space
from almanac.operators.components import connected_components
from almanac.operators.frames import union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.operators.numbering import with_row_numbers
from almanac.scratch import materialize

SETS_PER_BAND = 512
SHINGLES_PER_BAND = 2**20
BITS_PER_SHINGLE = 4
# A neighbourhood with at most this many bands is "narrow": processing all its tiles is cheaper than pruning them.
NARROW_BANDS = 8
PIVOT_SAMPLE_SIZE = 64

PROFILES_SCHEMA = "doc_id long, row_key string, n_shingles long, set_key binary, shingles array<long>, rarest array<long>"
PAIRS_SCHEMA = "left_id long, right_id long, overlap long, similarity double"
SPANNING_EDGES_SCHEMA = "node long, root long, partners long"


class JaccardJoin:
    """Find near-duplicates in ``docs``, which needs an integer ``doc_id`` and a ``text``; other columns are ignored.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A document's shingle set holds its distinct n-grams
    of ``words`` words, or the whole word sequence if the text is shorter. Two documents match when the Jaccard
    similarity of their sets is at least ``threshold``. Null texts and texts without words never match.

    Each row is treated as a separate document, so duplicate rows match each other. A row with a null ``doc_id``
    matches like any other but never supplies a component id. Empty input gives empty results. ``band_sets`` only
    affects performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        band_sets: int = SETS_PER_BAND,
    ) -> None:
        if words < 1 or band_sets < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words and band_sets must be positive, and the threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._band_sets = band_sets
        profiles = truncate_lineage(
            apply_with_corpus_counts(
                docs.select(
                    F.col("doc_id").cast("long"), _row_key().alias("row_key"), "text"
                ),
                lambda block: _distinct_shingle_sets(block, words)[0].values,
                partial(_profile_block, words=words, threshold=self._threshold),
                PROFILES_SCHEMA,
            )
        )
        self._docs = profiles.drop("shingles", "rarest")
        distinct_sets = (
            profiles.where("n_shingles > 0")
            .groupBy("set_key", "n_shingles")
            .agg(
                F.expr(
                    "min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS lowest"
                ),
                F.count("*").alias("copies"),
                *(F.max(name).alias(name) for name in ("shingles", "rarest")),
            )
        )
        self._sets = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        self._members = self._banded(
            self._neighbourhoods().withColumn("settled", F.lit(False))
        )
        band_counts = self._members.groupBy("neighbourhood").agg(
            F.count_distinct("band").alias("bands")
        )
        self._wide = materialize(
            band_counts.where(F.col("bands") > NARROW_BANDS).drop("bands")
        )
        self._has_wide = not self._wide.isEmpty()

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id``, the lowest id with an identical shingle set."""
        joined = skew_safe_join(
            self._docs, self._sets.select("set_key", "lowest"), ["set_key"]
        )
        return joined.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(lowest.doc_id, doc_id) AS representative_id",
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once: ``left_id``, ``right_id``, ``overlap``, ``similarity``."""
        return self._examine(
            self._members, self._possible_seats, _list_similar_pairs, PAIRS_SCHEMA
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the connected component."""
        return self._per_document(self._by_set(self._roots())).select(
            "doc_id", "n_shingles", "component_id"
        )

    def link_counts(self) -> DataFrame:
        """Return the columns of :meth:`classes` plus ``n_links``, the number of other documents each one matches.

        Pairs are not enumerated: a tile emits at most one row per set, and cliques are counted in aggregate.
        """
        members, clique_edges = self._with_cliques()
        edges = materialize(
            union_by_name(
                [
                    self._examine(
                        members,
                        self._possible_seats,
                        _compute_spanning_edges,
                        SPANNING_EDGES_SCHEMA,
                    ),
                    *clique_edges,
                ]
            )
        )
        sets = self._by_set(
            connected_components(edges.drop("partners")), edges.drop("root")
        )
        n_links_expr = "coalesce(copies - 1 + partners, 0) AS n_links"
        return self._per_document(sets).selectExpr(
            "doc_id", "n_shingles", "component_id", n_links_expr
        )

    def first_of_each_class(self, docs: DataFrame) -> DataFrame:
        """Return the row with the lowest ``doc_id`` in each component. ``docs`` must be the join's input DataFrame."""
        representatives = (
            self._by_set(self._roots())
            .groupBy("root")
            .agg(F.min("lowest")["row_key"].alias("row_key"))
        )
        keys_to_keep = representatives.drop("root").union(
            self._docs.where("n_shingles = 0").select("row_key")
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"), _row_key().alias("row_key")
        )
        return (
            keyed_docs.join(keys_to_keep, "row_key", "left_semi")
            .dropDuplicates(["row_key"])
            .select("row.*")
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return the sets that share a prefix shingle with another set, each labelled with its ``neighbourhood``."""
        postings = self._sets.select("node", F.explode("rarest").alias("shingle"))
        hubs = postings.groupBy("shingle").agg(
            F.min("node").alias("hub"), F.max("node").alias("last")
        )
        edges = (
            skew_safe_join(postings, hubs.where("hub < last"), ["shingle"], "inner")
            .select("node", "hub")
            .distinct()
        )
        roots = connected_components(edges).select(
            F.explode(F.array("node", "root")).alias("node"), "root"
        )
        by_node = union_by_name(
            [roots, self._sets.select("node", "n_shingles")]
        ).groupBy("node")
        return by_node.agg(
            F.max("root").alias("neighbourhood"),
            F.max("n_shingles").alias("n_shingles"),
        ).dropna()

    def _roots(self) -> DataFrame:
        """Compute connected components without comparing all pairs in a large cluster of near-duplicates.

        A first pass over tiles of adjacent bands connects most of the cluster. A second pass compares only the sets
        outside a wide neighbourhood's largest component against all others.
        """
        edges = self._examine(
            self._members,
            self._opening_seats,
            _compute_spanning_edges,
            SPANNING_EDGES_SCHEMA,
        )
        roots = connected_components(edges.drop("partners"))
        if not self._has_wide:
            return roots

        members = self._in_wide(self._members).join(roots, "node", "left")
        members = members.selectExpr(
            "node", "n_shingles", "neighbourhood", "coalesce(root, node) AS root"
        )
        component_sizes = members.groupBy("neighbourhood", "root").count()
        largest_components = component_sizes.groupBy("neighbourhood").agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
        members = skew_safe_join(
            members, largest_components, ["neighbourhood"]
        ).withColumn("settled", F.expr("root = largest"))
        edges = self._examine(
            self._banded(members),
            self._sharing_seats,
            _compute_spanning_edges,
            SPANNING_EDGES_SCHEMA,
        )
        return connected_components(roots.union(edges.drop("partners")))

    def _with_cliques(self) -> tuple[DataFrame, list[DataFrame]]:
        """Mark members close to a wide neighbourhood's pivot as ``settled``; return all members and the clique edges.

        Two sets match if their symmetric difference is at most ``(1 - t) / (1 + t)`` of the sum of their sizes. This
        holds if each differs from a common pivot by at most that fraction of its own size. The pivot is a majority
        vote over a sample; a poor pivot gives a smaller clique but does not change the result.
        """
        if not self._has_wide:
            return self._members, []
        wide_members = self._in_wide(self._members).select("node", "neighbourhood")
        sample_rank = F.row_number().over(
            Window.partitionBy("neighbourhood").orderBy(F.xxhash64("node"), "node")
        )
        sample = (
            wide_members.withColumn("drawn", sample_rank)
            .where(F.col("drawn") <= PIVOT_SAMPLE_SIZE)
            .join(self._sets, "node")
        )
        pivots = sample.groupBy("neighbourhood").applyInArrow(
            _compute_pivot, "neighbourhood long, pivot array<long>"
        )

        numerator, denominator = self._threshold.as_integer_ratio()
        distance_expr = (
            "n_shingles + size(pivot) - 2 * size(array_intersect(shingles, pivot))"
        )
        clique_members = skew_safe_join(
            wide_members.join(self._sets, "node"), pivots, ["neighbourhood"], "inner"
        ).where(
            f"{denominator + numerator} * ({distance_expr}) <= {denominator - numerator} * n_shingles"
        )
        clique_members = materialize(
            clique_members.selectExpr(
                "node", "neighbourhood", "copies", "true AS settled"
            )
        )
        clique_totals = clique_members.groupBy("neighbourhood").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
        edges = skew_safe_join(
            clique_members, clique_totals, ["neighbourhood"]
        ).selectExpr("node", "root", "total - copies AS partners")
        members = self._members.select("node", "n_shingles", "neighbourhood")
        return self._banded(
            members.join(
                clique_members.select("node", "settled"), "node", "left"
            ).fillna(False)
        ), [edges]

    def _in_wide(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return skew_safe_join(rows, self._wide, ["neighbourhood"], how)

    def _banded(self, members: DataFrame) -> DataFrame:
        """Add each set's row number in size order (``place``) and its ``band``. Bands of larger sets hold fewer sets."""
        capacity_expr = f"greatest(1, least({self._band_sets}, bigint({SHINGLES_PER_BAND} / pow(2, ceil(log2(n_shingles))))))"
        band = F.expr(
            f"struct(neighbourhood, settled, {capacity_expr} AS room, place div {capacity_expr} AS shelf)"
        )
        numbered = with_row_numbers(
            members, ["neighbourhood", "settled", "n_shingles", "node"], "place"
        )
        return numbered.withColumn("band", band)

    def _possible_seats(self, members: DataFrame) -> DataFrame:
        """Assign each set to every tile needed to find all its matches: ``node``, ``band``, ``left``, ``right``."""
        if not self._has_wide:
            return _assign_to_tiles(members, self._fitting_tiles(members))
        narrow_members = self._in_wide(members, "left_anti")
        return _assign_to_tiles(
            narrow_members, self._fitting_tiles(narrow_members)
        ).union(self._sharing_seats(self._in_wide(members)))

    def _opening_seats(self, members: DataFrame) -> DataFrame:
        """Assign sets to first-pass tiles: all tiles in narrow neighbourhoods, and adjacent-band tiles in wide ones."""
        if not self._has_wide:
            return self._possible_seats(members)
        tiles = self._fitting_tiles(self._in_wide(members, "left_anti")).union(
            _adjacent_tiles(self._in_wide(members))
        )
        return _assign_to_tiles(members, tiles)

    def _fitting_tiles(self, members: DataFrame) -> DataFrame:
        """Return the band pairs within each narrow neighbourhood that pass the length filter."""
        bands = _compute_band_stats(members)
        join_condition = F.expr(
            f"a.band.neighbourhood = b.band.neighbourhood AND a.first <= b.first AND {self._sizes_fit()}"
        )
        return (
            bands.alias("a")
            .join(bands.alias("b"), join_condition)
            .select("a.band", "b.band")
        )

    def _sharing_seats(self, members: DataFrame) -> DataFrame:
        """Pair each set only with bands that share one of its prefix shingles, skipping pairs where both are settled."""
        members_with_stats = members.select("node", "band").join(
            _compute_band_stats(members), "band"
        )
        postings = members_with_stats.join(self._sets, "node").selectExpr(
            "node",
            "struct(first, smallest, largest, band) AS a",
            "explode(rarest) AS shingle",
        )
        shingle_bands = postings.groupBy("shingle").agg(
            F.sort_array(F.collect_set("a")).alias("bands")
        )
        # Most shingles in a near-duplicate cluster occur in the same bands, so deduplicate on a hash of the band list.
        shingle_bands = materialize(
            shingle_bands.withColumn(
                "route", F.unhex(F.sha2(F.to_json("bands.first"), 224))
            )
        )
        node_routes = (
            skew_safe_join(postings, shingle_bands.drop("bands"), ["shingle"], "inner")
            .select("node", "a", "route")
            .distinct()
        )
        target_bands = shingle_bands.dropDuplicates(["route"]).selectExpr(
            "route", "explode(bands) AS b"
        )
        target_bands = target_bands.selectExpr(
            "*",
            "explode(if(b.band.settled, array(false), array(false, true))) AS settled",
        )
        candidates = skew_safe_join(
            node_routes.withColumn("settled", F.col("a.band.settled")),
            target_bands,
            ["route", "settled"],
            "inner",
        )
        assignment_exprs = (
            "node",
            "a.band",
            "least(a, b).band AS left",
            "greatest(a, b).band AS right",
        )
        return (
            candidates.where(self._sizes_fit()).selectExpr(*assignment_exprs).distinct()
        )

    def _sizes_fit(self) -> str:
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{numerator} * greatest(a.smallest, b.smallest) <= {denominator} * least(a.largest, b.largest)"

    def _examine(
        self,
        members: DataFrame,
        assign_tiles: Callable[[DataFrame], DataFrame],
        process_tile: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle each set to its assigned tiles and apply ``process_tile`` to every tile."""
        tile_rows = (
            assign_tiles(members)
            .join(self._sets, "node")
            .selectExpr(
                *(
                    "left",
                    "right",
                    "band = left AS in_left",
                    "band = right AS in_right",
                ),
                *("node", "lowest.doc_id", "copies", "shingles"),
            )
        )
        threshold = self._threshold
        by_tile = tile_rows.groupBy("left", "right")
        return by_tile.applyInArrow(
            lambda tile: process_tile(tile.sort_by("node"), threshold), schema
        )

    def _by_set(self, *node_results: DataFrame) -> DataFrame:
        """Return every set with its ``root`` and ``partners``, aggregated by ``node`` from DataFrames with either column."""
        sets = self._sets.selectExpr(
            "node", "set_key", "lowest", "copies", "node AS root", "0L AS partners"
        )
        min_aggs = (
            F.min(name).alias(name) for name in ("set_key", "lowest", "copies", "root")
        )
        return (
            union_by_name([sets, *node_results])
            .groupBy("node")
            .agg(*min_aggs, F.sum("partners").alias("partners"))
        )

    def _per_document(self, sets: DataFrame) -> DataFrame:
        labelled_sets = skew_safe_join(
            sets,
            sets.groupBy("root").agg(F.min("lowest.doc_id").alias("class_id")),
            ["root"],
        )
        return skew_safe_join(self._docs, labelled_sets, ["set_key"]).withColumn(
            "component_id", F.coalesce("class_id", "doc_id")
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each :class:`JaccardJoin` component, with all its columns.

    Null ids sort last. If several rows in a component share that id, only one is kept. Null texts and texts
    without words never match, so those rows are only deduplicated on id and text.
    """
    return JaccardJoin(docs, words, threshold).first_of_each_class(docs)


def _row_key() -> Column:
    """Build a key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.xxhash64("text"))


def shingle_sets(texts: RaggedArray, words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    lowercased = RaggedArray(
        texts.values | between(texts.values, "A", "Z").view(np.uint8) << 5,
        texts.offsets,
    )
    word_hashes = find_words(lowercased, ~is_ascii_space(texts.values)).hashes()

    # Zero-pad each text so that shingles don't cross text boundaries and a short text still yields one shingle.
    counts = word_hashes.lengths
    starts = word_hashes.offsets[:-1] + (words - 1) * np.arange(len(word_hashes))
    padded = np.zeros(
        len(word_hashes.values) + (words - 1) * (len(word_hashes) + 1), np.uint64
    )
    padded[concat_ranges(starts, counts)] = word_hashes.values
    rolling_hashes = np.zeros(len(padded) - words + 1, np.uint64)
    for offset in range(words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    counts = np.maximum(counts - words + 1, counts > 0)
    shingles = RaggedArray.of_lengths(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )
    for row in shingles:
        row.sort()
    return shingles.keep(run_start_mask(shingles.values, shingles.owners))


def _distinct_shingle_sets(
    block: pa.Table, words: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the shingle sets of a block's distinct texts, and each row's index into them."""
    encoded = block["text"].fill_null("").combine_chunks().dictionary_encode()
    return (
        shingle_sets(RaggedArray.of_bytes(encoded.dictionary), words),
        encoded.indices.to_numpy(),
    )


def _profile_block(
    block: pa.Table, count_of: CountLookup, words: int, threshold: Fraction
) -> pa.Table:
    """Return one row per document. A set that may match a different set has its shingles stored on one row only."""
    sets, set_indices = _distinct_shingle_sets(block, words)
    frequencies = RaggedArray(count_of(sets.values), sets.offsets)
    min_overlap = np.maximum(
        -(-sets.lengths * threshold.numerator // threshold.denominator), 1
    )

    # Shingles unique to one text sort first but can never be shared, so drop them from the prefix.
    n_unique = sets.sum(frequencies.values == 1)
    prefix_lengths = np.maximum(sets.lengths - min_overlap + 1 - n_unique, 0)
    candidates = np.flatnonzero(prefix_lengths)
    prefixes = (
        sets[i][
            np.argsort(frequencies[i], kind="stable")[
                n_unique[i] : n_unique[i] + prefix_lengths[i]
            ]
        ]
        for i in candidates
    )
    prefix_values = np.concatenate([sets.values[:0], *prefixes])

    stores_shingles = (prefix_lengths > 0)[set_indices] & run_start_mask(
        np.maximum.accumulate(set_indices)
    )
    set_keys = pa.array(
        [hashlib.sha256(row).digest()[:16] for row in sets], pa.binary()
    )
    sizes = sets.lengths[set_indices]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "n_shingles": sizes,
            "set_key": set_keys.take(set_indices),
            "shingles": RaggedArray.of_lengths(
                sets.take(candidates).values.view(np.int64), sizes * stores_shingles
            ).to_lists(),
            "rarest": RaggedArray.of_lengths(
                prefix_values.view(np.int64),
                prefix_lengths[set_indices] * stores_shingles,
            ).to_lists(),
        }
    )


def _compute_band_stats(members: DataFrame) -> DataFrame:
    agg_exprs = (
        "min(place) first",
        "max(place) last",
        "min(n_shingles) smallest",
        "max(n_shingles) largest",
    )
    return members.groupBy("band").agg(*map(F.expr, agg_exprs))


def _assign_to_tiles(members: DataFrame, tiles: DataFrame) -> DataFrame:
    band_tiles = tiles.toDF("left", "right").withColumn(
        "band", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return skew_safe_join(members, band_tiles, ["band"], "inner").select(
        "node", "band", "left", "right"
    )


def _compute_pivot(sample: pa.Table) -> pa.Table:
    shingles, counts = count_by_key(RaggedArray.of_lists(sample["shingles"]).values)
    pivot = pa.array([shingles[2 * counts > len(sample)]], pa.list_(pa.int64()))
    return pa.table({"neighbourhood": sample["neighbourhood"][:1], "pivot": pivot})


def _adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each band with itself and with the next band in its neighbourhood."""
    bands = _compute_band_stats(members)
    is_adjacent = F.expr(
        "a.last + 1 = b.first AND a.band.neighbourhood = b.band.neighbourhood"
    )
    adjacent_pairs = (
        bands.alias("a").join(bands.alias("b"), is_adjacent).select("a.band", "b.band")
    )
    return bands.select("band", "band").union(adjacent_pairs)


def build_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words in which each shingle toggles one hashed bit."""
    width = 1 << int(BITS_PER_SHINGLE * sets.lengths.max() // 64).bit_length()
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    word_indices = sets.owners * width + (sets.values >> 6 & width - 1).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (sets.values & 63))
    return bitmaps.reshape(len(sets), width)


def _find_tile_matches(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each left-band row that has candidates, with its matching right-band rows and their overlaps."""
    signed_sets = RaggedArray.of_lists(tile["shingles"])
    sets = RaggedArray(signed_sets.values.view(np.uint64), signed_sets.offsets)
    sizes, bitmaps = sets.lengths, build_bitmaps(sets)
    in_right = tile["in_right"].to_numpy()
    right_rows = np.flatnonzero(in_right)

    def meets_threshold(
        overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return threshold.denominator * overlaps >= threshold.numerator * (
            sizes[row] + sizes[candidates] - overlaps
        )

    for row in np.flatnonzero(tile["in_left"].to_numpy()):
        candidates = right_rows[right_rows > row] if in_right[row] else right_rows
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = (
            sizes[row]
            + sizes[candidates]
            - np.maximum(hamming_distances, abs(sizes[candidates] - sizes[row]))
        ) // 2
        candidates = candidates[meets_threshold(max_overlaps, row, candidates)]
        if len(candidates):
            row_set = sets[row]
            candidate_sets = sets.take(candidates)
            overlaps = candidate_sets.sum(
                row_set.take(row_set.searchsorted(candidate_sets.values), mode="clip")
                == candidate_sets.values
            )
            is_match = meets_threshold(overlaps, row, candidates)
            yield row, candidates[is_match], overlaps[is_match]


def _list_similar_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    pairs = [
        (np.full(len(matches), row), matches, overlaps)
        for row, matches, overlaps in _find_tile_matches(tile, threshold)
    ]
    left, right, overlaps = np.hstack([np.zeros((3, 0), np.int64), *pairs])
    ids = tile["doc_id"]
    sizes = RaggedArray.of_lists(tile["shingles"]).lengths
    similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
    columns = {
        "left_id": ids.take(left),
        "right_id": ids.take(right),
        "overlap": overlaps,
        "similarity": similarity,
    }
    return pa.table(columns)


def _compute_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set with matches in the tile, return its local component root and its number of matching documents."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for row, matches, _ in _find_tile_matches(tile, threshold):
        match_counts[row] += copies[matches].sum()
        match_counts[matches] += copies[row]
        root_mapping = np.arange(len(nodes))
        root_mapping[roots[matches]] = roots[row]
        roots = root_mapping[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    ).filter(match_counts > 0)
