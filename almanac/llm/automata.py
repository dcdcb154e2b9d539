"""Weighted acyclic automata that map word sequences to their counts.

Sorted sequences are inserted into a trie one word at a time. The trie is then minimized by merging equivalent states
through a register (Daciuk et al., 2000). Each step is vectorized over a whole layer of states.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almanac.llm.arrays import RaggedArray, run_start_mask, concat_ranges, find_runs

# Prefix for transducer output labels. This byte never occurs in valid UTF-8, so these labels sort after every word.
OUTPUT_PREFIX = b"\xff"
LOW_32_MASK = 2**32 - 1


def dictionary_encode_words(*columns: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the byte-sorted alphabet of distinct words, and each binary column as labels (indices into it)."""
    encoded = pa.concat_arrays(columns).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    ends = np.cumsum([len(column) for column in columns])
    return encoded.dictionary.take(order), np.split(
        ranks[encoded.indices.to_numpy()], ends[:-1]
    )


@dataclass(frozen=True)
class TrieLevel:
    """The states at one trie depth, sorted by incoming arc. Each arc is packed as ``parent << 32 | label``."""

    arcs: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class PrefixTree:
    """A trie used to build an automaton, with one state per prefix. States with weight 0 are non-accepting."""

    alphabet: pa.Array
    layers: list[TrieLevel] = field(default_factory=list)

    @classmethod
    def of_paths(
        cls, alphabet: pa.Array, paths: np.ndarray, weights: np.ndarray
    ) -> PrefixTree:
        """Build a trie from rows of labels right-padded with -1, summing the weights of duplicate rows."""
        trie = cls(alphabet)
        states = np.zeros(len(paths), np.int64)
        lengths = (paths >= 0).sum(axis=1)
        for depth, labels in enumerate(paths.T, start=1):
            active = lengths >= depth
            states[active] = trie.extend(
                states[active], labels[active], (weights * (lengths == depth))[active]
            )
        return trie

    def extend(
        self, states: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Add a layer by sorting and merging duplicate arcs from ``states``, and return each arc's target state.

        If ``weights`` is omitted, each arc has weight 1.
        """
        arcs = states << 32 | labels
        order = np.argsort(arcs)
        arcs = arcs[order]
        starts, counts = find_runs(arcs)
        arcs = arcs[starts]
        targets = np.empty(len(order), np.int64)
        targets[order] = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
        sums = (
            counts
            if weights is None
            else np.add.reduceat(weights[order], starts, dtype=np.int64)
        )
        self.layers.append(TrieLevel(arcs, sums))
        return targets

    def paths(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the accepted sequences of each length as rows of labels, along with their weights."""
        paths = np.zeros((1, 0), np.int64)
        for layer in self.layers:
            paths = np.column_stack((paths[layer.arcs >> 32], layer.arcs & LOW_32_MASK))
            yield paths[layer.weights > 0], layer.weights[layer.weights > 0]

    def minimal(self, min_weight: int = 1) -> Automaton:
        """Return the minimal automaton for the sequences whose weight is at least ``min_weight``."""
        return self._minimal(
            [np.flatnonzero(layer.weights >= min_weight) for layer in self.layers]
        )

    def cut(self, splitters: RaggedArray) -> Iterator[tuple[int, Automaton]]:
        """Partition the trie by ``splitters`` and yield the index and automaton of each non-empty range.

        ``splitters`` are label sequences in ascending order. A sequence sorts after all of its extensions, whereas
        a splitter sorts before all of its extensions.
        """
        bounds = []
        positions = np.zeros(len(splitters), np.int64)
        on_path = np.ones(len(splitters), bool)
        for depth, layer in enumerate(self.layers):
            on_path &= splitters.lengths > depth
            search_keys = positions << 32
            search_keys[on_path] |= splitters.values[
                splitters.offsets[:-1][on_path] + depth
            ]
            positions = np.searchsorted(layer.arcs, search_keys)
            on_path &= np.searchsorted(layer.arcs, search_keys, "right") > positions
            bounds.append([0, *positions.tolist(), len(layer.arcs)])
        for range_id, (starts, stops) in enumerate(pairwise(zip(*bounds))):
            accepted = [
                lo + np.flatnonzero(level.weights[lo:hi])
                for level, lo, hi in zip(self.layers, starts, stops)
            ]
            if any(map(len, accepted)):
                yield range_id, self._minimal(accepted)

    def _minimal(self, accepted: list[np.ndarray]) -> Automaton:
        """Build a minimal automaton bottom-up from each layer's ``accepted`` states and their ancestors."""
        root = TrieLevel(*np.zeros((2, 1), np.int64))
        sources = labels = targets = np.zeros(0, np.int64)
        registered, num_states = [], 0
        for layer, final_states in reversed(
            [(root, np.zeros(1, np.int64)), *zip(self.layers, accepted)]
        ):
            states = np.sort(np.append(final_states, sources))
            states = states[run_start_mask(states)]
            weights = np.zeros(len(states), np.int64)
            weights[np.searchsorted(states, final_states)] = layer.weights[final_states]
            starts = np.searchsorted(sources, states)
            # Two states are equivalent if they have the same weight and the same outgoing arcs.
            sizes = 8 * (1 + np.diff(starts, append=len(sources)))
            signatures = RaggedArray.of_lengths(
                np.insert(labels << 32 | targets, starts, weights).view(np.uint8), sizes
            )
            register = signatures.to_binary().dictionary_encode()
            sources = layer.arcs[states] >> 32
            labels = layer.arcs[states] & LOW_32_MASK
            targets = num_states + register.indices.to_numpy().astype(np.int64)
            registered.append(register.dictionary)
            num_states += len(register.dictionary)

        signatures = RaggedArray.of_bytes(pa.concat_arrays(registered))
        values = signatures.values.view(np.int64)
        weight_indices = signatures.offsets[:-1] // 8
        arcs = np.delete(values, weight_indices)
        used_labels, labels = np.unique(arcs >> 32, return_inverse=True)
        degrees = signatures.lengths // 8 - 1
        return Automaton(
            self.alphabet.take(used_labels),
            values[weight_indices],
            degrees,
            labels,
            arcs & LOW_32_MASK,
        )


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton whose last state is the start state. Arcs are sorted by source state, then label."""

    alphabet: pa.Array
    weights: np.ndarray
    degrees: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize and compress the automaton for transfer between the tasks of a job."""
        words = RaggedArray.of_bytes(self.alphabet)
        arrays = (words.lengths, self.weights, self.degrees, self.labels, self.targets)
        downcast = (
            array.astype(np.min_scalar_type(-1 - int(array.max(initial=0))))
            for array in arrays
        )
        pickled = pickle.dumps([words.values, *downcast])
        return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes) -> Automaton:
        word_bytes, lengths, *arrays = pickle.loads(
            pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd")
        )
        return cls(RaggedArray.of_lengths(word_bytes, lengths).to_binary(), *arrays)

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``states`` and, for each arc, the index of its source in ``states``."""
        starts = (np.cumsum(self.degrees) - self.degrees)[states]
        degrees = self.degrees[states]
        return concat_ranges(starts, degrees), np.repeat(
            np.arange(len(states)), degrees
        )


def union(
    automata: Sequence[Automaton], extra_words: pa.Array
) -> tuple[PrefixTree, np.ndarray]:
    """Merge automata into a trie, summing weights per sequence. Return the trie and its labels for ``extra_words``.

    The automata are traversed in lockstep: each trie state represents the states its prefix reaches in the inputs.
    """
    alphabet, (extra_labels, *label_maps) = dictionary_encode_words(
        extra_words, *(fsa.alphabet for fsa in automata)
    )
    pa.default_memory_pool().release_unused()
    ends = np.cumsum([len(fsa.weights) for fsa in automata])
    combined = Automaton(
        alphabet,
        np.concatenate([fsa.weights for fsa in automata]),
        np.concatenate([fsa.degrees for fsa in automata]),
        np.concatenate(
            [label_map[fsa.labels] for fsa, label_map in zip(automata, label_maps)]
        ),
        np.concatenate(
            [
                fsa.targets + np.int32(end - len(fsa.weights))
                for fsa, end in zip(automata, ends)
            ]
        ),
    )
    trie = PrefixTree(alphabet)
    frontier = ends - 1
    states = np.zeros(len(ends), np.int64)
    while combined.degrees[frontier].any():
        arcs, source_indices = combined.arcs_from(frontier)
        frontier = combined.targets[arcs]
        states = trie.extend(
            states[source_indices], combined.labels[arcs], combined.weights[frontier]
        )
    return trie, extra_labels


def compose(
    transducer: Automaton, counts: Automaton
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, by length, the ``transducer`` paths whose input ``counts`` accepts, with their weights in ``counts``.

    Each path consists of input words followed by one output label starting with :data:`OUTPUT_PREFIX`. Both automata
    are traversed in lockstep, so a prefix shared by many paths is looked up only once.
    """
    label_map = (
        pc.index_in(transducer.alphabet, counts.alphabet).fill_null(-1).to_numpy()
    )
    is_output = pc.greater_equal(transducer.alphabet, OUTPUT_PREFIX).to_numpy(
        zero_copy_only=False
    )
    arc_keys = (
        np.repeat(np.arange(len(counts.degrees)), counts.degrees) << 32 | counts.labels
    )
    fst_states = np.array([len(transducer.weights) - 1])
    count_states = np.array([len(counts.weights) - 1])
    paths = np.zeros((1, 0), np.int64)
    while len(fst_states):
        arcs, source_indices = transducer.arcs_from(fst_states)
        labels = transducer.labels[arcs]
        count_states = count_states[source_indices]
        paths = np.column_stack((paths[source_indices], labels))
        if (complete := is_output[labels] & (counts.weights[count_states] > 0)).any():
            yield paths[complete], counts.weights[count_states[complete]].astype(
                np.int64
            )
        search_keys = count_states.astype(np.int64) << 32 | label_map[labels]
        positions = np.searchsorted(arc_keys, search_keys)
        found = np.append(arc_keys, -2)[positions] == search_keys
        fst_states = transducer.targets[arcs[found]]
        count_states = counts.targets[positions[found]]
        paths = paths[found]
