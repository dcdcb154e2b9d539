"""Byte-level BPE encoding and decoding. The encoder uses dynamic programming over word prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible. Each prefix of a
word therefore has a unique last token: the one that ends at that position and is compatible with the last token of
the preceding prefix. Backtracking through these tokens from the end of the word yields its token ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.arrays import GOLDEN_GAMMA, RaggedArray, concat_ranges
from almanac.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from almanac.llm.pretokens import PreTokenizer
from almanac.llm.tasks import rebatch, batched_udf

# Words are deduplicated within each batch before encoding, so larger batches avoid more repeated work.
ENCODE_BATCH_BYTES = 4 * 2**20
# With fewer remaining words than this, one NumPy call per position is slower than looping over each word.
MIN_VECTORIZED_ROWS = 32
CACHE_BITS = 20


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add or replace ``token_ids``, matching the tokenizers library on the full ``text`` with no extra tokens added.

    ``tokenizer`` is the path to the tokenizer file, which is read only on the driver. Special tokens in the text map
    to their ids. Null and empty texts produce no ids, and invalid UTF-8 is treated as U+FFFD. All rows and other
    columns are preserved, including duplicates and nulls, so empty input produces empty output.
    """
    create_encoder = encoder_factory(docs.sparkSession, tokenizer)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = create_encoder()
        for texts in rebatch(batches, ENCODE_BATCH_BYTES):
            yield encoder.encode(RaggedArray.of_bytes(texts)).to_lists()

    return docs.withColumn(
        "token_ids", F.arrow_udf(encode_texts, "array<int>")(F.make_valid_utf8("text"))
    )


def decode(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    All rows are preserved, so empty input produces empty output.
    """
    token_bytes = RaggedArray.of_bytes(
        pa.array(load_vocabulary(tokenizer).spellings, pa.binary())
    )

    def decode_batch(column: pa.Array) -> pa.Array:
        ids = RaggedArray.of_lists(column)
        ids = ids.keep((ids.values >= 0) & (ids.values < len(token_bytes)))
        decoded = token_bytes.take(ids.values.astype(np.int64))
        texts = RaggedArray(decoded.values, decoded.offsets[ids.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    return rows.withColumn(
        "decoded_text", batched_udf(decode_batch, "string", 2**17)("token_ids")
    )


def encoder_factory(
    spark: SparkSession, tokenizer: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary and return a factory that tasks call to create an encoder.

    The broadcast size is bounded by the size of the tokenizer file.
    """
    broadcast_vocab = spark.sparkContext.broadcast(vars(load_vocabulary(tokenizer)))
    return lambda: Encoder(Vocabulary(**broadcast_vocab.value))


class Encoder:
    """Encodes batches of texts, caching automaton transitions and compatibility checks across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._splitter = PreTokenizer()
        self._step = _VectorizedCache(vocabulary.step)
        self._compatible = _VectorizedCache(vocabulary.compatible)
        self._longest = np.array(vocabulary.longest, np.int64)
        self._shorter = np.array(vocabulary.shorter, np.int64)
        self._sizes = np.fromiter(map(len, vocabulary.spellings), np.int64)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        data = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        matches = [
            match
            for span in zip(offsets, offsets[1:])
            for match in self._special.finditer(data, *span)
        ]
        starts, ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        is_boundary = self._splitter.cuts(
            texts.values, np.concatenate((texts.offsets, starts, ends))
        )
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False

        words = RaggedArray(texts.values, np.flatnonzero(is_boundary))
        encoded = words.to_binary().dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        unique_words = RaggedArray.of_bytes(encoded.dictionary)
        last_tokens = self._last_tokens(unique_words)
        special_ends = (
            unique_words.offsets[word_ids[np.searchsorted(words.offsets, starts)] + 1]
            - 1
        )
        last_tokens[special_ends] = [
            self._vocabulary.special[match[0]] for match in matches
        ]

        ids = self._follow_back(RaggedArray(last_tokens, unique_words.offsets)).take(
            word_ids
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def _last_tokens(self, words: RaggedArray) -> np.ndarray:
        """Return the last token of the word prefix ending at each byte, vectorized across words."""
        last_tokens = np.empty(len(words.values), np.int32)
        positions = words.offsets[:-1]
        ends = words.offsets[1:]
        states = np.zeros(len(words), np.int64)
        prefix_len = 1
        while len(positions) >= MIN_VECTORIZED_ROWS:
            states = self._step(states, words.values[positions])
            pending, tokens = positions, self._longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                sizes = self._sizes[tokens]
                to_check = np.flatnonzero(sizes < prefix_len)
                pending = pending[to_check]
                tokens = tokens[to_check]
                incompatible = np.flatnonzero(
                    self._compatible(last_tokens[pending - sizes[to_check]], tokens)
                    == 0
                )
                pending = pending[incompatible]
                tokens = self._shorter[tokens[incompatible]]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            prefix_len = prefix_len + 1

        for pos, end, state in zip(positions.tolist(), ends.tolist(), states.tolist()):
            start = pos - prefix_len + 1
            last_tokens[start:end] = self._finish_word(
                last_tokens[start:pos].tolist(), state, words.values[pos:end].tobytes()
            )
        return last_tokens

    def _finish_word(
        self, last_tokens: list[int], state: int, remaining_bytes: bytes
    ) -> list[int]:
        vocabulary = self._vocabulary
        compatible = lru_cache(maxsize=2**16)(vocabulary.compatible)
        for byte in remaining_bytes:
            state = vocabulary.step(state, byte)
            token = vocabulary.longest[state]
            while (size := len(vocabulary.spellings[token])) <= len(
                last_tokens
            ) and not compatible(last_tokens[-size], token):
                token = vocabulary.shorter[token]
            last_tokens.append(token)
        return last_tokens

    def _follow_back(self, last_tokens: RaggedArray) -> RaggedArray:
        """Recover each word's token sequence by backtracking from its end to its start."""
        visited = np.zeros(len(last_tokens.values), bool)
        starts = last_tokens.offsets[:-1]
        positions = last_tokens.offsets[1:] - 1
        while len(positions):
            visited[positions] = True
            positions = positions - self._sizes[last_tokens.values[positions]]
            active = positions >= starts
            starts = starts[active]
            positions = positions[active]
        return last_tokens.keep(visited)


class _VectorizedCache:
    """Applies a function of two small integers element-wise to arrays, memoizing results in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._keys = np.full(2**CACHE_BITS, -1)
        self._values = np.zeros(2**CACHE_BITS, np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - CACHE_BITS).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            keys, slots = keys[misses], slots[misses]
            encoded_keys = pa.array(keys).dictionary_encode()
            arguments = (
                part.tolist()
                for part in np.divmod(encoded_keys.dictionary.to_numpy(), 2**32)
            )
            values[misses] = np.fromiter(map(self._function, *arguments), np.int32)[
                encoded_keys.indices.to_numpy()
            ]
            self._keys[slots] = keys
            stored = self._keys[slots] == keys
            self._values[slots[stored]] = values[misses[stored]]
        return values
