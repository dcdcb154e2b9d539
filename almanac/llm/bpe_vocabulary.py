"""Byte-level BPE vocabulary with the lookup tables needed for dynamic-programming encoding."""

from __future__ import annotations

import json
import os
from array import array
from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
NONE = -1

# Bytes that map to themselves in a tokenizer file. All other bytes map, in order, to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass
class Vocabulary:
    """BPE tokens, their merge rules, and an Aho-Corasick automaton for finding the tokens that end a string.

    The automaton's states are token prefixes. After consuming a string, the current state is the longest token
    prefix that is a suffix of that string (Aho and Corasick, 1975).
    """

    spellings: list[bytes]
    special: dict[bytes, int]
    # Indexed by token: the rank and operands of the merge that produces it, and its longest proper suffix token.
    rank: array
    left: array
    right: array
    shorter: array
    # Keyed by ``left << 32 | right``.
    merge_ranks: dict[int, int] = field(default_factory=dict)
    # Keyed by ``state << 8 | byte``.
    edges: dict[int, int] = field(default_factory=dict)
    # Indexed by state: the failure link (longest proper suffix that is a state) and the longest suffix token.
    fallback: array = field(default_factory=lambda: array("i", [0]))
    longest: array = field(default_factory=lambda: array("i", [NONE]))

    def step(self, state: int, byte: int) -> int:
        """Return the next state after consuming ``byte``."""
        while (next_state := self.edges.get(state << 8 | byte)) is None:
            state = self.fallback[state]
        return next_state

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as exactly those two tokens.

        Merges at the token boundary are undone in reverse order. The tokens are incompatible if, at any point, the
        pair spanning the boundary would have merged before the merge just undone. Rank ties go to the leftmost pair.
        """
        rank = self.rank
        merge_ranks = self.merge_ranks
        rank_limit = 2**31
        while merge_ranks.get(left << 32 | right, rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self.right[left]
            elif rank[right] != NONE:
                rank_limit = rank[right] + 1
                right = self.left[right]
            else:
                return True
        return False


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in the tokenizers library's format, defaulting to the one in ``$TOKENIZER_DIR``."""
    return _read(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


@lru_cache(maxsize=2)
def _read(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_tokenizer_config(config, path)
    token_ids = config["model"]["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    bytes_by_id = {
        token: text.translate(to_latin).encode("latin-1", "replace")
        for text, token in token_ids.items()
    }
    bytes_by_id |= {token: text for text, token in special_tokens.items()}
    token_bytes = [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)]
    vocabulary = Vocabulary(
        token_bytes,
        special_tokens,
        *(array("i", [NONE] * len(token_bytes)) for _ in range(4)),
    )

    reachable = {token for text, token in token_ids.items() if len(text) == 1}
    if len(reachable) != 256:
        raise ValueError(f"{path} lacks tokens for some bytes")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    merge_operands = set()
    for rank, (first, second) in enumerate(merges):
        left, right, token = (
            token_ids[first],
            token_ids[second],
            token_ids[first + second],
        )
        # Skip merges that can never apply because their operands are never adjacent.
        if (
            left in reachable
            and right in reachable
            and vocabulary.compatible(left, right)
        ):
            if token in merge_operands:
                raise ValueError(f"{path} merges {first + second!r} before it makes it")
            vocabulary.rank[token], vocabulary.left[token], vocabulary.right[token] = (
                rank,
                left,
                right,
            )
            vocabulary.merge_ranks[left << 32 | right] = rank
            reachable.add(token)
        merge_operands |= {left, right}
    _build_automaton(vocabulary, sorted(reachable))
    return vocabulary


def _validate_tokenizer_config(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _build_automaton(vocabulary: Vocabulary, tokens: list[int]) -> None:
    edges = vocabulary.edges
    fallback = vocabulary.fallback
    longest = vocabulary.longest
    children: list[list[tuple[int, int]]] = [[]]
    for token in tokens:
        state = 0
        for byte in vocabulary.spellings[token]:
            if state << 8 | byte not in edges:
                edges[state << 8 | byte] = len(children)
                children[state].append((byte, len(children)))
                children.append([])
                fallback.append(0)
                longest.append(NONE)
            state = edges[state << 8 | byte]
        longest[state] = token

    queue = deque(child for _, child in children[0])
    while queue:
        state = queue.popleft()
        for byte, child in children[state]:
            fallback[child] = vocabulary.step(fallback[state], byte)
            if longest[child] == NONE:
                longest[child] = longest[fallback[child]]
            else:
                vocabulary.shorter[longest[child]] = longest[fallback[child]]
            queue.append(child)
