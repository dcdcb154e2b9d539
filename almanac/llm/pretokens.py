r"""Pre-tokenization for byte-level BPE: split texts into the pre-tokens within which merges apply.

The splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
but are computed for a whole batch at once from the classes of adjacent characters.
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from almanac.llm.arrays import LOW_BYTE_MASKS, sliding_uint64_view

UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class PreTokenizer:
    """Vectorized pre-tokenizer. Takes character classes from the tokenizers library to match its Unicode version."""

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self._ascii = (
            self._classes_of(np.arange(128)).tobytes().ljust(256, bytes([UNKNOWN]))
        )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts in valid UTF-8, plus the end. ``text_offsets`` delimits the texts."""
        is_text_boundary = np.zeros(len(data) + 3, bool)
        is_text_boundary[text_offsets] = True
        same_text = ~is_text_boundary[1 : len(data)]
        classes = self._byte_classes(data)
        is_split = is_text_boundary[: len(data) + 1].copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # The last whitespace character before other text is its own pre-token, except a space, which joins that text.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & same_text
        )
        is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_split[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        lookahead = sliding_uint64_view(data)[apostrophes]
        for contraction in CONTRACTIONS:
            matches = apostrophes[
                lookahead & LOW_BYTE_MASKS[len(contraction)]
                == int.from_bytes(contraction, "little")
            ]
            matches = matches[
                ~is_text_boundary[matches + 1]
                & ~is_text_boundary[matches + len(contraction) - 1]
            ]
            is_split[matches + 1], is_split[matches + len(contraction)] = False, True
        return is_split

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._classes_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in set(
            code_points[self._classes[code_points] == UNKNOWN].tolist()
        ):
            probes = ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
            matches = (
                char_class
                for char_class, probe in probes
                if len(self._library.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, SPACE)
        return self._classes[code_points]
