"""Tokenize texts on a set of ASCII separators, tracking the byte offsets of each term."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import binary_array, string_buffers, lengths_to_offsets
from holdfast.llm.words import Words


class TokenizedTexts(NamedTuple):
    """The ``words`` of a batch of texts, with ASCII letters lowercased.

    ``data`` holds the concatenated UTF-8 texts and ``bounds`` their byte offsets. Word ``i`` is
    ``data[starts[i]:ends[i]]``.
    """

    words: Words
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> Self:
        """Split texts into non-empty words on the ASCII ``separators``. Null texts have no words."""
        data, bounds = string_buffers(pc.ascii_lower(pc.fill_null(texts, "")))
        in_word = ~_byte_membership_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = encoded.dictionary.view(pa.string())
        codes = encoded.indices.to_numpy()
        words = Words(vocabulary, codes, np.searchsorted(starts, bounds))
        return cls(words, data, bounds, starts, ends)

    def follows(self, breaks: bytes = b"") -> np.ndarray:
        """Flag words that follow another word in the same text with no ``breaks`` in between."""
        has_prev = np.ones(len(self.starts) + 1, bool)
        has_prev[self.words.offsets] = False
        has_prev[
            np.searchsorted(
                self.starts, np.flatnonzero(_byte_membership_mask(self.data, breaks))
            )
        ] = False
        return has_prev[:-1]

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data >> 6 == 0b10), byte_offsets
        )


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
