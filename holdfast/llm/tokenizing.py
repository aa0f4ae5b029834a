"""Encode batches of texts as token ids, caching results so each distinct word is tokenized once."""

import json
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.arrays import binary_array, string_buffers, lengths_to_offsets

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHE_BYTES = 24 << 20
_PIECES_PER_CALL = 64


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


_IS_SPACE = _build_byte_mask(string.whitespace)
_IS_LETTER = _build_byte_mask(string.ascii_letters)


class TextEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer always splits before a word's leading whitespace, and between a
    letter and punctuation. Texts are pre-split at those boundaries and the token ids of each piece
    are cached. Other tokenizers receive whole texts. Truncation and padding are disabled.

    Each tokenizer a process builds leaks megabytes of memory, even after it is released. Broadcast
    the encoder so that each worker builds it once and reuses it across tasks.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_piece = _is_plain_byte_level(settings)

        # Added tokens are matched before pre-tokenization, so never split inside or next to one.
        added_tokens = [token["content"] for token in settings["added_tokens"]]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = False
        self._is_mark = _build_byte_mask(
            set(string.punctuation).difference(*added_tokens)
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = pc.fill_null(texts, "")
        if not self._by_piece:
            return self._encode_each(texts)
        data, bounds = string_buffers(texts)
        is_split = self._safe_cuts(data)
        # A text's trailing whitespace is not leading whitespace for the next text's first word.
        is_split[bounds[1:] - 1] = False
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        pieces = binary_array(data, splits).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)[pieces.indices.to_numpy()]
        ids = pa.LargeListArray.from_arrays(self._offsets, self._ids).take(
            cache_indices
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, bounds)],
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets ``0..len(data)`` where the tokenizer always splits."""
        candidates = 1 + np.flatnonzero(data[1:-1] < ord("A"))
        is_leading_space = (
            _IS_SPACE[data[candidates]] & self._opens_word[data[candidates + 1]]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = (
            is_leading_space
            | self._is_mark[data[candidates]] & _IS_LETTER[data[candidates - 1]]
        )
        return is_split

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if self._pieces.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.fill_null(pc.index_in(self._pieces, pieces), -1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        if len(misses):
            ids, offsets = self._encode_pieces(misses)
            self._pieces = pa.concat_arrays([self._pieces, misses])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, concatenating where safe and recovering offsets from token byte lengths."""
        data, bounds = string_buffers(pieces)
        can_merge = (np.diff(bounds) > 1) & self._safe_cuts(data)[bounds[:-1]]
        can_merge[::_PIECES_PER_CALL] = False
        concatenated = binary_array(data, bounds[np.append(~can_merge, True)]).cast(
            pa.string()
        )
        ids, _ = self._encode_each(concatenated)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for text in texts.to_pylist():
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets)


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in settings["added_tokens"]
        )
    )
