"""Encode texts with the ``tokenizers`` library, caching token ids per word.

Byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries.
Texts are therefore split into fragments where that regex is guaranteed to split, and only cache
misses are sent to the library. The token ids are identical to the library's own output.
"""

import json
import os
from array import array
from functools import lru_cache
from itertools import batched, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm import arrays

_MAX_REMEMBERED_FRAGMENTS = 1_500_000
_MAX_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_SIZE = 512

# Byte classes. Every non-ASCII whitespace character starts with one of the ambiguous bytes.
_ALPHANUMERIC, _SYMBOL, _NON_ASCII, _WHITE, _DOUBTFUL = range(5)
_AMBIGUOUS_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def _classify_byte(byte: bytes) -> int:
    if byte in _AMBIGUOUS_BYTES:
        return _DOUBTFUL
    if not byte.isascii():
        return _NON_ASCII
    return _WHITE if byte.isspace() else _ALPHANUMERIC if byte.isalnum() else _SYMBOL


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder for a tokenizer JSON definition, so tasks share its cache."""
    return Encoder(definition)


class Encoder:
    """A tokenizer with a bounded cache of encoded fragments.

    Any tokenizer type is supported, but texts are only split for plain byte-level BPE.
    """

    def __init__(self, definition: str):
        # A task has one core, and the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        self._places: dict[bytes, int] = {}
        self._remembered_bytes = 0
        self._ids = array("i")
        self._bounds = array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return untruncated token ids and per-text offsets, without adding special tokens.

        Null texts are treated as empty.
        """
        data, byte_offsets = arrays.flatten_texts(texts)
        split_offsets = self._cuts(data, byte_offsets)
        fragments = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary.to_numpy(False)).take(
            fragments.indices
        )
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_offsets, byte_offsets)
        ].astype(np.int64)
        return encoded.values.to_numpy(), offsets

    def _cuts(self, data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before a word (and its leading space) and its trailing symbols."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            current_class = byte_classes[:-1]
            next_class = byte_classes[1:]
            is_split[:-2] = precedes_word = (current_class == _WHITE) & (
                next_class < _WHITE
            )
            is_split[1:-1] |= precedes_word & (data[:-1] != ord(" "))
            is_split[1:-1] |= (current_class == _ALPHANUMERIC) & (next_class == _SYMBOL)
            texts = arrays.to_binary_array(data, byte_offsets)
            for token in self._added_tokens:
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split[
                        byte_offsets[text_index] : byte_offsets[text_index + 1]
                    ] = False
        is_split[byte_offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, fragments: np.ndarray) -> pa.Array:
        """Look up the token ids of distinct fragments, encoding and caching any misses."""
        self._make_room()
        indices = np.fromiter(
            map(self._places.get, fragments, repeat(-1)), np.int64, len(fragments)
        )
        cache_misses = fragments[indices < 0].tolist()
        indices[indices < 0] = len(self._places) + np.arange(len(cache_misses))
        for batch in batched(cache_misses, _ENCODE_BATCH_SIZE):
            strings = [fragment.decode(errors="replace") for fragment in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            ):
                self._ids.fromlist(encoding.ids)
                self._bounds.append(len(self._ids))
            self._places.update(zip(batch, count(len(self._places))))
            self._remembered_bytes += sum(map(len, batch))

        offsets = np.frombuffer(self._bounds, np.int64)
        starts = offsets[indices]
        lengths = offsets[indices + 1] - offsets[indices]
        token_ids = np.frombuffer(self._ids, np.int32)[
            arrays.concat_ranges(starts, lengths)
        ]
        return arrays.to_list_array(token_ids, arrays.lengths_to_offsets(lengths))

    def _make_room(self) -> None:
        """Trim the cache to its limits, evicting newest first since frequent words appear early."""
        while (
            len(self._places) > _MAX_REMEMBERED_FRAGMENTS
            or self._remembered_bytes > _MAX_CACHE_BYTES
        ):
            self._remembered_bytes -= len(self._places.popitem()[0])
        del self._bounds[len(self._places) + 1 :]
        del self._ids[self._bounds[-1] :]
