"""Batch embedding of a text column into unit vectors with a user-supplied encoder."""

import hashlib
import string
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a list of texts and returns one vector per text, all of the same dimension.
Encoder = Callable[[list[str]], ArrayLike]

_HASH_DIMENSIONS = 256
_SLOTS_PER_WORD = 4

# Tokens with no topical signal: plain numbers and common English stop words.
_STOP_WORD_PATTERN = r"^(-?[0-9.]*|a|an|and|any|are|did|do|for|from|had|how|in|is|of|on|that|the|to|we|what|which)$"


def hashed_words(texts: list[str]) -> np.ndarray:
    """Encode word counts into 256 dimensions using signed feature hashing.

    This is the offline stub encoder. Similarity reflects word overlap only, not semantics.
    """
    lowered = pc.utf8_lower(pa.array(texts, pa.large_string()))
    tokens = pc.utf8_split_whitespace(pc.replace_substring(lowered, ",", " "))
    words = pc.utf8_trim(tokens.flatten(), string.punctuation).dictionary_encode()
    is_content_word = pc.invert(
        pc.match_substring_regex(words.dictionary, _STOP_WORD_PATTERN)
    )

    digests = np.zeros((len(words.dictionary), 2 * _SLOTS_PER_WORD), np.uint8)
    for index in np.flatnonzero(is_content_word):
        word = words.dictionary[index].as_buffer()
        digests[index] = bytearray(
            hashlib.blake2b(word, digest_size=digests.shape[1]).digest()
        )

    positions = np.flatnonzero(is_content_word.take(words.indices))
    slots, signs = np.hsplit(digests[words.indices.to_numpy()[positions]], 2)
    bins = (
        pc.list_parent_indices(tokens).to_numpy()[positions, None] * _HASH_DIMENSIONS
        + slots
    )
    weights = np.where(signs & 1, 1.0, -1.0)
    counts = np.bincount(bins.ravel(), weights.ravel(), len(texts) * _HASH_DIMENSIONS)
    return counts.reshape(len(texts), _HASH_DIMENSIONS)


def unit_vectors(encoder: Encoder, texts: pa.Array) -> pa.Array:
    """Return L2-normalized embeddings. Zero vectors all map to the same unit vector."""
    if len(texts) == 0:
        return pa.array([], pa.list_(pa.float32()))
    vectors = np.array(encoder(texts.fill_null("").to_pylist()), dtype=np.float64)
    if (
        vectors.ndim != 2
        or len(vectors) != len(texts)
        or not np.isfinite(vectors).all()
    ):
        raise ValueError(
            "The encoder must return one vector of finite values per text."
        )
    vectors[~vectors.any(axis=1)] = 1.0
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.astype(np.float32).ravel())


def embed_text(text: Column | str, encoder: Encoder = hashed_words) -> Column:
    """Embed each row's text as an L2-normalized ``array<float>``."""

    def encode(texts: pa.Array) -> pa.Array:
        return unit_vectors(encoder, texts)

    return arrow_udf(encode, "array<float>")(text)
