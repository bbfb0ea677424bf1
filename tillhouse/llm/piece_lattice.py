"""Sample segmentations from a SentencePiece lattice.

Uses forward-filtering backward-sampling (Kudo, "Subword Regularization", 2018). The forward pass
sums the weights of all segmentations up to each position, and the backward pass samples pieces in
proportion to those weights. Pieces never cross word boundaries, so the forward pass runs once per
distinct word in a batch, while each occurrence is sampled independently.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import arrays

# SentencePiece's space marker. A literal U+2581 in the input has no piece and uses byte fallback.
_SPACE_MARK = "\u2581"
_DEAD_END, _ROOT = 0, 1


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> "Vocabulary":
    """Return the vocabulary for a serialized model, cached per process and shared across tasks."""
    return Vocabulary(model)


class Vocabulary:
    """A model's pieces as bytes, with their log-probabilities and a lookup trie.

    Unigram models store log-probabilities directly. BPE models store only merge ranks, so their
    log-probabilities are estimated with Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback.")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = pieces | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._spellings = pa.array(map(id_to_bytes.get, ids), pa.large_binary())
        self.sizes = np.diff(arrays.flatten_texts(self._spellings)[1])

        scores = np.array(processor.get_score(list(pieces)))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[list(pieces)] = scores

        nodes = {b"": _ROOT}
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for piece in pieces.values():
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        self.children = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                self.children[nodes[prefix[:-1]], prefix[-1]] = node
            if len(prefix) > 1:
                self.joined[prefix[-2], prefix[-1]] = True
        self.piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces.values()]] = list(pieces)

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each list of ids to text, skipping control, null and unknown ids."""
        ids, offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        data, piece_offsets = arrays.flatten_texts(self._spellings.take(valid_ids))
        text_bytes = arrays.to_binary_array(data, piece_offsets[offsets]).to_numpy(
            False
        )
        return [
            text.removeprefix(b" ").decode(errors="replace") if is_valid else None
            for text, is_valid in zip(text_bytes, id_lists.is_valid().to_numpy(False))
        ]

    def sample(
        self, texts: pa.Array, seeds: np.ndarray, alpha: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one segmentation per text and return the piece ids and per-text offsets.

        Segmentations are weighted by ``probability ** alpha``. Each random value is a hash of only
        the text's seed and a position within the text, so sampling is deterministic.
        """
        data, offsets = arrays.flatten_texts(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + arrays.lengths_to_offsets(is_nonempty)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        lattice = _Lattice(self, *arrays.flatten_texts(words.dictionary), alpha)

        rng_states = (
            arrays.mix64(seeds.view(np.uint64))
            - offsets[:-1].view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        word_counts = np.diff(np.searchsorted(word_offsets, offsets))
        piece_by_end = lattice.draw(
            words.indices.to_numpy(), word_offsets, np.repeat(rng_states, word_counts)
        )
        ends = np.flatnonzero(piece_by_end >= 0)
        return piece_by_end[ends], np.searchsorted(ends, offsets)


class _Lattice:
    """Segmentation lattice for a batch of words, with each piece's probability given its end node.

    There is one node after each byte. Nodes are ordered by depth (distance from the start of the
    word), so the forward pass is vectorized across all words at each depth.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        lengths = np.diff(offsets)
        depths = arrays.concat_ranges(np.zeros_like(lengths), lengths)
        sort_keys = depths.astype(np.min_scalar_type(lengths.max(initial=0)))
        order = np.argsort(sort_keys, stable=True)
        node_after = np.empty(len(data), np.int64)
        node_after[order] = np.arange(len(data))
        # All words share a single start node with index -1.
        node_before = np.where(depths == 0, -1, np.roll(node_after, 1))
        self._last_nodes = node_after[offsets[1:] - 1]
        self._sizes = vocabulary.sizes

        matches = _find_piece_matches(
            vocabulary, data, np.repeat(lengths, lengths) - depths
        )
        targets = [node_after[starts + (size - 1)] for size, starts, _ in matches]
        self._first_edges = arrays.lengths_to_offsets(
            np.bincount(np.concatenate(targets))
        )
        self._sources = np.empty(self._first_edges[-1], np.int64)
        self._pieces = np.empty(self._first_edges[-1], np.int32)
        next_free_edge = self._first_edges[:-1].copy()
        for (_, starts, piece_ids), nodes in zip(matches, targets):
            edges = next_free_edge[nodes]
            next_free_edge[nodes] = edges + 1
            self._sources[edges], self._pieces[edges] = node_before[starts], piece_ids

        log_weights = alpha * vocabulary.log_probabilities[self._pieces]
        forward_scores = np.zeros(len(data) + 1)
        for low, high in pairwise(
            arrays.lengths_to_offsets(np.bincount(depths)).tolist()
        ):
            edges = slice(self._first_edges[low], self._first_edges[high])
            log_weights[edges] += forward_scores[self._sources[edges]]
            edge_offsets = self._first_edges[low:high] - edges.start
            forward_scores[low:high] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets
            )
        self._chances = np.exp(
            log_weights - np.repeat(forward_scores[:-1], np.diff(self._first_edges))
        )
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chances[self._first_edges[1:] - 1] = np.inf

    def draw(
        self, word_ids: np.ndarray, word_offsets: np.ndarray, rng_states: np.ndarray
    ) -> np.ndarray:
        """Backward-sample each word occurrence; return the piece id ending at each byte, or -1."""
        piece_by_end = np.full(word_offsets[-1], -1, np.int32)
        nodes = self._last_nodes[word_ids]
        positions = word_offsets[1:] - 1
        while len(nodes):
            draws = (
                arrays.mix64(
                    rng_states + positions.view(np.uint64) * arrays.GOLDEN_GAMMA
                )
                >> 11
            ) * 2.0**-53
            edges = self._first_edges[nodes]
            draws -= self._chances[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] = residual = (
                    draws[pending] - self._chances[edges[pending]]
                )
                pending = pending[residual >= 0]
            piece_by_end[positions] = piece_ids = self._pieces[edges]
            nodes = self._sources[edges]
            positions = positions - self._sizes[piece_ids]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            positions = positions[active]
            rng_states = rng_states[active]
        return piece_by_end


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return matches as ``(size, starts, piece_ids)`` tuples, longest first.

    ``remaining_bytes`` limits the size of a match at each start position.
    """
    is_char_start = np.append((data & 0xC0) != 0x80, True)
    char_index = np.cumsum(is_char_start)
    has_piece = np.zeros(len(data), bool)
    matches = []
    starts = np.arange(len(data))
    nodes = np.full(len(data), _ROOT)
    size = 0
    while len(starts):
        nodes = (
            vocabulary.children.ravel()
            .take(nodes << 8 | data[starts + size])
            .astype(np.int64)
        )
        size += 1
        piece_ids = vocabulary.piece_at[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((size, starts[matched], piece_ids[matched]))
        if size <= 4:
            char_starts = starts[matched]
            char_starts = char_starts[
                char_index[char_starts] == char_index[char_starts + (size - 1)]
            ]
            has_piece[char_starts[:, None] + np.arange(size)] = True
        active = np.flatnonzero((nodes != _DEAD_END) & (remaining_bytes[starts] > size))
        starts, nodes = starts[active], nodes[active]
    # Every node needs an incoming edge, so add byte fallbacks. Those inside a character that has
    # its own piece are dead ends.
    fallback_starts = np.flatnonzero(~(has_piece & is_char_start[1:]))
    return [
        *reversed(matches),
        (1, fallback_starts, vocabulary.byte_ids[data[fallback_starts]]),
    ]
