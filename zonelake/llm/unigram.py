"""Viterbi segmentation of many words under a unigram model, scoring each shared prefix once.

The trie is stored in arrays with nodes ordered by depth. A node's score depends only on its
ancestors, so a whole level can be scored in one vectorized step.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonelake.llm.batches import lengths_to_offsets, ranges, mark_run_starts

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

ROOT = 0

_BLOCK_NODES = 1 << 13
_CODE_POINT_BITS = 21
# The smallest code points that take one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)


class WordTrie:
    """A prefix trie of ``words``, with nodes numbered in level order. Words must be non-empty.

    ``characters`` holds the concatenated words. For each position in it, ``depth`` is the offset
    within the word and ``node`` is the node of the prefix ending there. Node i + 1 first occurs at
    position ``places[i]``, and ``terminals`` holds each word's terminal node, in input order.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        self.characters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.depth = ranges(np.zeros_like(lengths), lengths)

        # In sorted order, a word's new nodes begin at its first mismatch with the previous word.
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        prev_chars = self.characters[np.arange(offsets[-1]) - prev_lengths]
        n_mismatches = lengths_to_offsets(
            (self.depth >= prev_lengths) | (self.characters != prev_chars)
        )
        is_new = n_mismatches[1:] > np.repeat(n_mismatches[offsets[:-1]], lengths)

        downcast_depth = self.depth.astype(np.min_scalar_type(lengths.max(initial=0)))
        level_order = np.argsort(downcast_depth, kind="stable")
        self.places = level_order[is_new[level_order]]
        self.node = np.empty_like(level_order)
        self.node[level_order] = is_new[level_order].cumsum()
        self.terminals = np.empty(len(words), np.int64)
        self.terminals[order] = self.node[offsets[1:] - 1]

    def __len__(self) -> int:
        """Return the number of distinct prefixes."""
        return len(self.places)

    def ancestors(self, positions: np.ndarray, distance: int) -> np.ndarray:
        """Return the ancestors ``distance`` levels above the nodes at ``positions``."""
        ancestor_nodes = self.node.take(positions - distance, mode="clip")
        return np.where(self.depth[positions] >= distance, ancestor_nodes, ROOT)


class Vocabulary:
    """Scored pieces, indexed by suffix so that a backward search can stop at the first mismatch."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        suffixes = {piece[start:] for piece in scores for start in range(len(piece))}
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1]))
        states = {suffix: state for state, suffix in enumerate(["", *suffixes])}
        edges = [
            states[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
            for suffix in suffixes
        ]
        self._edges = np.array(edges, np.int64)
        self._scores = np.array(
            [scores.get(suffix, -np.inf) for suffix in suffixes], np.float64
        )
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def last_pieces(
        self, trie: WordTrie, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the origins, scores and token counts of each prefix's candidate final pieces.

        Each array has one row per prefix in ``positions`` and one column per piece length, longest
        first so that it wins ties. The origin is the node preceding the piece. The score is -inf
        where no piece matches.
        """
        rows = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        matches = []
        while len(rows):
            edges = (
                states << _CODE_POINT_BITS
                | trie.characters[positions[rows] - len(matches)]
            )
            suffix_ids = self._edges.searchsorted(edges)
            is_known = self._edges.take(suffix_ids, mode="clip") == edges
            rows = rows[is_known]
            suffix_ids = suffix_ids[is_known]
            matches.append((rows, self._scores[suffix_ids]))
            can_extend = trie.depth[positions[rows]] >= len(matches)
            rows = rows[can_extend]
            states = suffix_ids[can_extend] + 1

        shape = len(positions), len(matches)
        origins = np.full(shape, ROOT)
        scores = np.full(shape, -np.inf)
        token_counts = np.full(shape, 1)
        for length, (rows, piece_scores) in enumerate(matches, start=1):
            origins[rows, -length] = trie.ancestors(positions[rows], length)
            scores[rows, -length] = piece_scores

        unknown_rows = np.flatnonzero(scores[:, -1] == -np.inf)
        origins[unknown_rows, -1] = trie.ancestors(positions[unknown_rows], 1)
        scores[unknown_rows, -1] = self._unknown_score
        if self._byte_fallback:
            token_counts[unknown_rows, -1] = np.digitize(
                trie.characters[positions[unknown_rows]], _UTF8_STEPS
            )
        return origins, scores, token_counts


def count_tokens_per_word(trie: WordTrie, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in the best segmentation of each word in the trie."""
    forward_scores = np.zeros(len(trie) + 1)
    n_tokens = np.zeros(len(trie) + 1, np.int64)
    for block_start in range(0, len(trie), _BLOCK_NODES):
        positions = trie.places[block_start : block_start + _BLOCK_NODES]
        origins, scores, token_counts = vocabulary.last_pieces(trie, positions)
        level_offsets = [
            *np.flatnonzero(mark_run_starts(trie.depth[positions])).tolist(),
            len(positions),
        ]
        for start, end in zip(level_offsets, level_offsets[1:]):
            candidate_scores = forward_scores[origins[start:end]] + scores[start:end]
            best = np.arange(start, end), candidate_scores.argmax(axis=1)
            nodes = slice(block_start + start + 1, block_start + end + 1)
            origin = origins[best]
            forward_scores[nodes] = forward_scores[origin] + scores[best]
            n_tokens[nodes] = n_tokens[origin] + token_counts[best]
    return n_tokens[trie.terminals]
