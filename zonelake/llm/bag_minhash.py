"""BagMinHash signatures, whose per-slot collision probability is the weighted Jaccard similarity.

Each text is represented as a bag (multiset) of word shingles weighted by frequency. Every shingle
has one Poisson process per unit of weight, seeded only by the shingle. Each point is assigned to a
random slot, and each slot keeps its earliest point. The unit processes form a hierarchy: a weight
range is a single process that is bisected only while it has an early enough point, so the work per
text does not grow with the weights (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets").
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from zonelake.llm.batches import lengths_to_offsets, ranges, mark_run_starts, splitmix64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_POLYNOMIAL_BASE = np.uint64(0x100000001B3)


class Multisets(NamedTuple):
    """Bags in CSR layout: bag i's sorted ``elements`` and their ``weights`` start at ``offsets[i]``."""

    offsets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def total_weights(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.weights)[self.offsets])


class MultisetIntersections:
    """Compute exact multiset intersection sizes within blocks of consecutive bags.

    Each element occurrence shared by at least two bags in a block maps to one bit in that block's
    bitmaps, so comparing two near-duplicates takes only a few machine words.
    """

    def __init__(self, bags: Multisets, block_starts: np.ndarray):
        block_ids = block_starts.cumsum() - 1
        bag_ids = np.repeat(np.arange(len(block_ids)), bags.total_weights())
        occurrence_indices = ranges(np.zeros_like(bags.weights), bags.weights)
        occurrence_hashes = splitmix64(
            np.repeat(bags.elements, bags.weights), occurrence_indices
        )
        order = np.lexsort((occurrence_hashes, block_ids[bag_ids]))
        bag_ids = bag_ids[order]
        occurrence_hashes = occurrence_hashes[order]

        is_first = mark_run_starts(block_ids[bag_ids], occurrence_hashes)
        is_shared = ~(is_first & np.append(is_first[1:], True))
        bag_ids = bag_ids[is_shared]
        is_first = is_first[is_shared]
        n_bits = np.bincount(block_ids[bag_ids[is_first]], minlength=block_ids[-1] + 1)
        bit_indices = (
            is_first.cumsum() - 1 - lengths_to_offsets(n_bits)[block_ids[bag_ids]]
        )

        self._n_words = n_bits[block_ids] // 64 + 1
        self._starts = lengths_to_offsets(self._n_words)
        self._words = np.zeros(self._starts[-1], np.uint64)
        bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
        np.add.at(self._words, self._starts[bag_ids] + bit_indices // 64, bit_masks)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_words = self._n_words[left]
        left_words, right_words = (
            self._words[ranges(self._starts[bag_ids], n_words)]
            for bag_ids in (left, right)
        )
        return np.diff(
            lengths_to_offsets(np.bitwise_count(left_words & right_words))[
                lengths_to_offsets(n_words)
            ]
        )


def build_shingle_multisets(texts: pa.Array, shingle_words: int) -> Multisets:
    """Hash each text's lowercased word shingles. A text shorter than a shingle yields one."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    words = word_lists.flatten().filter(is_word).dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    n_words = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
    )

    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    starts = lengths_to_offsets(n_shingles + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], n_words)] = word_hashes[words.indices.to_numpy()]
    window_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        window_hashes *= _POLYNOMIAL_BASE
        window_hashes += padded[position : position + len(window_hashes)]

    shingles = window_hashes[ranges(starts[:-1], n_shingles)]
    bounds = lengths_to_offsets(n_shingles)
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    is_run_start = mark_run_starts(shingles)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Multisets(
        run_starts.searchsorted(bounds),
        shingles[run_starts],
        np.diff(run_starts, append=bounds[-1]),
    )


def compute_signatures(bags: Multisets, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` 32-bit values per bag. Bags must be non-empty.

    Points are sampled up to a time horizon by which nearly every bag has filled all its slots, so
    later points cannot change its signature. For the rest, the horizon doubles until they are full.
    """
    horizons = n_slots * (np.log(n_slots) + 3) / bags.total_weights()
    slot_minima = np.full((len(horizons), n_slots), _EMPTY_SLOT)
    pending_ids = np.arange(len(horizons))
    while len(pending_ids):
        _sample_points(
            _split_to_unit_processes(
                _create_root_processes(bags, pending_ids), horizons
            ),
            horizons,
            slot_minima,
        )
        pending_ids = np.flatnonzero((slot_minima == _EMPTY_SLOT).any(axis=1))
        horizons *= 2
    return slot_minima.astype(np.uint32)


class _Processes(NamedTuple):
    """Poisson processes over ``width`` weight units, of which the lowest ``held`` are in the bag."""

    bag: np.ndarray
    held: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    first_point: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        return self._make(column[mask] for column in self)

    def due(self, horizons: np.ndarray) -> "_Processes":
        return self.where((self.held > 0) & (self.first_point <= horizons[self.bag]))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _create_root_processes(bags: Multisets, selected_ids: np.ndarray) -> _Processes:
    """Create processes for the ranges (0, 1], (1, 2], (2, 4], ... up to each element's weight."""
    sizes = np.diff(bags.offsets)[selected_ids]
    indices = ranges(bags.offsets[selected_ids], sizes)
    bag_ids = np.repeat(selected_ids, sizes)
    low = 0
    roots = []
    while len(indices):
        width = np.full(len(indices), max(low, 1))
        remaining_weight = bags.weights[indices] - low
        seed = splitmix64(bags.elements[indices], low)
        roots.append(
            _Processes(
                bag_ids, remaining_weight, width, seed, _to_exponential(seed) / width
            )
        )
        indices = indices[remaining_weight > width]
        bag_ids = bag_ids[remaining_weight > width]
        low = max(2 * low, 1)
    return _concat_processes(roots)


def _split_to_unit_processes(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Bisect processes to unit width. One half inherits the first point; the other starts later."""
    unit_processes = []
    while True:
        processes = processes.due(horizons)
        unit_processes.append(processes.where(processes.width == 1))
        bag_ids, remaining_weight, width, seed, first_point = processes.where(
            processes.width > 1
        )
        if not len(bag_ids):
            return _concat_processes(unit_processes)
        half = width // 2
        in_lower = splitmix64(seed, 0) % 2 == 0
        next_point = first_point + _to_exponential(splitmix64(seed, 1)) / half
        lower = (
            bag_ids,
            remaining_weight,
            half,
            splitmix64(seed, 2),
            np.where(in_lower, first_point, next_point),
        )
        upper = (
            bag_ids,
            remaining_weight - half,
            half,
            splitmix64(seed, 3),
            np.where(in_lower, next_point, first_point),
        )
        processes = _concat_processes([lower, upper])


def _sample_points(
    unit_processes: _Processes, horizons: np.ndarray, slot_minima: np.ndarray
) -> None:
    """Sample active processes in batches of doubling size and update ``slot_minima`` in place.

    A slot stores the time in its upper 32 bits, so the minimum is the earliest point. The lower 32
    bits hold a hash that identifies the point and becomes the signature value.
    """
    n_slots = slot_minima.shape[1]
    bag_ids = unit_processes.bag
    seed = unit_processes.seed
    next_point = unit_processes.first_point
    n_sampled = 0
    while len(bag_ids):
        sample_indices = np.arange(n_sampled, max(2 * n_sampled, 1), dtype=np.uint64)
        hashes = splitmix64(seed, sample_indices[:, None])
        times = np.vstack([next_point, _to_exponential(splitmix64(hashes))]).cumsum(
            axis=0
        )
        slots = ((hashes >> np.uint64(32)) * np.uint64(n_slots) >> np.uint64(32)).view(
            np.int64
        )
        time_bits = times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64)
        points = time_bits << np.uint64(32) | hashes.astype(np.uint32)
        np.minimum.at(
            slot_minima.reshape(-1), (bag_ids * n_slots + slots).ravel(), points.ravel()
        )
        is_active = times[-1] <= horizons[bag_ids]
        bag_ids = bag_ids[is_active]
        seed = seed[is_active]
        next_point = times[-1][is_active]
        n_sampled += len(sample_indices)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
