"""Pigeonhole signatures for set similarity joins, based on Deng, Li, Wen and Feng (2015).

Sets are grouped into size bands, and each band hash-partitions the shingle universe into segments. If two sets differ
in at most ``H`` elements and one of them allocates a probe budget of ``H + 1`` across its segments, then either a
segment with allocation 1 is identical in both, or a segment with allocation 2 differs by at most one element. Each set
is therefore indexed by its segments and their one-deletion neighbors, and allocates its budget to the shortest posting
lists. This avoids empty segments and boilerplate, and no allocation can cause a false negative.

Each set probes for candidates no larger than itself, in its own band and, if matches are possible, in the band below.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from patronage.llm.blocks import factorize_hashes, hash_to_bucket, mix64
from patronage.llm.texts import positions_within_runs, lengths_to_offsets

# Deletion signatures cost one index entry per element, so only a band's first segments have them and can receive an
# allocation of 2.
_DEEP_SHARE = 4
_MIN_DEEP_SEGMENTS = 16

_MIN_BAND_SIZE = 4
_MAX_SET_SIZE = 1 << 31
_BAND_GROWTH = Fraction(3, 2)


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit hashes stored in one flat array, each sorted in ascending order."""

    elements: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.elements)])
        return np.diff(prefix_sums[lengths_to_offsets(self.sizes)]).view(np.int64)

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return Sets(
            self.elements[
                np.repeat(lengths_to_offsets(self.sizes)[indices], sizes)
                + positions_within_runs(sizes)
            ],
            sizes,
        )

    def distinct(self) -> "Sets":
        """Return the distinct non-empty sets, ordered by fingerprint."""
        _, first_indices = np.unique(self.fingerprints(), return_index=True)
        return self.take(first_indices[self.sizes[first_indices] > 0])


def build_shingle_sets(
    word_hashes: np.ndarray, lengths: np.ndarray, width: int
) -> Sets:
    """Return each document's distinct ``width``-word shingles. Shorter documents yield one, and empty ones none."""
    remaining_words = np.repeat(lengths, lengths) - positions_within_runs(lengths)
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-step] += word_hashes[step:] * (remaining_words[:-step] > step)
    hashes = mix64(
        hashes[remaining_words >= np.repeat(np.minimum(lengths, width), lengths)]
    )
    offsets = lengths_to_offsets(
        np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return Sets(hashes[is_new[:-1]], np.diff(np.cumsum(is_new)[offsets]))


def _compute_band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size, preceded by 0. Sets two or more bands apart cannot be similar."""
    upper_bounds = [0, _MIN_BAND_SIZE]
    while upper_bounds[-1] < _MAX_SET_SIZE:
        upper_bounds.append(ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / threshold)))
    return np.array(upper_bounds)


class Signatures:
    """Segment signatures for non-empty sets. A *visit* is a (set, band) pair; a *slot* is one segment of a visit."""

    def __init__(self, sets: Sets, threshold: Fraction) -> None:
        numerator = threshold.numerator
        denominator = threshold.denominator
        upper_bounds = _compute_band_upper_bounds(threshold)
        bands = np.searchsorted(upper_bounds, sets.sizes)
        lower_band_probers = np.flatnonzero(
            sets.sizes * numerator <= upper_bounds[bands - 1] * denominator
        )
        set_indices = np.concatenate([np.arange(len(bands)), lower_band_probers])
        max_sizes = upper_bounds[np.concatenate([bands, bands[lower_band_probers] - 1])]
        visits = sets.take(set_indices)
        segment_counts = max_sizes * (denominator - numerator) // numerator + 1
        self._points = (visits.sizes + np.minimum(visits.sizes, max_sizes)) * (
            denominator - numerator
        ) // (denominator + numerator) + 1

        self._visit = np.repeat(
            np.arange(len(set_indices), dtype=np.int32), segment_counts
        )
        self._owner, self._at_home = set_indices[self._visit], self._visit < len(bands)
        segment_ids = positions_within_runs(segment_counts)
        self._deep = (
            segment_ids
            < np.maximum(segment_counts // _DEEP_SHARE, _MIN_DEEP_SEGMENTS)[self._visit]
        )
        slots = hash_to_bucket(visits.elements, np.repeat(segment_counts, visits.sizes))
        slots += np.repeat(lengths_to_offsets(segment_counts)[:-1], visits.sizes)
        # A signature is a sum of hashes, so an element can be deleted by subtracting its hash.
        segment_keys = mix64(
            (max_sizes[self._visit].astype(np.uint64) << 32)
            + segment_ids.astype(np.uint64)
        )
        np.add.at(segment_keys, slots, visits.elements)
        deletable = self._deep[slots]
        self._deleted_from = slots[deletable]
        deletion_keys = segment_keys[self._deleted_from] - visits.elements[deletable]
        self.keys, key_indices = factorize_hashes(
            np.concatenate([segment_keys, deletion_keys])
        )
        self._whole, self._deleted = np.split(key_indices, [len(segment_keys)])

    def tallies(self) -> np.ndarray:
        """Return three counts per key: indexed segments, indexed deletions and total occurrences."""
        indexed = (
            self._whole[self._at_home],
            self._deleted[self._at_home[self._deleted_from]],
        )
        occurrences = np.concatenate([self._whole, self._deleted])
        return np.array(
            [
                np.bincount(indices, minlength=len(self.keys))
                for indices in (*indexed, occurrences)
            ],
            np.int32,
        )

    def entries(
        self, corpus_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``(list, set, probes)`` entries that can match another set, given the corpus-wide ``tallies``.

        A key identifies a segment posting list, and its bitwise complement identifies the deletion posting list.
        """
        segment_counts, deletion_counts, total_counts = corpus_counts
        source_slots = self._deleted_from
        exact_hits = segment_counts[self._whole].astype(np.int64) - self._at_home
        superset_hits = deletion_counts[self._whole]
        subset_hits = segment_counts[self._deleted]
        allocation = self._allocate(
            exact_hits,
            superset_hits
            + np.bincount(source_slots, subset_hits, len(exact_hits)).astype(np.int64),
        )
        segment_keys = self.keys[self._whole]
        deletion_keys = self.keys[self._deleted]
        may_match_segment = total_counts[self._deleted] > deletion_counts[self._deleted]
        entry_groups = [
            (
                segment_keys,
                self._owner,
                self._at_home & (total_counts[self._whole] > 1),
                False,
            ),
            (
                ~deletion_keys,
                self._owner[source_slots],
                self._at_home[source_slots] & may_match_segment,
                False,
            ),
            (segment_keys, self._owner, (allocation >= 1) & (exact_hits > 0), True),
            (~segment_keys, self._owner, (allocation == 2) & (superset_hits > 0), True),
            (
                deletion_keys,
                self._owner[source_slots],
                (allocation[source_slots] == 2) & (subset_hits > 0),
                True,
            ),
        ]
        columns = zip(
            *(
                (keys[mask], sets[mask], np.full(mask.sum(), is_probe))
                for keys, sets, mask, is_probe in entry_groups
            )
        )
        return tuple(map(np.concatenate, columns))

    def _allocate(
        self, exact_cost: np.ndarray, deletion_cost: np.ndarray
    ) -> np.ndarray:
        """Allocate each visit's budget to its cheapest slots. A slot's exact probe precedes its deletion probe."""
        slots = np.concatenate([np.arange(len(exact_cost)), np.flatnonzero(self._deep)])
        costs = np.concatenate(
            [exact_cost, np.maximum(exact_cost, deletion_cost)[self._deep]]
        )
        slots = slots[np.lexsort((costs, self._visit[slots]))]
        visits = self._visit[slots]
        return np.bincount(
            slots[positions_within_runs(np.bincount(visits)) < self._points[visits]],
            minlength=len(exact_cost),
        )
