"""BagMinHash (Ertl, 2018): signatures whose match rate estimates weighted Jaccard similarity.

Every element has one Poisson process per unit of weight, seeded by the element and the unit. A bag
includes the units up to the element's weight in that bag. Each point maps to one signature slot,
which keeps the minimum arrival time. Two bags match on a slot if and only if its earliest point
comes from a unit they share, which has probability ``sum(min) / sum(max)``.

Units are never enumerated. A range of units is treated as a single process and bisected only while
its next point is early enough to affect the signature, so the cost is logarithmic in the weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tideline.llm import arrays
from tideline.llm.texts import TextBatch, Words

_ELEMENT_BITS = np.uint64(48)
_SLOT_BITS = np.uint64(24)


class ShingleBags:
    """Shingle counts per text. A text shorter than the shingle size counts as a single shingle."""

    def __init__(self, texts: TextBatch, shingle_words: int):
        words = Words(texts)
        hashes, is_complete = words.windows(shingle_words)
        word_counts = np.diff(words.bounds)
        short = np.flatnonzero(word_counts < shingle_words)
        indices = arrays.concat_ranges(words.bounds[short], word_counts[short])
        offsets = arrays.concat_ranges(0, word_counts[short])
        positional_hashes = arrays.mix64(
            words.hashes[indices] + offsets.astype(np.uint64)
        ).view(np.int64)
        short_hashes = arrays.segment_sums(
            positional_hashes, arrays.lengths_to_bounds(word_counts[short])
        ).view(np.uint64)

        bag_ids = np.concatenate([words.text[is_complete], short]).astype(np.uint64)
        shingles = np.concatenate([hashes[is_complete], short_hashes]) >> (
            np.uint64(64) - _ELEMENT_BITS
        )
        keys, self.weights = np.unique(
            bag_ids << _ELEMENT_BITS | shingles, return_counts=True
        )
        self.owner = (keys >> _ELEMENT_BITS).astype(np.int64)
        self.elements = keys & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1))
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.totals = arrays.segment_sums(self.weights, self.bounds)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the sorted elements and their weights for each bag."""
        split_points = self.bounds[1:-1]
        return zip(
            np.split(self.elements, split_points), np.split(self.weights, split_points)
        )


class _PoissonProcesses(NamedTuple):
    """Processes over units ``low`` to ``low + width`` of a bag entry, with first arrival times."""

    entry: np.ndarray
    low: np.ndarray
    width: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(values[indices] for values in self))


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return each bag's signature: the minimum arrival time in each of ``num_slots`` slots."""
    signatures = np.full((len(bags.totals), num_slots), np.inf)
    # Most bags fill every slot within this time horizon. The rest are retried with a longer one.
    horizon = num_slots * (np.log(num_slots) + 2.5) / bags.totals
    entries = np.arange(len(bags.owner))
    while len(entries):
        for units in _split_to_units(bags, entries, horizon):
            _record_points(bags, units, horizon, signatures)
        unfinished = signatures.max(axis=1) > horizon
        horizon[unfinished] *= 1.5
        entries = np.flatnonzero(unfinished[bags.owner])
    return signatures


def _seeds(
    bags: ShingleBags, entry: np.ndarray, low: np.ndarray, width: np.ndarray
) -> np.ndarray:
    return arrays.mix64(
        bags.elements[entry] + (2 * low + width).astype(np.uint64) * arrays.GOLDEN_GAMMA
    )


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the upper bits of random integers to standard exponential samples."""
    return -np.log(
        ((draws >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (int(_SLOT_BITS) - 64)
    )


def _to_slots(draws: np.ndarray, num_slots: int) -> np.ndarray:
    """Convert the lower bits of random integers to uniformly distributed slot indices."""
    bits = int(_SLOT_BITS)
    return (draws.view(np.int64) & (1 << bits) - 1) * num_slots >> bits


def _split_to_units(
    bags: ShingleBags, entries: np.ndarray, horizon: np.ndarray
) -> Iterator[_PoissonProcesses]:
    """Bisect ranges 0-1, 1-2, 2-4, 4-8 ... and yield the units within the weight and horizon."""
    num_ranges = np.frexp(bags.weights[entries] - 1)[1] + 1
    entry = np.repeat(entries, num_ranges)
    low = (1 << arrays.concat_ranges(0, num_ranges)) >> 1
    width = np.maximum(low, 1)
    active = _PoissonProcesses(
        entry, low, width, _to_exponential(_seeds(bags, entry, low, width)) / width
    )
    while len(active.entry):
        within_horizon = active.time <= horizon[bags.owner[active.entry]]
        is_relevant = within_horizon & (active.low < bags.weights[active.entry])
        yield active.where(is_relevant & (active.width == 1))
        active = _bisect_processes(bags, active.where(is_relevant & (active.width > 1)))


def _bisect_processes(
    bags: ShingleBags, parents: _PoissonProcesses
) -> _PoissonProcesses:
    """Split each process in two. One half inherits the first arrival and the other's is delayed."""
    inheriting_side = (
        _seeds(bags, parents.entry, parents.low, parents.width).view(np.int64) & 1
    )
    entry, low, width, time = (np.repeat(values, 2) for values in parents)
    side = np.tile([0, 1], len(inheriting_side))
    width = width // 2
    low += side * width
    delay = _to_exponential(_seeds(bags, entry, low, width)) / width
    return _PoissonProcesses(
        entry, low, width, time + delay * (side != np.repeat(inheriting_side, 2))
    )


def _record_points(
    bags: ShingleBags,
    units: _PoissonProcesses,
    horizon: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Sample each unit past the horizon in doubling batches, updating ``signatures`` in place."""
    num_slots = signatures.shape[1]
    flat = signatures.reshape(-1)
    bag_ids = bags.owner[units.entry]
    seeds = _seeds(bags, units.entry, units.low, units.width)
    draws = seeds[None, :]
    times = units.time[None, :]
    num_drawn = 1
    while len(bag_ids):
        np.minimum.at(
            flat,
            (bag_ids * num_slots + _to_slots(draws, num_slots)).ravel(),
            times.ravel(),
        )
        active = np.flatnonzero(times[-1] <= horizon[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        last_times = times[-1, active]
        counters = np.arange(num_drawn, 2 * num_drawn, dtype=np.uint64)[:, None]
        draws = arrays.mix64(seeds + counters * arrays.GOLDEN_GAMMA)
        num_drawn = 2 * num_drawn
        times = last_times + np.cumsum(_to_exponential(draws), axis=0)
