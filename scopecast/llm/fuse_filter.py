"""Binary fuse filter (Graf and Lemire, 2022): approximate membership for 64-bit keys at about nine bits per key.

Each key hashes to one slot in each of three consecutive segments of a byte array, which is filled so that the three
bytes XOR to the key's fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

ARITY = 3


class FuseFilter(NamedTuple):
    """An immutable binary fuse filter over a set of keys."""

    seed: int
    segment_length: int
    table: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from an array of unsigned keys, which may be empty or contain duplicates."""
        keys = np.unique(keys)
        # Segment length and space overhead follow the paper. The overhead falls to 12.5% for large sets.
        n_keys = max(len(keys), 2)
        segment_length = 1 << min(18, math.floor(math.log(n_keys, 3.33) + 2.25))
        n_slots = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
        for seed in itertools.count():
            # Peeling occasionally fails. A new seed usually fixes it, and growing the table ensures eventual success.
            table_size = segment_length * (
                max(ARITY, math.ceil(n_slots / segment_length)) + seed // 4
            )
            slots, fingerprints = _place(keys, seed, segment_length, table_size)
            if (rounds := _peel(slots, table_size)) is not None:
                table = np.zeros(table_size, np.uint8)
                for key_indices, singleton_slots in reversed(rounds):
                    table[singleton_slots] = fingerprints[
                        key_indices
                    ] ^ np.bitwise_xor.reduce(table[slots[:, key_indices]])
                return cls(seed, segment_length, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership: false means definitely absent, true means possibly present."""
        table = np.frombuffer(self.table, np.uint8)
        slots, fingerprints = _place(keys, self.seed, self.segment_length, len(table))
        return np.bitwise_xor.reduce(table[slots]) == fingerprints


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _place(
    keys: np.ndarray, seed: int, segment_length: int, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot indices, with shape ``(3, len(keys))``, and their fingerprints."""
    segment_hash = mix_bits(keys + seed)
    offset_hash = mix_bits(segment_hash)
    first_segment = (segment_hash >> 8) % (table_size // segment_length - ARITY + 1)
    slots = [
        (first_segment + i) * segment_length + (offset_hash >> 21 * i) % segment_length
        for i in range(ARITY)
    ]
    return np.stack(slots).astype(np.int64), segment_hash.astype(np.uint8)


def _peel(
    slots: np.ndarray, table_size: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Iteratively remove keys that occupy a singleton slot. Return the key indices and singleton slots per round.

    Returns ``None`` if some keys cannot be peeled. Each slot tracks the sum of its key indices, which identifies
    the key once only one remains.
    """
    n_remaining = slots.shape[1]
    counts = np.bincount(slots.ravel(), minlength=table_size)
    index_sums = np.zeros(table_size, np.int64)
    np.add.at(index_sums, slots.ravel(), np.tile(np.arange(n_remaining), ARITY))
    rounds = []
    singleton_slots = np.flatnonzero(counts == 1)
    while len(singleton_slots):
        key_indices, first_occurrences = np.unique(
            index_sums[singleton_slots], return_index=True
        )
        rounds.append((key_indices, singleton_slots[first_occurrences]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(counts, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, np.tile(key_indices, ARITY))
        singleton_slots = affected_slots[counts[affected_slots] == 1]
        n_remaining = n_remaining - len(key_indices)
    return None if n_remaining else rounds
