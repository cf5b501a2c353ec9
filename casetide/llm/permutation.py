"""A keyed permutation that any task can evaluate at any index, without a lookup table or sort."""

import numpy as np

from casetide.llm.hashing import hash_strings, mix64

_FEISTEL_STEPS = 8


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` in ``[0, size)`` bijectively onto the same range.

    A Feistel network permutes a domain rounded up to a power of four. Cycle walking reapplies it to
    out-of-range values until they are below ``size`` (Black and Rogaway, 2002).
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = 2**half_bits - 1
    round_keys = hash_strings(
        f"{key}/{round_index}" for round_index in range(_FEISTEL_STEPS)
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def training_slots(
    sequences: np.ndarray, size: int, key: str, phases: int = 1
) -> np.ndarray:
    """Map ``sequences`` to slots in ``[0, size)``, shuffling within each of ``phases`` ranges."""
    phase_size = -(-size // phases)
    starts = sequences - sequences % phase_size
    slots = np.empty_like(sequences)
    for start in np.unique(starts).tolist():
        in_phase = starts == start
        length = min(phase_size, size - start)
        slots[in_phase] = start + permute(
            sequences[in_phase] - start, length, f"{key}/{start}"
        )
    return slots
