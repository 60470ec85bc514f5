"""A static range asymmetric numeral system (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol i of a block is assigned to lane i mod num_lanes. The lanes advance in lockstep, one array
operation per step, and share one stream of 32-bit words. A block starts with the state of every
lane, so decoding it requires only the frequency table.
"""

import numpy as np

PRECISION = 20
MAX_LANES = 2048

# Each lane adds 8 bytes of state, so short blocks use fewer lanes.
MIN_SYMBOLS_PER_LANE = 256

# Renormalization keeps states in [L, L * 2**32), where L is this lower bound.
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)
_SLOT_BITS = np.uint64(PRECISION)
_SLOT_MASK = np.uint64((1 << PRECISION) - 1)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to 2**PRECISION, keeping every nonzero count at 1 or more."""
    is_present = counts > 0
    remaining_slots = (1 << PRECISION) - int(is_present.sum())
    if remaining_slots < 0:
        raise ValueError(f"a table holds at most {1 << PRECISION} different symbols")
    frequencies = counts * remaining_slots // counts.sum() + is_present
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes any number of blocks using one table from `scaled_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        symbols = np.arange(
            len(frequencies), dtype=np.min_scalar_type(len(frequencies))
        )
        self._slot_symbols = np.repeat(symbols, frequencies)

    def encode(self, symbols: np.ndarray) -> bytes:
        num_lanes = _num_lanes(len(symbols))
        all_states = np.full(num_lanes, _STATE_LOWER_BOUND)
        words = []
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            states = all_states[: len(lane_symbols)]
            frequencies = self._frequencies.take(lane_symbols)
            renorm_lanes = np.flatnonzero(
                states >> np.uint64(63 - PRECISION) >= frequencies
            )
            words.append(states[renorm_lanes].astype("<u4"))
            states[renorm_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(states, frequencies)
            states[:] = (
                (quotients << _SLOT_BITS)
                + remainders
                + self._first_slots.take(lane_symbols)
            )
        return b"".join([all_states.astype("<u8"), *reversed(words)])

    def decode(self, block: bytes, num_symbols: int) -> np.ndarray:
        num_lanes = _num_lanes(num_symbols)
        all_states = np.frombuffer(block, "<u8", num_lanes).copy()
        words = np.frombuffer(block, "<u4", offset=8 * num_lanes)
        symbols = np.empty(num_symbols, self._slot_symbols.dtype)
        words_read = 0
        for start in range(0, num_symbols, num_lanes):
            states = all_states[: num_symbols - start]
            slots = states & _SLOT_MASK
            lane_symbols = self._slot_symbols.take(slots.view(np.int64)).astype(np.intp)
            symbols[start : start + num_lanes] = lane_symbols
            states >>= _SLOT_BITS
            states *= self._frequencies.take(lane_symbols)
            states += slots - self._first_slots.take(lane_symbols)
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[renorm_lanes] = (
                states[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (all_states != _STATE_LOWER_BOUND).any():
            raise ValueError("the block was not encoded with this table")
        return symbols


def _num_lanes(num_symbols: int) -> int:
    return max(1, min(MAX_LANES, num_symbols // MIN_SYMBOLS_PER_LANE))
