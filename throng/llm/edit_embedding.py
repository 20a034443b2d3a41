"""Random-walk (CGK) embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a walk emits its current character and uses a random bit to decide whether to advance. The bits depend
on the step and the character and are shared by all texts. Walks over identical text therefore stay aligned, and after
an edit they diverge until they resynchronize: k edits affect about k^2 steps. A fingerprint samples the steps of
several such walks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from throng.llm.edit_bounds import may_be_within_edit_distance
from throng.llm.tasks import random_uint64, splitmix64

# End-of-text sentinel, which walks never advance past. Code points are mapped to the symbols below it.
_END_SYMBOL = 255

# The random bits repeat after this many steps. Walks offset by that much have long since diverged.
_PERIOD = 8192
_STEP_BATCH_SIZE = 256

# Up to this many walkers, a Python loop per walker is faster than vectorized operations.
_WALKER_COUNT_THRESHOLD = 64

# Reservoir sampling replaces a slot's sample about ln(n) times in n steps, so this is enough for any text.
_JUMPS = 64
_NEVER = 2.0**60

# Approximate numbers of diagonals tracked and characters compared per verification batch.
_DIAGONAL_BATCH_SIZE = 32_768
_CHARACTER_BATCH_SIZE = 262_144
_MAX_STRIDE = 4096

# Above these pair counts (total and per text), pairs share enough work to make lower-bound pruning worthwhile.
_PAIR_COUNT_THRESHOLD = 200
_PAIRS_PER_TEXT = 2


@dataclass(frozen=True)
class EditEmbedding:
    """Computes fingerprints of `samples` bytes for each of `walks` walks. A band is `band_size` bytes of one walk."""

    walks: int = 4
    samples: int = 48
    band_size: int = 8
    seed: int = 0

    def __post_init__(self):
        if self.samples % self.band_size or self.samples % 8:
            raise ValueError("samples must be a multiple of band_size and of 8")

    @property
    def size(self) -> int:
        return self.walks * self.samples

    def fingerprints(self, texts: Iterable[str]) -> np.ndarray:
        """Return one row of bytes per text. Each byte hashes one step of a walk and the symbol emitted at that step.

        Each slot picks its step by reservoir sampling with shared randomness, so the step is uniform over the
        whole walk, and two texts match in a slot as often as their padded embeddings match at a position.
        Requires at least one text.
        """
        encoded = [
            np.append(_encode_symbols(text), np.uint8(_END_SYMBOL)) for text in texts
        ]
        symbols = np.concatenate(encoded)
        starts = np.cumsum([0, *map(len, encoded[:-1])])

        # Walkers are indexed by text, then by walk.
        walkers = np.arange(len(starts) * self.walks)
        positions = np.repeat(starts, self.walks)
        signatures = np.zeros((len(walkers), self.samples), np.uint8)
        sampled_steps, slots = self._jumps
        first_step = 0
        while len(walkers):
            emitted = self._advance(
                symbols, positions, walkers % self.walks, first_step % _PERIOD
            )
            for jump in range(
                *np.searchsorted(
                    sampled_steps, [first_step, first_step + _STEP_BATCH_SIZE]
                )
            ):
                sampled_symbols = emitted[sampled_steps[jump] - first_step]
                is_active = sampled_symbols != _END_SYMBOL
                signatures[walkers[is_active], slots[jump]] = self._sample_values[
                    jump, sampled_symbols[is_active]
                ]
            is_active = symbols[positions] != _END_SYMBOL
            walkers = walkers[is_active]
            positions = positions[is_active]
            first_step = first_step + _STEP_BATCH_SIZE
        return signatures.reshape(len(starts), self.size)

    def _advance(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        walk_ids: np.ndarray,
        first: int,
    ) -> np.ndarray:
        """Advance `positions` in place by one batch of steps. Return the emitted symbols by step and walker."""
        emitted = np.empty((_STEP_BATCH_SIZE, len(positions)), np.uint8)
        if len(positions) > _WALKER_COUNT_THRESHOLD:
            walk_offsets = walk_ids << 8
            for output, advance_bits in zip(emitted, self._coins[first:]):
                symbols.take(positions, out=output, mode="clip")
                positions += advance_bits.take(walk_offsets + output, mode="clip")
            return emitted
        for walker, (position, walk_id) in enumerate(
            zip(positions.tolist(), walk_ids.tolist())
        ):
            window = symbols[position : position + _STEP_BATCH_SIZE].tobytes()
            offset = 0
            output = bytearray()
            for advance_bits in self._coins_by_walk[walk_id][
                first : first + _STEP_BATCH_SIZE
            ]:
                output.append(symbol := window[offset])
                offset += advance_bits[symbol]
            emitted[:, walker] = np.frombuffer(output, np.uint8)
            positions[walker] += offset
        return emitted

    @cached_property
    def _coins(self) -> np.ndarray:
        """Random bits that decide whether to advance, indexed by step, walk and symbol."""
        bits = np.unpackbits(
            random_uint64(self.seed, _PERIOD * self.walks * 4).view(np.uint8)
        )
        advance_bits = bits.reshape(_PERIOD, self.walks, 256)
        advance_bits[:, :, _END_SYMBOL] = 0
        return advance_bits

    @cached_property
    def _coins_by_walk(self) -> list[list[bytes]]:
        return [
            [advance_bits.tobytes() for advance_bits in self._coins[:, walk_id]]
            for walk_id in range(self.walks)
        ]

    @cached_property
    def _jumps(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted reservoir replacement steps and their slots. Step n replaces a sample with probability 1 / (n + 1)."""
        uniform_draws = (
            (random_uint64(self.seed + 1, _JUMPS, self.samples) >> 11) + 1
        ) / 2.0**53
        steps = np.zeros((_JUMPS, self.samples))
        for jump in range(1, _JUMPS):
            steps[jump] = np.minimum(
                np.floor((steps[jump - 1] + 1) / uniform_draws[jump]), _NEVER
            )
        order = np.argsort(steps, axis=None, kind="stable")
        return steps.ravel()[order].astype(np.int64), order % self.samples

    @cached_property
    def _sample_values(self) -> np.ndarray:
        """Lookup table of hash bytes, indexed by jump (reservoir replacement) and symbol."""
        return splitmix64(
            random_uint64(self.seed + 2, _JUMPS * self.samples, 256)
        ).astype(np.uint8)


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % _END_SYMBOL).astype(
        np.uint8
    )


def is_within_edit_distance(left: str, right: str, edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most `edits`."""
    return bool(batch_within_edit_distance([(left, right)], [edits])[0])


def batch_within_edit_distance(
    pairs: Sequence[tuple[str, str]], edits: Sequence[int]
) -> np.ndarray:
    """Vectorized `is_within_edit_distance` with a per-pair edit budget. Pairs are batched by similar budget."""
    edits = np.asarray(edits, np.int64)
    results = np.zeros(len(pairs), bool)
    pending = np.flatnonzero(
        np.array([abs(len(left) - len(right)) for left, right in pairs]) <= edits
    )
    texts, left_ids, right_ids = _index_distinct_texts([pairs[i] for i in pending])
    if len(pending) > max(_PAIR_COUNT_THRESHOLD, _PAIRS_PER_TEXT * len(texts)):
        pending = pending[
            may_be_within_edit_distance(texts, left_ids, right_ids, edits[pending])
        ]
    pending = pending[np.argsort(-edits[pending], kind="stable")]
    while len(pending):
        batch, pending = np.split(
            pending, [1 + _DIAGONAL_BATCH_SIZE // (edits[pending[0]] + 1)]
        )
        results[batch] = _reach_ends(
            [sorted(pairs[i], key=len) for i in batch], edits[batch]
        )
    return results


def _index_distinct_texts(
    pairs: Sequence[Sequence[str]],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct texts and the indices of each pair's left and right text in that list."""
    text_to_id: dict[str, int] = {}
    text_ids = np.array(
        [
            text_to_id.setdefault(text, len(text_to_id))
            for pair in pairs
            for text in pair
        ],
        np.int64,
    )
    return list(text_to_id), text_ids[::2], text_ids[1::2]


def _reach_ends(pairs: list[list[str]], edits: np.ndarray) -> np.ndarray:
    """Return whether each pair aligns within its edit budget.

    Tracks the furthest position reached on each diagonal after 0, 1, 2, ... edits (Ukkonen, 1985).
    """
    texts, left_ids, right_ids = _index_distinct_texts(pairs)
    lengths = np.array(list(map(len, texts)))
    ends = np.cumsum(lengths + 1) - 1
    code_points = np.frombuffer(
        " ".join([*texts, " " * _MAX_STRIDE]).encode("utf-32-le"), np.int32
    )
    # The left and right sides use different end-of-text sentinels, so a match cannot extend past the end of a text.
    sides = np.stack([code_points, code_points])
    sides[:, ends] = [[-1], [-2]]
    left, right = sliding_window_view(sides, _MAX_STRIDE, axis=1)

    target_diags = lengths[right_ids] - lengths[left_ids]
    results = np.zeros(len(pairs), bool)
    active_pairs = np.stack(
        [np.arange(len(pairs)), edits, target_diags, ends[left_ids], ends[right_ids]]
    )
    # `furthest` has one row per diagonal, starting at `min_diag`, and one column per active pair.
    furthest = (ends - lengths - 1)[None, left_ids]
    min_diag = 0
    distance = 0
    while active_pairs.size:
        pair_ids, budget, target_diag, left_end, right_end = active_pairs
        next_furthest = np.full((len(furthest) + 2, len(pair_ids)), -1)
        next_furthest[2:] = furthest
        furthest += 1
        for neighbours in (next_furthest[1:-1], next_furthest[:-2]):
            np.maximum(neighbours, furthest, out=neighbours)
        low = max(-distance, (target_diag - budget).min() + distance)
        high = min(distance, (target_diag + budget).max() - distance)
        furthest = next_furthest[low - min_diag + 1 : high - min_diag + 2]
        min_diag = low

        offsets = np.arange(low, high + 1)[:, None] + (
            right_end - left_end - target_diag
        )
        np.minimum(furthest, left_end, out=furthest)
        np.minimum(furthest, right_end - offsets, out=furthest)
        left_pos = furthest.reshape(-1)
        right_pos = np.add(offsets, furthest, out=offsets).reshape(-1)
        matches = np.flatnonzero(
            sides[0].take(left_pos, mode="clip")
            == sides[1].take(right_pos, mode="clip")
        )
        # Most single-character matches are coincidental; checking the next character filters them out cheaply.
        left_pos[matches] += 1
        matches = matches[
            sides[0][left_pos[matches]] == sides[1][right_pos[matches] + 1]
        ]
        left_pos[matches] += _common_prefix_lengths(
            left, left_pos[matches], right, right_pos[matches] + 1
        )

        is_aligned = (target_diag <= high) & (
            furthest[np.minimum(target_diag, high) - low, np.arange(len(pair_ids))]
            == left_end
        )
        results[pair_ids[is_aligned]] = True
        if not (is_active := ~is_aligned & (distance < budget)).all():
            active_pairs = active_pairs.compress(is_active, axis=1)
            furthest = furthest.compress(is_active, axis=1)
        distance += 1
    return results


def _common_prefix_lengths(
    left: np.ndarray, left_pos: np.ndarray, right: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, comparing sliding windows in increasing strides."""
    lengths = np.zeros(len(left_pos), np.int64)
    active = np.arange(len(left_pos))
    stride = 1
    while len(active):
        stride = min(8 * stride, _MAX_STRIDE, 1 + _CHARACTER_BATCH_SIZE // len(active))
        offsets = lengths[active]
        mismatches = (
            left[left_pos[active] + offsets, :stride]
            != right[right_pos[active] + offsets, :stride]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = offsets + np.where(is_full_match, stride, first_mismatch)
        active = active[is_full_match]
    return lengths
