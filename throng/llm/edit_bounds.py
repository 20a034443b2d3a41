"""An edit distance lower bound that prunes text pairs far more cheaply than a full alignment.

One text of each pair is split into segments. An alignment maps each segment to a substring of the other text, so the
distances from the segments to their closest substrings sum to a lower bound. Segment boundaries are content-defined, so
near-duplicates share most segments, and a text compared with many of them is searched only once per shared segment.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from throng.llm.tasks import concat_ranges, splitmix64, run_start_mask

# Each character of a segment takes one bit of a 64-bit word.
_MAX_SEGMENT_LENGTH = 64
_MIN_SEGMENT_LENGTH = 20

# Identical segments are deduplicated if they start in the same slot of this width, measured from the text's midpoint.
_SLOT_WIDTH = 32

# Characters are mapped to a smaller alphabet. This is safe because collisions can only lower the bound.
_ALPHABET_SIZE = 127

# Segments with at least this many occurrences are searched first. The rest follow in rounds, for unpruned pairs only.
_COMMON = 4
_RARE_TURNS = 5

_SEGMENT_BATCH_SIZE = 250_000
_SEARCH_BATCH_SIZE = 4096


def may_be_within_edit_distance(
    texts: Sequence[str],
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return a mask over one or more index pairs into `texts`, false only where the distance exceeds `max_edits`."""
    segment_to_id: dict[tuple[bytes, int], int] = {}
    encoded = [
        (np.frombuffer(text.encode("utf-32-le"), np.uint32) % _ALPHABET_SIZE).astype(
            np.uint8
        )
        for text in texts
    ]
    segmented = [
        [
            segment_to_id.setdefault(segment, len(segment_to_id))
            for segment in _split_segments(symbols)
        ]
        for symbols in encoded
    ]
    segment_counts, lengths = (
        np.array(list(map(len, sequences))) for sequences in (segmented, encoded)
    )
    segment_ids = np.concatenate(segmented)
    offsets = np.cumsum(segment_counts) - segment_counts
    patterns = [pattern for pattern, _ in segment_to_id]
    slots = np.array([slot for _, slot in segment_to_id])
    all_symbols = np.concatenate([*encoded, np.zeros(1, np.uint8)])
    midpoints = np.cumsum(lengths) - lengths + lengths // 2

    frequencies = np.bincount(segment_ids)
    search_rounds = np.where(
        frequencies >= _COMMON, 0, 1 + np.arange(len(frequencies)) % _RARE_TURNS
    )
    # In each pair, use the text with the more frequent segments as the source and search the other.
    rarity = np.add.reduceat(1 / frequencies[segment_ids], offsets)
    sources, targets = np.where(
        rarity[left_ids] <= rarity[right_ids],
        [left_ids, right_ids],
        [right_ids, left_ids],
    )
    order = np.argsort(targets)
    lower_bounds = np.zeros(len(max_edits), np.int64)
    split_points = np.flatnonzero(
        run_start_mask(np.cumsum(segment_counts[sources[order]]) // _SEGMENT_BATCH_SIZE)
    )
    for pair_ids in np.split(order, split_points[1:]):
        source_counts = segment_counts[sources[pair_ids]]
        source_segments = segment_ids[
            np.repeat(offsets[sources[pair_ids]], source_counts)
            + concat_ranges(source_counts)
        ]
        search_keys, inverse = np.unique(
            source_segments * len(texts) + np.repeat(targets[pair_ids], source_counts),
            return_inverse=True,
        )
        segment, target = np.divmod(search_keys, len(texts))
        # Relative to the midpoints, an alignment shifts any position by at most half its edit count.
        max_shift = max_edits[pair_ids].max() // 2 + 1
        distances = np.zeros(len(search_keys), np.int64)
        starts = midpoints[target] + slots[segment] * _SLOT_WIDTH - max_shift
        width = 2 * max_shift + _SLOT_WIDTH + _MAX_SEGMENT_LENGTH
        for round_index in range(1 + _RARE_TURNS):
            is_needed = np.zeros(len(search_keys), bool)
            is_needed[
                inverse[
                    np.repeat(
                        lower_bounds[pair_ids] <= max_edits[pair_ids], source_counts
                    )
                ]
            ] = True
            pending = np.flatnonzero(
                is_needed & (search_rounds[segment] == round_index)
            )
            for batch_start in range(0, len(pending), _SEARCH_BATCH_SIZE):
                batch = pending[batch_start : batch_start + _SEARCH_BATCH_SIZE]
                distances[batch] = _min_substring_edit_distances(
                    patterns, segment[batch], all_symbols, starts[batch], width
                )
            lower_bounds[pair_ids] = np.add.reduceat(
                distances[inverse], np.cumsum(source_counts) - source_counts
            )
    return lower_bounds <= max_edits


def _split_segments(symbols: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """Yield (segment, slot) pairs. Each segment ends where the following trigram has the minimum hash."""
    text = symbols.tobytes()
    symbols_u64 = symbols.astype(np.uint64)
    start = 0
    hashes = splitmix64(
        symbols_u64[:-2] << 16 | symbols_u64[1:-1] << 8 | symbols_u64[2:]
    )
    while len(text) - start > _MAX_SEGMENT_LENGTH:
        end = (
            start
            + _MIN_SEGMENT_LENGTH
            + int(
                hashes[
                    start + _MIN_SEGMENT_LENGTH : start + _MAX_SEGMENT_LENGTH + 1
                ].argmin()
            )
        )
        yield text[start:end], (start - len(text) // 2) // _SLOT_WIDTH
        start = end
    yield text[start:], (start - len(text) // 2) // _SLOT_WIDTH


def _min_substring_edit_distances(
    patterns: list[bytes],
    segment_ids: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each segment's minimum edit distance to a substring of the `width` symbols at its start (Myers, 1999)."""
    unique_ids, rows = np.unique(segment_ids, return_inverse=True)
    padded = b"".join(
        patterns[i].rjust(_MAX_SEGMENT_LENGTH, bytes([_ALPHABET_SIZE]))
        for i in unique_ids
    )
    match_masks = np.zeros((len(unique_ids), _ALPHABET_SIZE + 1), np.int64)
    indices = np.arange(len(unique_ids))[:, None], np.frombuffer(
        padded, np.uint8
    ).reshape(-1, _MAX_SEGMENT_LENGTH)
    np.bitwise_or.at(
        match_masks, indices, 1 << np.arange(_MAX_SEGMENT_LENGTH, dtype=np.int64)
    )
    # The padding acts as a wildcard and aligns the last symbol of every segment with the sign bit.
    match_masks |= match_masks[:, _ALPHABET_SIZE:]
    vert_pos = ~match_masks[rows, _ALPHABET_SIZE]
    vert_neg = np.zeros(len(rows), np.int64)
    distances = np.bitwise_count(vert_pos.view(np.uint64)).astype(np.int64)
    min_distances = distances.copy()
    rows = rows * (_ALPHABET_SIZE + 1)
    for step in range(width):
        matches = match_masks.take(
            rows + symbols.take(starts + step, mode="clip"), mode="clip"
        )
        diag_zero = ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances += (horiz_neg >> 63) - (horiz_pos >> 63)
        np.minimum(min_distances, distances, out=min_distances)
        horiz_pos += horiz_pos
        vert_pos = horiz_neg + horiz_neg | ~(diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
    return min_distances
