"""Feature hashing for text. Terms are words and word prefixes, which approximate stemming."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from throng.llm.tasks import concat_ranges, random_uint64, slices_by_bytes

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Term hash width, which leaves room to pack the hash and its text index into a single integer sort key.
TERM_BITS = 40

_TEXT_BATCH_BYTES = 256 * 1024
_POSITION_WEIGHTS = random_uint64(0, 64) | 1

# Indexed by code point. Higher code points, including emoji, are clipped to the last entry and count as letters.
_IS_LETTER = np.array([chr(code).isalnum() for code in range(2**16)] + [True])


def hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every term in the UTF-8 `texts`, one batch at a time.

    A word is a lowercased run of letters and digits. Its hash is a position-weighted sum of its code points,
    so a single cumulative sum gives the hashes of all words and their prefixes.
    """
    for batch in slices_by_bytes(texts, _TEXT_BATCH_BYTES):
        lowercased = [
            text.decode(errors="replace").lower() for text in texts[batch].to_pylist()
        ]
        code_points = np.frombuffer(" ".join(lowercased).encode("utf-32-le"), np.uint32)
        is_letter = _IS_LETTER.take(code_points, mode="clip")
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        lengths = ends - starts
        cumulative_word_counts = np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in lowercased])
        )
        text_indices = np.repeat(
            np.arange(batch.start, batch.stop),
            np.diff(cumulative_word_counts, prepend=0),
        )

        weighted = code_points[is_letter] * _POSITION_WEIGHTS.take(
            concat_ranges(lengths) % len(_POSITION_WEIGHTS)
        )
        sums = np.cumulative_sum(weighted, include_initial=True)
        offsets = np.cumsum(lengths) - lengths
        # Hash whole words with an implicit end-of-word marker to distinguish them from prefixes.
        terms = [
            (
                text_indices,
                sums[offsets + lengths] - sums[offsets] + _POSITION_WEIGHTS[0],
            )
        ]
        for prefix_length in PREFIX_LENGTHS:
            has_prefix = lengths >= prefix_length
            text_indices = text_indices[has_prefix]
            offsets = offsets[has_prefix]
            lengths = lengths[has_prefix]
            terms.append((text_indices, sums[offsets + prefix_length] - sums[offsets]))
        text_indices, hashes = map(np.concatenate, zip(*terms))
        yield text_indices, (hashes >> 64 - TERM_BITS).view(np.int64)
