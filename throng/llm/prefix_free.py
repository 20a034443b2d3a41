"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

Trigger strings split a text into phrases, each spanning from one trigger through the next. No phrase suffix that
contains the closing trigger is a prefix of another. Text suffixes can therefore be sorted by two keys: their
leading phrase suffix, which is ranked once in the dictionary of distinct phrases regardless of phrase frequency,
and then the parse suffix that follows it.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from throng.llm.tasks import concat_ranges, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for comparing suffixes on their first `depth` bytes. Phrases are at most `depth` bytes long.

    A string is a trigger if its first or last rolling hash is the minimum. Unlike the `hash % p == 0` criterion,
    this bounds the distance between consecutive triggers by `gap` for any input. The first `depth` bytes of
    every suffix therefore contain a complete trigger, and identical strings contain the same one.
    """

    depth: int

    def __post_init__(self):
        if self.depth < 2:
            raise ValueError("repeats must have at least two bytes")

    @property
    def gram(self) -> int:
        """Rolling hash window size in bytes."""
        return min(8, self.depth // 2)

    @property
    def gap(self) -> int:
        return (self.depth - self.gram + 1) // 2

    @property
    def width(self) -> int:
        """Trigger length in bytes."""
        return self.gap + self.gram

    def phrases(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's `first` (offset of its first suffix) and `lead` (bytes from there to its trigger).

        A phrase covers the suffixes starting from `first` to `first + lead` that are at least `depth` bytes long.
        """
        if len(text) < self.depth:
            return np.empty(0, np.int32), np.empty(0, np.int32)
        # A base-256 polynomial hash is equivalent to reading the bytes as an integer.
        grams = np.ndarray(len(text) - self.gram + 1, "<u8", text + bytes(8), strides=1)
        hashes = ((grams << 8 * (8 - self.gram)) * _HASH_MULTIPLIER >> 32).astype(
            np.uint32
        )
        window_min, covered = hashes, 0
        while covered < self.gap:
            step = min(covered + 1, self.gap - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        triggers = np.flatnonzero(
            (window_min == hashes[: -self.gap]) | (window_min == hashes[self.gap :])
        )
        starts = np.append(0, triggers[:-1] + 1)
        has_suffix = starts <= len(text) - self.depth
        return starts[has_suffix].astype(np.int32), (triggers - starts)[
            has_suffix
        ].astype(np.int32)

    def context(self, text: bytes, first: int, lead: int) -> bytes:
        """Return a phrase plus the trailing bytes needed to compare its suffixes."""
        return text[first : first + lead + self.depth]

    def sort_suffixes(
        self, contexts: list[bytes], leads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array for the given phrase occurrences.

        Returns three arrays in lexicographic suffix order: the context index, the offset within that context,
        and whether the suffix differs from the previous one in its first `depth` bytes.
        """
        ends = (leads + self.width).tolist()
        dictionary = {}
        parse = np.array(
            [
                dictionary.setdefault(text[:end], len(dictionary))
                for text, end in zip(contexts, ends)
            ]
        )
        suffix_ranks, phrase_starts = self._rank_dictionary(list(dictionary))
        parse_ranks, prefix_classes = self._rank_parse(
            [text[end:] for text, end in zip(contexts, ends)]
        )

        counts = np.array([len(text) for text in contexts]) - self.depth + 1
        context_ids = np.repeat(np.arange(len(contexts)), counts)
        offsets = concat_ranges(counts)
        head_ranks = suffix_ranks[phrase_starts[parse[context_ids]] + offsets]
        order = np.argsort(head_ranks * len(contexts) + parse_ranks[context_ids])
        context_ids = context_ids[order]
        offsets = offsets[order]
        tail_lengths = self.depth - (leads[context_ids] + self.width - offsets)
        return (
            context_ids,
            offsets,
            run_start_mask(
                head_ranks[order],
                prefix_classes[parse_ranks[context_ids], tail_lengths],
            ),
        )

    def _rank_dictionary(self, phrases: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary's inverse suffix array (equal suffixes share a rank) and each phrase's offset in it."""
        counts = np.array([len(phrase) for phrase in phrases]) - self.width + 1
        suffixes = sliding_window_view(
            _to_padded_matrix(phrases, self.gap - 1 + self.depth), self.depth, axis=1
        )
        _, ranks = _rank_rows(
            suffixes[np.repeat(np.arange(len(phrases)), counts), concat_ranges(counts)]
        )
        return ranks, np.cumsum(counts) - counts

    def _rank_parse(self, continuations: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each parse suffix's rank and the prefix equivalence classes, indexed by rank and prefix length.

        Phrases are prefix-free, so phrase sequences sort in the same order as their underlying bytes.
        """
        rows = _to_padded_matrix(continuations, self.depth - self.width + 1)
        unique_indices, ranks = _rank_rows(rows)
        lcp_lengths = (rows[unique_indices[1:]] != rows[unique_indices[:-1]]).argmax(
            axis=1
        )
        return ranks, np.cumsum(
            np.append(0, lcp_lengths)[:, None] < np.arange(rows.shape[1]), axis=0
        )


def _to_padded_matrix(strings: list[bytes], width: int) -> np.ndarray:
    return np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)


def _rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in lexicographic order, and the dense rank of every row."""
    strings = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
    order = np.argsort(strings)
    is_first = run_start_mask(strings[order])
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[is_first], ranks
