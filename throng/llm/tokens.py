"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Size limit of each worker's word cache. Frequent words appear early, so a full cache just stops adding entries.
MAX_REMEMBERED_BYTES = 48 * 1024 * 1024

_WORD_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 32
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


@dataclass
class Encoder:
    """Text encoder holding a tokenizer's JSON `definition`, which is sent to executors, and the end-of-document id.

    Enable `by_word` only for tokenizers that discard whitespace and never form tokens across it. Each distinct
    word is then encoded once and cached, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    def __post_init__(self):
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    @classmethod
    def load(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> "Encoder":
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text("utf-8"),
            end_id,
            by_word,
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids followed by `end_id`, adding no other special tokens. Texts must be non-null."""
        ids, ends = (
            self._encode_words(texts) if self.by_word else self._encode_texts(texts)
        )
        return np.split(
            np.insert(ids, ends, self.end_id), ends + np.arange(1, len(ends) + 1)
        )[:-1]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.uint32)
            for batch in batched(texts.to_pylist(), _TEXT_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`, encoding only cache misses."""
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        misses = words.filter(is_new)
        new_ids = (
            self._ids_of_new(misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if self._words.nbytes + misses.nbytes + word_ids.nbytes <= MAX_REMEMBERED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, misses]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _ids_of_new(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )
