"""Tokenize a batch of texts into words or lines, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded tokens of a batch of texts, in order. Blank tokens are dropped.

    ``codes`` holds each token's index in ``distinct``, and ``owners`` the index of its source text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> TokenizedBatch:
        """Split texts into words on ASCII whitespace."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TokenizedBatch:
        """Split texts on line feeds, without trimming the lines."""
        return cls._from_lists(pc.split_pattern(texts, "\n"))

    @classmethod
    def _from_lists(cls, token_lists: pa.Array) -> TokenizedBatch:
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        text_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        trimmed_lengths = pc.binary_length(
            pc.ascii_trim_whitespace(encoded.dictionary)
        ).to_numpy()
        non_blank = trimmed_lengths[codes] > 0
        return cls(
            encoded.dictionary,
            codes[non_blank],
            text_indices[non_blank],
            len(token_lists),
        )

    def each(self, lookup: pa.Array) -> np.ndarray:
        """Map every token to its value in ``lookup``, which has one entry per distinct token."""
        return lookup.to_numpy(zero_copy_only=False)[self.codes]

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum integer token ``values`` per text, or count tokens per text if none are given."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def seen_before(self) -> np.ndarray:
        """Return a mask of tokens that duplicate an earlier token in the same text."""
        pair_ids = _factorize(self.owners * len(self.distinct) + self.codes)
        return np.diff(np.maximum.accumulate(pair_ids), prepend=-1) == 0

    def echoes(self) -> np.ndarray:
        """Return a mask of tokens that duplicate the immediately preceding token in their text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )

    def in_repeated_window(self, length: int) -> np.ndarray:
        """Return a mask of tokens in an n-gram of size ``length`` that repeats within its text."""
        covered = np.zeros(len(self.codes), bool)
        n_windows = len(self.codes) - length + 1
        if n_windows <= 0:
            return covered
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[length - 1 :])
        ngram_ids = self.owners[starts]
        for offset in range(length):
            ngram_ids = _factorize(
                ngram_ids * len(self.distinct) + self.codes[starts + offset]
            )
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        for offset in range(length):
            covered[repeated_starts + offset] = True
        return covered


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes, and their start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
