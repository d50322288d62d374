"""Executor-side helpers for limiting the size of Arrow batches and tokenizing their text into NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bounds memory per task: intermediate arrays are about 50 times the size of the input text.
BATCH_BYTES = 2 * 2**20
# The multipliers of the SplitMix64 finalizer.
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds up to about ``BATCH_BYTES`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[start:end] for start, end in split_ranges_by_size(sizes, BATCH_BYTES)
        )


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding ``target_size`` by at most the size of its last item."""
    range_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(sizes)]
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(HASH_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(HASH_MULTIPLIERS[1])
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` items starting at each position. Windows wrap around at the end of the array."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes * np.uint64(HASH_MULTIPLIERS[0]) + np.roll(hashes, -step))
        current_size += step
    return hashes


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace and stored as flat arrays. Null texts have no tokens."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_non_empty = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        """Distinct tokens."""
        self.codes: np.ndarray = encoded.indices.to_numpy()
        """Vocabulary index of each token."""
        self.rows: np.ndarray = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        """Source row index of each token."""
        self.counts: np.ndarray = np.bincount(self.rows, minlength=len(texts))
        """Number of tokens in each text."""

    def positions(self) -> np.ndarray:
        """Return each token's 0-based position within its text."""
        return (
            np.arange(len(self.rows))
            - (np.cumsum(self.counts) - self.counts)[self.rows]
        )

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.rows] - np.arange(len(self.rows))

    def hashes(self) -> np.ndarray:
        """Return each token's 64-bit hash, which is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]
