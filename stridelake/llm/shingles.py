"""Represent documents as sets of hashed word shingles."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.llm.batches import (
    GOLDEN_RATIO_64,
    chain_hash,
    lengths_to_offsets,
    is_run_start,
    ranges,
)
from stridelake.llm.documents import split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their `width`-word shingles is at least `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"width must be at least 1 and threshold within (0, 1], got {self}"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum required overlap for each size, `ceil(threshold * size)`, using exact arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return -(-sizes * numerator // denominator)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles as a ragged array.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle of all its words,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = words.vocabulary_hashes()[
        words.indices
    ]

    hashes = np.full(len(padded) - width + 1, GOLDEN_RATIO_64)
    for position in range(width):
        hashes = chain_hash(hashes, padded[position : position + len(hashes)])

    n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = hashes[ranges(padded_offsets[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = is_run_start(hashes)
    is_first_occurrence[offsets[:-1][n_windows > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
