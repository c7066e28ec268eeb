"""Convert texts to sets of word shingles.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle width produces a single shingle of all its words, and a text with no words produces none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from areapulse.llm.tasks import concat_ranges, run_starts, mix64


def hashed_shingles(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes that are stable across tasks."""
    vocabulary, windows, shingle_counts = _build_word_windows(texts, width)
    word_hashes = np.array(
        [0, *map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist())],
        np.uint64,
    )
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    for position, word_ids in enumerate(windows):
        hashes += mix64(word_hashes + np.uint64(position))[word_ids]
    return _to_sorted_sets(mix64(hashes), shingle_counts)


def numbered_shingles(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted dense IDs, which are collision-free but valid only within one call."""
    _, windows, shingle_counts = _build_word_windows(texts, width)
    word_id_buffer = pa.py_buffer(np.stack(windows, axis=1))
    shingles = pa.Array.from_buffers(
        pa.binary(4 * width), int(shingle_counts.sum()), [None, word_id_buffer]
    )
    return _to_sorted_sets(
        shingles.dictionary_encode().indices.to_numpy(), shingle_counts
    )


def _build_word_windows(
    texts: pa.StringArray, width: int
) -> tuple[pa.StringArray, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, word IDs per shingle position (1-based; 0 is padding), and shingle count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().dictionary_encode()
    word_counts = np.diff(
        np.concatenate([[0], np.cumsum(is_word)])[tokens.offsets.to_numpy()]
    )

    padded_counts = np.maximum(word_counts, width)
    text_starts = np.cumsum(padded_counts) - padded_counts
    word_ids = np.zeros(padded_counts.sum(), np.int32)
    word_ids[concat_ranges(text_starts, word_counts)] = (
        encoded.indices.to_numpy()[is_word] + 1
    )

    shingle_counts = np.where(word_counts > 0, padded_counts - width + 1, 0)
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    return (
        encoded.dictionary,
        [word_ids[position:][shingle_starts] for position in range(width)],
        shingle_counts,
    )


def _to_sorted_sets(
    shingles: np.ndarray, shingle_counts: np.ndarray
) -> list[np.ndarray]:
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise([0, *np.cumsum(shingle_counts)])
    )
    return [values[run_starts(values)] for values in sorted_shingles]
