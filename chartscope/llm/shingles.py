"""Word shingles and MinHash signatures of text batches, computed with numpy.

Words are maximal runs of bytes other than the ASCII white space; A-Z count as a-z.
A document's set holds the 64-bit hashes of its distinct runs of five words.  A text of
one to four words has one element, the whole sequence; a text without words, or a null,
has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Bytes of text handled at once; bounds the memory of a task, not the length of a text.
SLICE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                      0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection, so distinct stay distinct)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) slices of about ``most`` bytes; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in one array, and where each row starts (one more at the end)."""
    whole = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = whole.buffers()[2]
    bytes_ = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bytes_[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all rows, and where each row's words start."""
    data, rows = text_bytes(texts)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = rows[:-1][rows[:-1] < len(data)]
    first[heads] = solid[heads]  # rows lie side by side: a word never runs on into the next row
    starts_in_row = np.concatenate([[0], np.cumsum(first)])[rows]
    letters = data[solid].astype(np.uint64)
    letters += np.where((letters >= 65) & (letters <= 90), 33, 1).astype(np.uint64)
    starts = np.flatnonzero(first[solid])
    if not len(starts):
        return np.zeros(0, np.uint64), starts_in_row
    lengths = np.diff(np.append(starts, len(letters)))
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(letters * powers[place], starts)), starts_in_row


def shingle_hashes(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words of all rows (repeats included), and their row starts."""
    words, rows = word_hashes(texts)
    counts = np.diff(rows)
    per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_rows = np.concatenate([[0], np.cumsum(per_row)])
    at = np.arange(out_rows[-1]) - np.repeat(out_rows[:-1] - rows[:-1], per_row)
    used = np.repeat(np.minimum(counts, width), per_row)
    total = used.astype(np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for i in range(width):
        total += np.where(i < used, padded[at + i], 0).astype(np.uint64) * _POSITION[i % 5] * np.uint64(2 * (i // 5) + 1)
    return mix(total), out_rows


def min_hashes(hashes: np.ndarray, rows: np.ndarray, coordinates: int) -> np.ndarray:
    """Per row with elements, the least value of each hash function: rows x coordinates, 32 bits."""
    starts = rows[:-1][np.diff(rows) > 0]
    factors = np.random.default_rng(7).integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts), coordinates), np.uint32)
    if len(starts):
        for k, factor in enumerate(factors):
            out[:, k] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(32)
    return out
