"""Word and shingle hashes of whole Arrow text columns, computed with NumPy.

Words are runs of characters other than space and the controls 0x09 to 0x0D; A-Z count as
a-z. Hashes depend on the bytes alone, so they agree between processes and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
# ASCII letters and digits, and all bytes of other characters.
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)  # the k lowest bytes
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], text_column: int, text_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``text_bytes`` of text, or a single longer one.

    What a task computes for all texts of a batch at once then has a bounded size.
    """
    for batch in batches:
        _, at = text_buffers(batch.column(text_column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + text_bytes, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _hash_spans(raw: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash the byte spans, eight bytes a step; only longer spans take part in later steps."""
    padded = np.concatenate([raw, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(raw) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = length.astype(np.uint64) * _M1
    active, at, left = slice(None), start, length
    while len(at):
        out[active] = mix(out[active] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        active = more if isinstance(active, slice) else active[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def word_hashes(texts: pa.Array, cut: int | None = None, in_word: np.ndarray = _IN_WORD) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bounds, hashes) for successive runs of rows of about a megabyte.

    The words of row ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``. With ``cut``, only
    the first so many bytes of a word count, which joins its inflected forms. ``in_word`` tells for
    each byte value whether words hold it.
    """
    raw, at = text_buffers(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, side="right")) - 1)
        part = _LOWER[raw[at[first] : at[last]]]
        rows = at[first : last + 1] - at[first]
        word = in_word[part]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        edges = rows[:-1][rows[:-1] < len(part)]
        begins[edges] = word[edges]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | begins[1:]
        start = np.flatnonzero(begins)
        length = np.flatnonzero(ends) + 1 - start
        yield first, np.searchsorted(start, rows), _hash_spans(part, start, length if cut is None else np.minimum(length, cut))
        first = last


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words of one text, repeats included, in order.

    A shorter text has one shingle, its whole word sequence; a text without words has none.
    """
    if not len(words):
        return words
    n = min(width, len(words))
    out = np.full(len(words) - n + 1, np.uint64(n))
    for k in range(n):
        out = out * _M1 + words[k : len(words) - n + 1 + k]
        out ^= out >> np.uint64(29)
    return mix(out)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
