"""Text columns as flat byte buffers, for array work on many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20  # text handled at once in a task; one longer document is handled alone

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is true at the given bytes."""
    t = np.zeros(256, bool)
    t[np.frombuffer(members, np.uint8)] = True
    return t


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): all texts end to end in UTF-8; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, ends - ends[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) in pieces of about `most` bytes of text, never cutting a document."""
    for batch in batches:
        i = batch.schema.get_field_index(column)
        text, offsets = flat(batch.column(i))
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
            yield batch.slice(lo, hi - lo), text[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            lo = hi


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the longest runs of true bytes; runs end where a document ends."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.zeros(len(member) + 1, bool)
    first[offsets] = True
    start = member.copy()
    start[1:] &= ~member[:-1] | first[1:-1]
    end = member.copy()
    end[:-1] &= ~member[1:] | first[1:-1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, end to end."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(total)


def binary_array(text: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over adjacent pieces of one buffer."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(text))]
    )


def distinct(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """(values, codes): the distinct pieces text[start:end], and the value number of each piece."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    if len(starts) and (starts[1:] == ends[:-1]).all():
        packed = text[starts[0] : ends[-1]]
    else:
        packed = text[ranges(starts, lengths)]
    coded = binary_array(packed, offsets).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


def words(text: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): runs of the byte class `member`; first[d] is the number of words before document d."""
    starts, ends = runs(member[text], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(text: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case and every other byte as it is."""
    return np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)


def column_batch(**columns) -> pa.RecordBatch:
    """A record batch of numpy arrays, lists or Arrow arrays by name."""
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for k, v in columns.items()})
