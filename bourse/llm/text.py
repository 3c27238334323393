"""Whole Arrow batches of text as numpy arrays: words, their places and 64-bit hashes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = 3 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Each batch cut into runs of rows with about ``limit`` bytes of text, and their texts (null: empty).

    A text longer than the limit is a run of its own, so memory follows the longest text, not the batch size.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")).cast(pa.string()), "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(texts):
            done = size[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(row, stop - row), texts.slice(row, stop - row)
            row = stop


class Words(NamedTuple):
    """The words of several texts: lower-cased bytes, each word's start and end, each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, space: np.ndarray = SPACE) -> Words:
    """Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.

    ``space`` may name other bytes (lower-cased) that part words, the space among them. ``first`` has one entry more
    than there are texts, so text i holds words first[i]:first[i + 1].
    """
    if not len(texts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64))
    spaced = pc.binary_join_element_wise(texts, "", " ")  # a space after each text keeps its last word apart
    _, offsets, data = spaced.buffers()
    offset = np.frombuffer(offsets, np.int32)[spaced.offset : spaced.offset + len(spaced) + 1].astype(np.int64)
    data = LOWER[np.frombuffer(data, np.uint8)[: offset[-1]]]
    space = space[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = (edge[0::2], edge[1::2]) if not space[0] else (edge[: len(edge) // 2 * 2 : 2], edge[1::2])
    return Words(data, start, end, np.searchsorted(start, offset))


def mix(value: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over all bits."""
    value = (value ^ (value >> np.uint64(32))) * _FACTOR
    value = (value ^ (value >> np.uint64(29))) * _FACTOR
    return value ^ (value >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the ascending, non-empty, non-overlapping byte spans."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    begin = np.cumsum(length) - length
    place = np.arange(begin[-1] + length[-1]) - np.repeat(begin, length)
    power = np.multiply.accumulate(np.full(int(length.max()), _FACTOR, np.uint64))
    value = _BYTE_VALUE[data[place + np.repeat(start, length)]] * power[place]
    return mix(np.add.reduceat(value, begin))


def hash_words(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.start, words.end)


def gather(flat: np.ndarray, start: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged array (row i: flat[start[i]:start[i + 1]]) picked and put together, as such an array."""
    length = start[rows + 1] - start[rows]
    at = np.concatenate([[0], np.cumsum(length)])
    return flat[np.arange(at[-1]) + np.repeat(start[rows] - at[:-1], length)], at


def number_words(words: Iterable[str]) -> tuple[list[str], np.ndarray]:
    """The distinct words in order of appearance, and the number of each word among them."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__
    used = np.fromiter(map(number.__getitem__, words), np.int64)
    return list(number), used
