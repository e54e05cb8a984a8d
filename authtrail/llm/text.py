"""Vectorised tokens of Arrow text columns, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE, WORD, MARK = 0, 1, 2
CHUNK_BYTES = 1 << 20

# Character class of each byte: white space is 0x20 and 0x09-0x0D; letters,
# digits and every byte of a non-ASCII character are word bytes.
_CLASS = np.full(256, MARK, np.uint8)
_CLASS[[32, *range(9, 14)]] = SPACE
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD

# One random odd number per byte; a token's hash is their sum, each times a
# power of an odd base that depends on the place in the token.
_BYTE = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_PAIR = np.uint64(0x94D049BB133111EB)
_powers = np.cumprod(np.full(4096, _BASE, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-dependent hash of two hash columns."""
    return mix(left * _PAIR + right)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column without nulls into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, bytes, start of each text in them and the end).
    A text longer than ``limit`` makes a run of its own.
    """
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def token_starts(buf: np.ndarray, starts: np.ndarray, split_marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens start and the class of every byte; a text's start always starts a token."""
    kind = _CLASS[buf]
    if not split_marks:
        kind = (kind != SPACE).astype(np.uint8)
    new = np.empty(buf.size, bool)
    new[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[starts[:-1][starts[:-1] < buf.size]] = True
    new &= kind != SPACE
    return np.flatnonzero(new), kind


def tokens(
    buf: np.ndarray, starts: np.ndarray, fold_case: bool = True, split_marks: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every token; returns (hashes, number of the first token of each text and the end).

    Tokens are runs of non-white bytes; with ``split_marks`` a change between
    word and punctuation bytes also ends one.  ``fold_case`` lower-cases A-Z.
    """
    global _powers
    at, kind = token_starts(buf, starts, split_marks)
    first = np.searchsorted(at, starts)
    if not at.size:
        return np.empty(0, np.uint64), first
    begin = at[0]
    length = np.diff(np.append(at, buf.size))
    if length.max() > _powers.size:
        _powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    value = (_FOLDED if fold_case else _BYTE)[buf[begin:]]
    value[kind[begin:] == SPACE] = 0
    value *= _powers[np.arange(value.size) - np.repeat(at - begin, length)]
    return mix(np.add.reduceat(value, at - begin)), first


def within(first: np.ndarray, span: int) -> np.ndarray:
    """Numbers of the tokens that start a run of ``span`` tokens inside one text."""
    count = np.diff(first)
    ok = np.ones(int(first[-1] - first[0]), bool)
    for back in range(1, span):
        ends = first[1:][count >= back] - back
        ok[ends - first[0]] = False
    return np.flatnonzero(ok) + first[0]
