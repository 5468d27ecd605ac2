"""Texts of many rows as one byte array, for work on whole Arrow batches.

Words, lines and hashes of any stretch of text come from a few array passes
instead of a Python object per word. Batches are cut into pieces of about
one megabyte, so a task's memory follows the longest text, not the batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# A second hash, modulo a prime: patterned texts can agree modulo a power of two.
_PRIME, _ROOT = (1 << 31) - 1, 1_137_624_011
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_tables = {name: np.ones(1, np.uint64) for name in ("up", "down", "prime up", "prime down")}


def _powers(name: str, base: int, n: int) -> np.ndarray:
    if len(_tables[name]) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        _tables[name] = np.multiply.accumulate(table)
    return _tables[name][:n]


def _prime_powers(name: str, root: int, n: int) -> np.ndarray:
    table = _tables[name]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(root, len(table), _PRIME)) % np.uint64(_PRIME)])
    _tables[name] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return x.view(np.int64)


class ByteText:
    """Some rows' texts in UTF-8, end to end in ``data``.

    Text ``i`` lies at ``offsets[i]:offsets[i + 1]``; NULL is an empty text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._prefix: np.ndarray | None = None
        self._second: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch ``data[start:end]``."""
        if self._prefix is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _powers("up", _BASE, len(self.data) + 1)[:-1]
            self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        down = _powers("down", _BASE_INVERSE, len(self.data) + 1)
        return mix((self._prefix[end] - self._prefix[start]) * down[start]
                   + (end - start).astype(np.uint64))

    def identities(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes that also tell long patterned stretches apart, where ``hashes`` may not."""
        n, prime = len(self.data) + 1, np.uint64(_PRIME)
        if self._second is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _prime_powers("prime up", _ROOT, n)[:-1] % prime
            self._second = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        down = _prime_powers("prime down", pow(_ROOT, -1, _PRIME), n)[start]
        return mix(self.hashes(start, end) ^ mix((self._second[end] - self._second[start]) % prime * down % prime))

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    def characters(self) -> np.ndarray:
        """Marks the first byte of each code point."""
        return (self.data & 0xC0) != 0x80

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of each run of non-space bytes."""
        inside = self.in_word()
        if not len(inside):
            return (np.zeros(0, np.int64),) * 3
        before, after = np.roll(inside, 1), np.roll(inside, -1)
        filled = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        before[filled] = False
        after[filled - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return start, end, self.text_of(start)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of each line; an empty text has one."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.concatenate([np.arange(len(self)), self.text_of(breaks)])
        start = np.concatenate([self.offsets[:-1], breaks + 1])
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        last = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, bool)
        end = np.where(last, self.offsets[1:][text], np.append(start[1:], 0) - 1)
        return start, end, text


def whole(column: pa.Array) -> ByteText:
    """A text column as one ByteText."""
    return next((text for _, text in pieces(column, 1 << 62)), ByteText(np.zeros(0, np.uint8), np.zeros(1, np.int64)))


def pieces(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, ByteText]]:
    """Cut a text column into runs of rows with about ``most`` bytes each,
    as (first row, texts). A longer text is a run of its own."""
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        own = offsets[first:last + 1]
        yield first, ByteText(data[own[0]:own[-1]], own - own[0])
        first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order] = np.append(same, False) | np.append(False, same) if len(keys) else False
    return out


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Marks each key that an earlier position holds as well."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    if len(keys):
        out[order[1:]] = keys[order][1:] == keys[order][:-1]
    return out


def within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one text."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first index of each run of ``size`` items inside one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    whole = np.flatnonzero(text[:n] == text[size - 1:size - 1 + n])
    return mix(total[whole]), whole
