"""Hashes of words and word n-grams for whole Arrow string columns.

A column's texts lie in one UTF-8 buffer, so words of all texts are found and
hashed with a few NumPy passes instead of a Python step per word. The hash of
a word depends on its bytes alone: it is a polynomial over them modulo 2**64,
read off a running sum, then mixed.

A word is a run of characters other than the separators: ASCII white space,
or white space and ASCII punctuation for ``PLAIN_WORDS``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_WHITE = b" \t\n\v\f\r"


def _separators(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SPACED_WORDS = _separators(_WHITE)
PLAIN_WORDS = _separators(_WHITE + bytes(
    c for c in range(33, 127) if not chr(c).isalnum()))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, BLOCK_BYTES + 1)
_INV = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts in order: ``hashes[bounds[i]:bounds[i + 1]]`` are
    those of text ``i``, at ``starts`` to ``ends`` of the bytes ``raw``;
    ``prefixes`` has, for each asked length, the hashes of the words' first
    bytes (shorter words: 0)."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray
    prefixes: list[np.ndarray]


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def _long_word(raw: np.ndarray, prefixes: tuple[int, ...]) -> tuple[int, list[int]]:
    digest = hashlib.blake2b(raw.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little"), [int(_hash_spans(
        raw[:n], np.array([0]), np.array([n]))[0]) for n in prefixes]


def _hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _POW[:len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * _INV[starts])


def split_words(texts: pa.Array, separators: np.ndarray = SPACED_WORDS,
                prefixes: tuple[int, ...] = ()) -> Words:
    """All words of ``texts``. Works through blocks of a fixed number of bytes,
    so memory follows the number of words."""
    raw, offsets = _buffer(texts)
    starts_text = np.zeros(len(raw) + 1, dtype=bool)
    starts_text[offsets] = True
    hashes: list[np.ndarray] = []
    begins: list[np.ndarray] = []
    stops: list[np.ndarray] = []
    heads: list[list[np.ndarray]] = [[] for _ in prefixes]
    at = 0
    while at < len(raw):
        stop = min(at + BLOCK_BYTES, len(raw))
        part = raw[at:stop]
        inside = ~separators[part]
        fresh = starts_text[at:stop].copy()
        fresh[1:] |= ~inside[:-1]
        fresh[0] = True
        starts = np.flatnonzero(inside & fresh)
        last = np.ones(len(part), dtype=bool)
        last[:-1] = ~inside[1:] | starts_text[at + 1:stop]
        ends = np.flatnonzero(inside & last) + 1
        if stop < len(raw) and len(ends) and ends[-1] == len(part) \
                and not starts_text[stop] and not separators[raw[stop]]:
            if starts[-1] == 0:  # one word fills the block
                stop = _word_end(raw, at, starts_text, separators)
                whole, begin = _long_word(raw[at:stop], prefixes)
                hashes.append(np.array([whole], dtype=np.uint64))
                begins.append(np.array([at]))
                stops.append(np.array([stop]))
                for head, value in zip(heads, begin, strict=True):
                    head.append(np.array([value], dtype=np.uint64))
                at = stop
                continue
            stop = at + int(starts[-1])
            starts, ends, part = starts[:-1], ends[:-1], part[:starts[-1]]
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POW[:len(part)], out=total[1:])
        hashes.append(mix((total[ends] - total[starts]) * _INV[starts]))
        begins.append(starts + at)
        stops.append(ends + at)
        for head, n in zip(heads, prefixes, strict=True):
            cut = np.minimum(starts + n, len(part))
            value = mix((total[cut] - total[starts]) * _INV[starts])
            head.append(np.where(ends - starts >= n, value, np.uint64(0)))
        at = stop
    none, nowhere = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    starts = np.concatenate([nowhere, *begins])
    return Words(np.concatenate([none, *hashes]), np.searchsorted(starts, offsets), starts,
                 np.concatenate([nowhere, *stops]), raw,
                 [np.concatenate([none, *h]) for h in heads])


def _word_end(raw: np.ndarray, at: int, starts_text: np.ndarray, separators: np.ndarray) -> int:
    while True:
        stop = min(at + BLOCK_BYTES, len(raw))
        ends = np.flatnonzero(separators[raw[at + 1:stop]] | starts_text[at + 1:stop])
        if len(ends):
            return at + 1 + int(ends[0])
        if stop == len(raw):
            return stop
        at = stop - 1


def ngrams(words: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and their bounds per text. A text of
    fewer words has one run of all its words; one without words has none."""
    w, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    if not len(w):
        return np.zeros(0, dtype=np.uint64), out_bounds
    padded = np.concatenate([w, np.zeros(n, dtype=np.uint64)])
    factors = [np.uint64(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(n)]
    total = np.zeros(len(w), dtype=np.uint64)
    for k, f in enumerate(factors):
        total += padded[k:k + len(w)] * f
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = w[bounds[i]:bounds[i + 1]]
        total[bounds[i]] = sum(int(x) * int(f) for x, f in zip(own, factors)) & _MASK
    first = np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    return mix(total[first + np.arange(out_bounds[-1])]), out_bounds


def per_text(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield values[a:b]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 4 * BLOCK_BYTES
                ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have ``limit`` bytes together
    (or one longer text), which bounds the memory of work on them."""
    sizes = np.cumsum(np.diff(_buffer(batch.column(column))[1]))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop
