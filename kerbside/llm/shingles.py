"""Sets of word shingles as 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes hashed in one go; a longer text is a step of its own.
STEP_BYTES = 1_000_000

_rng = np.random.Generator(np.random.PCG64(20240101))
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
#: Bytes between words: ASCII white space.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
#: Bytes between words made of letters only: all of ASCII but letters.
NO_LETTERS = np.arange(256) < 128
NO_LETTERS[[*range(65, 91), *range(97, 123)]] = False
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits given."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _word_hashes(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, for each text, where its words start among them."""
    word = ~between[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inside = bounds[(bounds > 0) & (bounds < len(data))]
    first[inside] = word[inside]
    last[inside - 1] = word[inside - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, bounds)


def hashed_words(texts: pa.Array, between: np.ndarray = SPACES):
    """Yield word hashes of the texts, step by step, with the places where each text's words start.

    A-Z count as a-z; ``between`` tells which bytes separate words. Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield _word_hashes(everything[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], between)
        at = to


def shingle_sets(texts: pa.Array, width: int = 5):
    """Yield for each text the sorted distinct hashes of its ``width``-word shingles.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer
    words is one shingle; a text without words, or null, has none.
    """
    for words, bounds in hashed_words(texts):
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= width:
                yield np.unique(runs[start : end - width + 1])
            elif end > start:
                whole = (words[start:end] * _PLACE[: end - start]).sum(dtype=np.uint64)
                yield mix(np.asarray([whole + np.uint64(end - start)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
