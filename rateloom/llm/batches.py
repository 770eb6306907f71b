"""Convert Arrow batches of text to flat NumPy arrays of code points, word hashes and shingles.

Each task processes a few hundred kilobytes of text at a time, or a single text if that is longer,
so memory usage does not depend on Spark's batch size.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rateloom.llm.expressions import null_to_empty

_CHUNK_CHARS = 1 << 17
_CHUNK_TEXTS = 1 << 10
# All combining marks except variation selectors are in the first two Unicode planes.
_MARKS_END = 0x20000
# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array with one row per text: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [self.row(index) for index in range(len(self.bounds) - 1)]


def make_text_udf(
    chunk_fn: Callable[[list[str]], dict], schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps each text to a struct, treating null as an empty string.

    ``chunk_fn`` takes a chunk of texts and returns one sequence of values for each field.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def to_struct_array(columns: dict) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(struct_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(chunk_fn(chunk)) for chunk in iter_chunks(texts)]
        )

    # Prevent filter pushdown on the result, which would evaluate the UDF twice.
    nondeterministic_udf = apply.asNondeterministic()
    return lambda text: nondeterministic_udf(null_to_empty(text))


def iter_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield chunks of whole texts in order. Nulls become empty, and invalid UTF-8 is replaced."""
    chunk, num_chars = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append((value.as_py() or b"").decode(errors="replace"))
        num_chars += len(chunk[-1])
        if num_chars >= _CHUNK_CHARS or len(chunk) >= _CHUNK_TEXTS:
            yield chunk
            chunk, num_chars = [], 0
    if chunk:
        yield chunk


def code_points(texts: list[str]) -> Ragged:
    """Return each text's code points, with a trailing space so that no word spans two texts."""
    joined = " ".join([*texts, ""]).encode("utf-32-le")
    return Ragged.of_sizes(
        np.frombuffer(joined, np.uint32), [len(text) + 1 for text in texts]
    )


@cache
def letter_table() -> np.ndarray:
    """Return a code point lookup table that is true for letters and combining marks."""
    table = np.strings.isalpha(_all_characters())
    table[:_MARKS_END] |= [
        unicodedata.category(chr(code))[0] == "M" for code in range(_MARKS_END)
    ]
    return table


@cache
def alphanumeric_table() -> np.ndarray:
    """Return a code point lookup table that is true for letters, combining marks and digits."""
    return letter_table() | np.strings.isalnum(_all_characters())


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(_first_occurrence_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[_first_occurrence_mask(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def word_hashes(texts: list[bytes]) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    joined = b" ".join([*texts, b" " * 8])
    codes = np.frombuffer(joined, np.uint8)
    starts, ends = find_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))
    byte_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_blocks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each offset, mixing in the distance to the end of the word."""
        remaining = (ends - offsets).view(np.uint64)
        return mix64(
            (byte_windows[offsets] << 8 * (8 - np.minimum(remaining, 8)))
            + remaining * _GOLDEN
        )

    hashes = hash_blocks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    offsets = starts[word_indices] + 8 + 8 * segment_offsets(extra_blocks)
    np.add.at(hashes, word_indices, hash_blocks(offsets, ends[word_indices]))
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Ragged(hashes, np.searchsorted(starts, bounds))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of each ``width``-word shingle, in text order and with duplicates.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = hashes * _GOLDEN + padded[shift : shift + len(hashes)]
    starts = words.bounds[:-1] + width * np.arange(len(counts))
    return Ragged.of_sizes(
        hashes[np.repeat(starts, counts) + segment_offsets(counts)], counts
    )


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
