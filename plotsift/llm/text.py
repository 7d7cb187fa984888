"""Convert batches of texts to arrays. Most words repeat, so expensive work runs once per distinct word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plotsift.llm.arrays import (
    sizes_to_bounds,
    raw_bytes,
    batch_slices,
    splitmix64,
    row_sums,
)
from plotsift.llm.memory import limit_arrow_batches, release_freed_memory

BATCH_BYTES = 4 << 20
# Per-row overhead added to each text's size, which also caps the number of tiny texts in a batch.
_ROW_BYTES = 256

# Character classes. Those up to MARK are word characters; the first two cover Unicode letters.
LOWER, UPPER, MARK, DIGIT, SPACE, NEWLINE, STOP, PAUSE, SYMBOL = range(9)


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield batches of roughly ``batch_bytes`` each, without splitting any text."""
    sizes = np.asarray(pc.binary_length(texts)) + _ROW_BYTES
    return (
        texts[batch_slice]
        for batch_slice in batch_slices(sizes_to_bounds(sizes), batch_bytes)
    )


def sanitize_utf8(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: str | Column,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of texts cleaned by :func:`sanitize_utf8`, without a shuffle.

    If the session has no byte limit for Arrow batches, it is set to half of ``BATCH_BYTES`` so that batches from
    Spark rarely need to be split again.
    """
    limit_arrow_batches(SparkSession.active(), BATCH_BYTES // 2)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, batch_by_bytes(texts, batch_bytes))
        release_freed_memory()

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)(sanitize_utf8(text))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: tab through carriage return, and space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded segments. Joining ``distinct[index[bounds[i]:bounds[i + 1]]]`` restores text ``i``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray
    ) -> Segments:
        """Split the bytes at text boundaries and before each byte flagged in ``split_mask``."""
        is_boundary = np.append(split_mask, True)
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = segments.dictionary_encode()
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices, np.int64),
            np.searchsorted(offsets, bounds),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> Segments:
        """Split texts into words with their trailing whitespace. Leading whitespace forms its own segment."""
        data, bounds = raw_bytes(texts)
        space_mask = is_space(data)
        return cls.cut(data, bounds, ~space_mask & np.roll(space_mask, 1))

    def totals(self, values: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum ``values``, given per distinct segment, over each text."""
        return row_sums(values[self.index], self.bounds, dtype)


@dataclass(frozen=True)
class Characters:
    """Lowercase code points and character classes for an array of words."""

    codes: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Characters:
        codes = np.frombuffer(
            raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        code_counts = np.bincount(codes)
        lowercase = np.zeros(len(code_counts), np.uint32)
        char_classes = np.zeros(len(code_counts), np.uint8)
        for code in np.flatnonzero(code_counts).tolist():
            lowercase[code], char_classes[code] = ord(chr(code).lower()[0]), _kind(
                chr(code)
            )
        return cls(
            lowercase[codes],
            char_classes[codes],
            sizes_to_bounds(np.asarray(pc.utf8_length(words))),
        )

    def counts(self, char_class: int) -> np.ndarray:
        """Count the characters of the given class in each word."""
        return row_sums(self.kinds == char_class, self.bounds, np.int32)

    def spellings(self, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
        """Return case-insensitive hashes of each word's letters and digits.

        The first row hashes whole words, followed by one row per prefix length. Words that are too short hash to zero.
        """
        is_alnum = self.kinds <= DIGIT
        sizes = row_sums(is_alnum, self.bounds, np.int64)
        starts = sizes_to_bounds(sizes)[:-1]
        positions = np.arange(sizes.sum()) - np.repeat(starts, sizes)
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(splitmix64((positions << 32) | self.codes[is_alnum])),
        )
        ends = [
            starts + sizes,
            *(starts + length * (length <= sizes) for length in prefix_lengths),
        ]
        hashes = prefix_sums[np.array(ends)] - prefix_sums[starts]
        # Rehash whole words so they do not collide with prefixes of longer words.
        hashes[0] = splitmix64(hashes[0])
        return hashes

    def ends_with(self, char_class: int) -> np.ndarray:
        """Return whether a character of the given class follows each word's last letter or digit."""
        positions = np.arange(1, len(self.kinds) + 1)
        last_match = np.maximum.reduceat(
            positions * (self.kinds == char_class), self.bounds[:-1]
        )
        return last_match > np.maximum.reduceat(
            positions * (self.kinds <= DIGIT), self.bounds[:-1]
        )


def _kind(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] == "L":
        return UPPER if category == "Lu" else LOWER
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if character in ".!?…。！？":
        return STOP
    if character in ",;:，、；：":
        return PAUSE
    return {"M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
