"""Run a pretrained tokenizer over batches of texts.

Texts are split at boundaries no token can span, so long texts reach the tokenizer in segments. Each worker
encodes a distinct segment once, in batches of equal byte size, and caches the ids. If a tokenizer has no known
safe split points, it receives whole texts. Either way, the ids match those from encoding the whole text.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from plotsift.llm.arrays import sizes_to_bounds, ranges, raw_bytes, batch_slices
from plotsift.llm.text import Segments, is_space

BYTES_PER_CALL = 32 << 10
CACHE_BYTES = 48 << 20
# Segments without spaces that exceed this size are scanned character by character for other split points.
LONG_SEGMENT_BYTES = 1 << 10


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``.json`` or ``.model`` vocabulary and return a function that gets the current worker's encoder."""
    tokenizer_classes = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if Path(path).suffix not in tokenizer_classes:
        raise ValueError(f"Expected a .json or .model vocabulary, not {path}.")
    tokenizer_cls = tokenizer_classes[Path(path).suffix]
    broadcast_state = spark.sparkContext.broadcast({"model": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(tokenizer_cls(state["model"]))
        return state["encoder"]

    return get_encoder


def _follows_non_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to follow a character other than whitespace or "▁".

    In UTF-8, the non-ASCII ones are two-byte sequences starting with C2 or three-byte sequences starting with E1-E3.
    """
    return (
        np.roll(data > 0x20, 1)
        & np.roll(data != 0xC2, 2)
        & np.roll((data < 0xE1) | (data > 0xE3), 3)
    )


def _build_byte_lookup(characters: set[str] | str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


def _split_segments(
    data: np.ndarray,
    bounds: np.ndarray,
    split_mask: np.ndarray,
    can_split: Callable[[np.ndarray], np.ndarray] | None,
) -> Segments:
    """Split before flagged bytes, then split oversized segments between code points where ``can_split`` allows."""
    segments = Segments.cut(data, bounds, split_mask)
    sizes = np.asarray(pc.binary_length(segments.distinct))
    if not can_split or sizes.max(initial=0) <= LONG_SEGMENT_BYTES:
        return segments
    offsets = sizes_to_bounds(sizes[segments.index])
    for segment_idx in np.flatnonzero(np.diff(offsets) > LONG_SEGMENT_BYTES):
        segment = data[offsets[segment_idx] : offsets[segment_idx + 1]]
        codes = np.frombuffer(segment.tobytes().decode().encode("utf-32-le"), "<u4")
        split_points = np.flatnonzero((segment & 0xC0) != 0x80)[1:][can_split(codes)]
        is_first_in_chunk = (
            np.diff(2 * split_points // LONG_SEGMENT_BYTES, prepend=0) > 0
        )
        split_mask[offsets[segment_idx] + split_points[is_first_in_chunk]] = True
    return Segments.cut(data, bounds, split_mask)


def _stable_unicode_category(character: str) -> str:
    """Return a character's major Unicode category, or "?" if it differs from Unicode 3.2.

    The tokenizer library has its own Unicode tables, so a category that has changed is unreliable.
    """
    categories = {
        ucd.category(character)[0] for ucd in (unicodedata, unicodedata.ucd_3_2_0)
    }
    return categories.pop() if len(categories) == 1 else "?"


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON vocabulary.

    The byte-level pre-tokenizer regex always starts a new match at whitespace following non-whitespace, and at
    punctuation following a letter.
    """

    def __init__(self, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(model)
        self._library.no_truncation()
        self._library.no_padding()
        self.largest_id = max(self._library.get_vocab().values())
        spec = json.loads(model)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        added_token_chars = set("".join(token["content"] for token in added_tokens))
        self._can_cut = (
            spec["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(character.isspace() for character in added_token_chars)
        )
        self._in_added = added_token_chars
        self._letters = _build_byte_lookup(string.ascii_letters)
        self._punctuation = _build_byte_lookup(
            set(string.punctuation) - added_token_chars
        )

    def cut(self, texts: pa.Array) -> Segments:
        data, bounds = raw_bytes(texts)
        before_space = is_space(data) & _follows_non_space(data)
        before_punctuation = self._punctuation[data] & np.roll(self._letters[data], 1)
        split_mask = (before_space | before_punctuation) & self._can_cut
        return _split_segments(
            data, bounds, split_mask, self._separable if self._can_cut else None
        )

    def _separable(self, codes: np.ndarray) -> np.ndarray:
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        chars = map(chr, unique_codes.tolist())
        categories = np.array(
            [
                "?" if char in self._in_added else _stable_unicode_category(char)
                for char in chars
            ]
        )
        is_visible, is_letter, is_punct = (
            np.isin(categories, list(group))[inverse] for group in ("LMNPS", "L", "P")
        )
        return (is_visible[:-1] & is_space(codes[1:])) | (is_letter[:-1] & is_punct[1:])

    def encode(self, segments: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._library.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]


class SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model.

    If normalization preserves the text and no piece has a space after a non-space, words are encoded independently.
    The library prepends a space to each input, so segments are split with a leading space and encoded without it.

    If the model also uses byte fallback, text can be split between any two characters that are never adjacent in a
    piece. The segment after such a split is prefixed with a newline to separate it from the prepended space.
    """

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        self.largest_id = len(pieces) - 1
        probe = " A  ﬁ\t\n "
        preserves_text = self._library.normalize(probe) == f" {probe}".replace(" ", "▁")
        self._can_cut = preserves_text and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )
        self._shield = self._library.encode("\n")
        newline_separates = (
            self._shield
            and self._library.is_byte(self._shield[-1])
            and "\n" not in "".join(pieces)
        )
        self._can_cut_words = self._can_cut and bool(newline_separates)
        self._neighbours = np.unique(
            [ord(a) << 32 | ord(b) for piece in pieces for a, b in pairwise(piece)]
        )

    def cut(self, texts: pa.Array) -> Segments:
        data, bounds = raw_bytes(texts)
        data = np.insert(data, bounds[:-1], 0x20)
        bounds = bounds + np.arange(len(bounds))
        split_mask = (data == 0x20) & _follows_non_space(data) & self._can_cut
        # Don't split off a trailing space: it would be encoded as an empty input and produce no tokens.
        split_mask[bounds[1:] - 1] = False
        return _split_segments(
            data, bounds, split_mask, self._separable if self._can_cut_words else None
        )

    def encode(self, segments: list[str]) -> list[list[int]]:
        inputs = [
            segment[1:] if segment[0] == " " else f"\n{segment}" for segment in segments
        ]
        encoded = self._library.encode(inputs, num_threads=1)
        return [
            ids if segment[0] == " " else ids[len(self._shield) :]
            for segment, ids in zip(segments, encoded)
        ]

    def _separable(self, codes: np.ndarray) -> np.ndarray:
        pair_in_vocab = np.isin(
            codes[:-1].astype(np.int64) << 32 | codes[1:], self._neighbours
        )
        return ~pair_in_vocab & (codes[:-1] != 0x20) & (codes[1:] != 0x20)


class Encoder:
    """Batch text encoder with a segment cache that is cleared when it exceeds ``memory_bytes``."""

    def __init__(
        self,
        tokenizer: JsonTokenizer | SentencePieceTokenizer,
        memory_bytes: int = CACHE_BYTES,
    ):
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self.largest_id = tokenizer.largest_id
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = self._tokenizer.cut(texts)
        return segments.totals(self._find(segments.distinct)[1])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        segments = self._tokenizer.cut(texts)
        starts, sizes = self._find(segments.distinct)
        return self._ids[
            ranges(starts[segments.index], sizes[segments.index])
        ], sizes_to_bounds(segments.totals(sizes))

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _find(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each distinct segment, encoding any cache misses."""
        if (
            self._known.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._memory_bytes
        ):
            self._forget()
        matches = np.asarray(pc.index_in(self._known, segments).fill_null(-1))
        cache_idx = np.full(len(segments), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(segments.take(misses))
        return (
            self._bounds[cache_idx],
            self._bounds[cache_idx + 1] - self._bounds[cache_idx],
        )

    def _learn(self, segments: pa.Array) -> None:
        ids, sizes = [self._ids], []
        for batch_slice in batch_slices(raw_bytes(segments)[1], BYTES_PER_CALL):
            encoded = self._tokenizer.encode(
                segments[batch_slice].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            sizes.extend(map(len, encoded))
        self._known = pa.concat_arrays([self._known, segments])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + np.cumsum(sizes, dtype=np.int64)]
        )
        self._ids = np.concatenate(ids)
