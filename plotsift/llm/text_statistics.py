"""Writing-style statistics that are independent of a text's language and topic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from plotsift.llm.arrays import parent_indices, splitmix64, row_sums
from plotsift.llm.text import (
    DIGIT,
    LOWER,
    NEWLINE,
    PAUSE,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    Characters,
    Segments,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "log_words_per_sentence",
    "upper_case_letters",
    "digits",
    "stops",
    "pauses",
    "symbols",
    "words_without_letters",
    "short_words",
    "lines_with_a_stop",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)
_TEXT_INDEX_BITS = 24


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full text. The first value is zero if and only if the text is blank.

    Proportions are square-root transformed to stabilize their variance.
    """
    words = Segments.words(texts)
    characters = Characters.of(words.distinct)
    counts = {
        kind: characters.counts(kind)
        for kind in (LOWER, UPPER, DIGIT, SPACE, NEWLINE, STOP, PAUSE, SYMBOL)
    }
    letters = counts[LOWER] + counts[UPPER]
    visible = np.diff(characters.bounds) - counts[SPACE] - counts[NEWLINE]
    ends_sentence = characters.ends_with(STOP)

    def total(per_word: np.ndarray) -> np.ndarray:
        return words.totals(per_word, np.int64)

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    text_idx = parent_indices(words.bounds)
    word_hashes = characters.spellings()[0][words.index]
    has_next = np.diff(text_idx, append=-1) == 0
    ends_line = (counts[NEWLINE] > 0)[words.index] | ~has_next
    line_hashes = row_sums(word_hashes, np.append(0, np.flatnonzero(ends_line) + 1))
    trigram_hashes = (
        word_hashes + np.roll(word_hashes, -1) * 3 + np.roll(word_hashes, -2) * 7
    )
    starts_trigram = has_next & np.roll(has_next, -1)
    n_words = total(visible > 0)
    n_visible = total(visible)
    n_lines = row_sums(ends_line, words.bounds, np.int64)

    sizes = [
        n_words,
        ratio(n_visible, n_words),
        ratio(n_words, n_lines),
        ratio(n_words, total(ends_sentence)),
    ]
    proportions = [
        ratio(total(counts[UPPER]), total(letters)),
        *(
            ratio(total(counts[kind]), n_visible)
            for kind in (DIGIT, STOP, PAUSE, SYMBOL)
        ),
        ratio(total((visible > 0) & (letters == 0)), n_words),
        ratio(total((letters > 0) & (letters <= 3)), n_words),
        ratio(
            row_sums(ends_line & ends_sentence[words.index], words.bounds, np.int64),
            n_lines,
        ),
        ratio(
            row_sums(
                has_next & (word_hashes == np.roll(word_hashes, -1)),
                words.bounds,
                np.int64,
            ),
            n_words,
        ),
        ratio(_count_duplicates(word_hashes, text_idx, len(texts)), n_words),
        ratio(
            _count_duplicates(
                trigram_hashes[starts_trigram], text_idx[starts_trigram], len(texts)
            ),
            n_words,
        ),
        ratio(
            _count_duplicates(splitmix64(line_hashes), text_idx[ends_line], len(texts)),
            n_lines,
        ),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(proportions)])


def _count_duplicates(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(
        (text_idx.astype(np.uint64) << (64 - _TEXT_INDEX_BITS))
        | (hashes >> _TEXT_INDEX_BITS)
    )
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicates >> (64 - _TEXT_INDEX_BITS)).astype(np.int64), minlength=n_texts
    )
