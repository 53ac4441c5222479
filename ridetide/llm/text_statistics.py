"""Exact full-text counts from which the quality operators derive their metrics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ridetide.llm.batches import text_or_empty, with_computed_columns
from ridetide.llm.words import WordSpans

REPEAT_WINDOW = 8
SHORT_WORD = 3

# Output column name -> regex for the characters or words to count.
CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\pL\pM]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\pN",
}
WORD_COUNTS = {"n_letterless_words": r"^\PL+$", "n_sentence_ends": r"[.!?]$"}

COUNTS = (
    "n_words",
    "word_chars",
    *CHARACTER_COUNTS,
    *WORD_COUNTS,
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def _character_counts(
    words: WordSpans, vocabulary: pa.Array, word_ids: np.ndarray
) -> dict[str, np.ndarray]:
    lengths = pc.utf8_length(vocabulary)
    vocab_stats = {
        "word_chars": lengths,
        "n_short_words": pc.less_equal(lengths, SHORT_WORD),
        **{
            name: pc.count_substring_regex(vocabulary, pattern)
            for name, pattern in CHARACTER_COUNTS.items()
        },
        **{
            name: pc.match_substring_regex(vocabulary, pattern)
            for name, pattern in WORD_COUNTS.items()
        },
    }
    return {
        name: words.total(values.to_numpy(zero_copy_only=False).take(word_ids))
        for name, values in vocab_stats.items()
    }


def _diversity_counts(words: WordSpans, word_ids: np.ndarray) -> dict[str, np.ndarray]:
    text_word_keys = words.owner << 32 | word_ids
    unique_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    max_frequency = np.zeros_like(words.counts)
    np.maximum.at(max_frequency, unique_keys >> 32, frequencies)
    return {
        "n_distinct_words": np.bincount(
            unique_keys >> 32, minlength=len(max_frequency)
        ),
        "n_top_word": max_frequency,
        "n_stutters": words.total(np.diff(text_word_keys, prepend=-1) == 0),
    }


def _count_repeated_words(words: WordSpans, word_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= words.first[words.owner + 1]
    )
    if not len(starts):
        return np.zeros_like(words.counts)
    rows = np.column_stack(
        [
            words.owner[starts].astype(word_ids.dtype),
            sliding_window_view(word_ids, REPEAT_WINDOW)[starts],
        ]
    )
    ngrams = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return words.total(in_repeated_ngram)


def _line_counts(words: WordSpans) -> dict[str, np.ndarray]:
    starts, ends, last_words = words.lines()
    text_idx = words.owner[last_words]
    unique_keys = np.unique(
        text_idx << 32
        | words.excerpts(starts, ends).dictionary_encode().indices.to_numpy()
    )
    n_lines = np.bincount(text_idx, minlength=len(words.counts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(unique_keys >> 32, minlength=len(n_lines)),
    }


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` statistics for a batch of non-null texts."""
    words = WordSpans(texts)
    vocabulary, word_ids = words.vocabulary()
    return {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words, word_ids),
        **_character_counts(words, vocabulary, word_ids),
        **_diversity_counts(words, word_ids),
        **_line_counts(words),
    }


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns, computed over the full `text`. All are 0 for null or blank text.

    - `word_chars`: total code points in words.
    - `n_top_word`: occurrences of the most frequent word.
    - `n_stutters`: words identical to the previous word.
    - `n_repeat_words`: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line.
    """
    return with_computed_columns(
        docs,
        count_texts,
        ", ".join(f"{name} bigint" for name in COUNTS),
        text_or_empty(),
    )
