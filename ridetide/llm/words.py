"""Vectorized word tokenization. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordSpans:
    """The words in a batch of texts, stored as byte ranges into one buffer of newline-terminated texts.

    `starts`, `ends` and `owner` (the word's text index) have one entry per word. `counts` has one per text.
    `text_starts` and `first` (the index of the text's first word) have one per text plus a final end offset.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.text_starts = np.concatenate(
            [[0], np.cumsum(pc.binary_length(terminated).to_numpy())]
        )
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.text_starts[-1]
        )
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Return the substrings at the given byte ranges, which must be sorted and non-overlapping."""
        offsets = np.concatenate([[0], np.column_stack([starts, ends]).ravel()]).astype(
            np.int32
        )
        with_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.excerpts(self.starts, self.ends).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, newline offset and last word index of each non-blank line."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends + 1])[:-1]
        cumulative_words = np.searchsorted(self.starts, ends)
        has_word = np.diff(cumulative_words, prepend=0) > 0
        return starts[has_word], ends[has_word], cumulative_words[has_word] - 1

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(word_values, dtype=np.int64)])[self.first]
        )
