"""Vectorised computation of the BPE prefix tables from `vocabulary`, for all pieces (pre-tokens) in a batch of texts.

Each distinct piece is encoded once, and the last token of each distinct prefix is computed once.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ridetide.llm.batches import to_list_array
from ridetide.llm.vocabulary import Vocabulary

# Character classes and contractions used by the split pattern.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# With fewer pieces than this remaining, a vectorised step costs more than processing them individually.
_FEW_PIECES = 64


def _pack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their zero-based offsets."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Encoder:
    """BPE encoder that stores a vocabulary's merges and a trie of its reversed tokens as lookup arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.size = max(vocabulary.tokens) + 1
        self.spellings = pa.array(
            map(vocabulary.tokens.get, range(self.size)), pa.binary()
        )
        self.lengths = pc.binary_length(self.spellings).fill_null(0).to_numpy()

        merges = [(rank, *pair) for rank, pair in vocabulary.halves.items() if pair]
        ranks, left_ids, right_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self.merges, self.merge_ranks = pd.Index(
            left_ids * self.size + right_ids
        ), np.append(ranks, self.size)
        self.formed_at, self.first_half, self.second_half = np.full((3, self.size), -1)
        self.formed_at[ranks], self.first_half[ranks], self.second_half[ranks] = (
            ranks,
            left_ids,
            right_ids,
        )

        suffixes = {b"": 0}
        for token in vocabulary.reachable:
            for start in reversed(range(len(token))):
                suffixes.setdefault(token[start:], len(suffixes))
        self.endings = pd.Index(
            [
                suffixes[suffix[1:]] * 256 + suffix[0] if suffix else -1
                for suffix in suffixes
            ]
        )
        self.ending_tokens = np.array(
            [vocabulary.reachable.get(suffix, -1) for suffix in suffixes]
        )

        self.classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        all_chars = (
            np.arange(len(self.classes), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, all_chars):
                self.classes[match.start() : match.end()] = char_class

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenise each text, returning its matches of the split pattern as bytes."""
        data, offsets = _pack_strings(texts.cast(pa.string()))
        classes = self.classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self.classes[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run; if it is an ASCII space, attach it to the next piece.
        after_space = (
            np.flatnonzero(
                (classes[:-1] == _SPACE) & is_split[1:-1] & ~is_text_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        while (is_continuation := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation
        is_split[last_space] = True
        is_split[after_space] = data[last_space] != 0x20

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for step, letter in enumerate(contraction, 1):
                starts = starts[
                    ~is_text_boundary[starts + step]
                    & (data.take(starts + step, mode="clip") == letter)
                ]
            is_split[starts + 1], is_split[starts + 1 + len(contraction)] = False, True

        splits = np.flatnonzero(is_split).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return to_list_array(pieces, np.diff(np.searchsorted(splits, offsets)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must be non-null."""
        pieces = self.split(texts)
        distinct = pieces.values.dictionary_encode()
        order = pc.sort_indices(distinct.dictionary).to_numpy()
        encodings = (
            self._read_back(distinct.dictionary.take(order))
            .take(np.argsort(order))
            .take(distinct.indices)
        )
        return pa.ListArray.from_arrays(
            encodings.offsets.take(pieces.offsets), encodings.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= self.size)))
        decoded = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _read_back(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of sorted pieces by backtracking through their prefix tables."""
        data, offsets = _pack_strings(pieces)
        table = self._tables(data, offsets)
        exact_match_ids = pc.index_in(pieces, self.spellings).fill_null(-1).to_numpy()
        table[offsets[1:][exact_match_ids >= 0] - 1] = exact_match_ids[
            exact_match_ids >= 0
        ]
        is_token_end = np.zeros(len(data), bool)
        starts = offsets[:-1]
        ends = offsets[1:]
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.lengths[table[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        token_ends = np.flatnonzero(is_token_end)
        return to_list_array(
            table[token_ends], np.diff(np.searchsorted(token_ends, offsets))
        )

    def _tables(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the last token of every prefix of each piece. Pieces must be sorted so equal prefixes are adjacent."""
        table = np.empty(len(data), np.int32)
        positions = offsets[:-1].astype(np.intp)
        ends = offsets[1:]
        prefix_ids = np.zeros(len(positions), np.intp)
        depth = 0
        while len(positions) >= _FEW_PIECES:
            is_new_prefix = np.diff(prefix_ids * 256 + data[positions], prepend=-1) > 0
            prefix_ids = np.cumsum(is_new_prefix) - 1
            table[positions] = self._last_tokens(
                data, table, positions[is_new_prefix], depth
            )[prefix_ids]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
            depth = depth + 1
        for start, end in zip(positions - depth, ends):
            partial_table = table[start : start + depth].tolist()
            table[start:end] = self.vocabulary.last_tokens(
                data[start:end].tobytes(), partial_table
            )
        return table

    def _last_tokens(
        self, data: np.ndarray, table: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the valid token ending at each position, `depth` bytes into its piece, trying the shortest first."""
        last_tokens = np.empty(len(positions), np.int32)
        rows = np.arange(len(positions))
        suffix_ids = np.zeros_like(positions)
        while len(rows):
            suffix_ids = self.endings.get_indexer(suffix_ids * 256 + data[positions])
            last_tokens[rows] = tokens = self.ending_tokens[suffix_ids]
            is_active = tokens < 0
            candidates = np.flatnonzero(tokens >= 0)
            if depth:
                is_active[candidates] = ~self._may_follow(
                    table[positions[candidates] - 1].astype(np.int64),
                    tokens[candidates],
                )
            active = np.flatnonzero(is_active)
            rows = rows[active]
            positions = positions[active] - 1
            suffix_ids = suffix_ids[active]
            depth = depth - 1
        return last_tokens

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each `right` token can follow its `left` token (vectorised `Vocabulary.may_follow`)."""
        is_valid = np.empty(len(left), bool)
        rows = np.arange(len(left))
        rank_limit = self.size
        while len(rows):
            is_valid[rows] = is_unmerged = (
                self.merge_ranks[self.merges.get_indexer(left * self.size + right)]
                >= rank_limit
            )
            left_rank = self.formed_at[left]
            right_rank = self.formed_at[right]
            active = np.flatnonzero(
                is_unmerged & (np.maximum(left_rank, right_rank) >= 0)
            )
            rows = rows[active]
            left = left[active]
            right = right[active]
            split_left = (left_rank > right_rank)[active]
            rank_limit = np.where(split_left, left, right + 1)
            left = np.where(split_left, self.second_half[left], left)
            right = np.where(split_left, right, self.first_half[right])
        return is_valid
