"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
bytes. Each prefix therefore has exactly one valid last token: the one that ends there and is compatible
with the last token of the preceding prefix. The table of last tokens can be extended as bytes are
appended, and backtracking from any position gives the encoding of that prefix.
"""

import base64
import math
import os
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import regex

# Pre-tokenization regex: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANK_FILE = "byte_bpe_50k.tiktoken"


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the ranks of the pair whose merge produces `token`, or None if BPE merges never reach it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    if any(len(part) > 1 and ranks[part] > ranks[token] for part in parts):
        raise ValueError(f"Token {token!r} ranks before one of its parts")
    return ranks[parts[0]], ranks[parts[1]]


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its position in the merge order."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self.reachable = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or self.halves.get(rank)
        }
        self.splitter = regex.compile(SPLIT_PATTERN)

    @classmethod
    def load(cls, rank_file: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to `RANK_FILE` in `$TOKENIZER_DIR`."""
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE merges on the concatenated bytes of two tokens produce the same two tokens.

        Undoes their merges in reverse order. The pair is incompatible if, at any stage, the two tokens at the
        boundary would have merged before the merge just undone. Merges of equal rank apply left to right.
        """
        ranks = self.ranks
        tokens = self.tokens
        merges = self.halves
        rank_limit = math.inf
        while ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, cached_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of each prefix of `piece`, resuming from `cached_table` if provided."""
        table = list(cached_table)
        for end in range(len(table) + 1, len(piece) + 1):
            for start in reversed(range(end)):
                token = self.reachable.get(piece[start:end])
                if token is not None and (
                    not start or self.may_follow(table[start - 1], token)
                ):
                    table.append(token)
                    break
        return table

    def read_back(self, piece: bytes, table: Sequence[int]) -> list[int]:
        """Return the token ids of `piece` by backtracking through its `last_tokens` table.

        A piece that is in the vocabulary encodes as that single token, even if no merge produces it.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        token_ids, end = [], len(piece)
        while end:
            token_ids.append(table[end - 1])
            end -= len(self.tokens[token_ids[-1]])
        return token_ids[::-1]
