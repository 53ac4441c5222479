"""Byte-pair encoding (BPE) and decoding of text, with incremental re-encoding after edits.

All operations are narrow transformations, with no shuffle. Rows are processed independently, without
deduplication or truncation. Other columns pass through unchanged, including nulls, unless an output
column of the same name replaces them. Empty input produces empty output.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm.batches import share, text_or_empty, with_computed_columns
from ridetide.llm.prefix_tables import Encoder
from ridetide.llm.vocabulary import Vocabulary

# Larger than the default slice size, because bigger slices contain more shared prefixes.
ENCODE_BATCH_SIZE = 4 << 20

# Number of pieces before an edit whose boundaries may change when the text is re-split, e.g. `'r` + `e`.
LOOK_AHEAD_PIECES = 3

# A pre-tokenised piece of text and its prefix table: the last token of each byte prefix.
Piece = tuple[str, Sequence[int]]

_OUTPUTS = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}
_EDITABLE_SCHEMA = "text string, token_ids array<int>, pieces array<struct<text: string, last_tokens: array<int>>>"


def edit_pieces(
    vocabulary: Vocabulary,
    pieces: Sequence[Piece],
    start: int,
    end: int,
    replacement: str,
) -> list[Piece]:
    """Return the pieces after replacing the code points in `[start, end)`, with both offsets clamped to the text.

    The text is re-split from just before the edit until a boundary matches an old one. A piece with an unchanged
    start offset reuses its prefix table up to the edit, so appending only computes entries for the new bytes.
    """
    old_text = "".join(text for text, _ in pieces)
    start = min(max(start, 0), len(old_text))
    end = min(max(end, start), len(old_text))
    offsets = list(accumulate((len(text) for text, _ in pieces), initial=0))
    index_by_offset = {offset: index for index, offset in enumerate(offsets[:-1])}
    n_unchanged = max(bisect_left(offsets, start) - LOOK_AHEAD_PIECES, 0)
    new_pieces = list(pieces[:n_unchanged])
    for match in vocabulary.splitter.finditer(
        old_text[:start] + replacement + old_text[end:], offsets[n_unchanged]
    ):
        old_offset = match.start() - len(replacement) + end - start
        if old_offset >= end and old_offset in index_by_offset:
            return [*new_pieces, *pieces[index_by_offset[old_offset] :]]
        cached_prefix = ()
        if match.start() < start and match.start() in index_by_offset:
            cached_prefix = pieces[index_by_offset[match.start()]][1][
                : len(match[0][: start - match.start()].encode())
            ]
        new_pieces.append(
            (match[0], vocabulary.last_tokens(match[0].encode(), cached_prefix))
        )
    return new_pieces


def _build_editable_columns(
    vocabulary: Vocabulary, rows: list[list[Piece]]
) -> dict[str, list]:
    return {
        "text": ["".join(text for text, _ in pieces) for pieces in rows],
        "token_ids": [
            [
                token
                for text, table in pieces
                for token in vocabulary.read_back(text.encode(), table)
            ]
            for pieces in rows
        ],
        "pieces": rows,
    }


class BytePairCodec:
    """BPE codec backed by a broadcast vocabulary. Input text is never parsed as a special token."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._encoder = share(spark, Encoder(vocabulary))

    def encode(
        self, docs: DataFrame, output_cols: Sequence[str] = ("token_ids",)
    ) -> DataFrame:
        """Encode `text` and add `output_cols` in a single pass. Null or empty text produces no tokens.

        - `token_ids`: the token ids.
        - `packed_ids`: the ids as little-endian unsigned 32-bit integers, the format used in training files.
        - `decoded`: the bytes that the ids decode to.
        """
        encoder = self._encoder

        def encode_batch(texts: pa.Array) -> dict:
            ids = encoder.value.encode(texts)
            return {
                "token_ids": ids,
                "packed_ids": (
                    row.values.to_numpy().astype("<u4").tobytes() for row in ids
                ),
                "decoded": (
                    encoder.value.decode(ids) if "decoded" in output_cols else None
                ),
            }

        schema_ddl = ", ".join(f"{name} {_OUTPUTS[name]}" for name in output_cols)
        return with_computed_columns(
            docs,
            encode_batch,
            schema_ddl,
            text_or_empty(),
            slice_size=ENCODE_BATCH_SIZE,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `token_ids` into the binary column `decoded`; null if the array is null or has a null or unknown id."""
        encoder = self._encoder
        return with_computed_columns(
            encoded_df,
            lambda ids: {"decoded": encoder.value.decode(ids)},
            "decoded binary",
            F.col("token_ids"),
        )

    def encode_for_editing(self, docs: DataFrame) -> DataFrame:
        """Like `encode`, but also add `pieces`, the prefix tables required by `edit`. Null text becomes empty."""
        return self._with_pieces(
            docs,
            lambda vocabulary, text: edit_pieces(vocabulary, [], 0, 0, text),
            text_or_empty(),
        )

    def edit(
        self, encoded_df: DataFrame, start: Column, end: Column, replacement: Column
    ) -> DataFrame:
        """Replace the code points in `[start, end)` and update `text`, `token_ids` and `pieces`.

        Only the prefix tables near the edit are recomputed, but the ids match a full re-encode. A null offset
        means the end of the text, so two null offsets append. A null `replacement` deletes the range.
        """

        def apply_edit(
            vocabulary: Vocabulary, pieces: list[dict] | None, *edit_args
        ) -> list[Piece]:
            return edit_pieces(
                vocabulary,
                [(piece["text"], piece["last_tokens"]) for piece in pieces or ()],
                *edit_args,
            )

        offsets = (
            F.coalesce(offset.cast("bigint"), F.lit(2**62)) for offset in (start, end)
        )
        return self._with_pieces(
            encoded_df,
            apply_edit,
            F.col("pieces"),
            *offsets,
            F.coalesce(replacement, F.lit("")),
        )

    def _with_pieces(
        self, df: DataFrame, build_pieces: Callable[..., list[Piece]], *inputs: Column
    ) -> DataFrame:
        encoder = self._encoder

        def compute_columns(*arrays: pa.Array) -> dict[str, list]:
            vocabulary = encoder.value.vocabulary
            rows = zip(*(array.to_pylist() for array in arrays))
            return _build_editable_columns(
                vocabulary, [build_pieces(vocabulary, *row) for row in rows]
            )

        return with_computed_columns(df, compute_columns, _EDITABLE_SCHEMA, *inputs)
