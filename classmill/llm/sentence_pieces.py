"""SentencePiece encoding and decoding of a corpus, using shortest paths through the model's transducers.

Neither operation requires a shuffle. Each worker compiles the model once, and composes each distinct word with the
transducer only once per batch.

Texts are never truncated, and searching a run of text without spaces uses two bytes per character. Duplicate rows are
encoded independently, other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from classmill.llm.arrays import (
    byte_view,
    list_column,
    lengths_to_offsets,
    split_batches_by_size,
)
from classmill.llm.documents import select_texts
from classmill.llm.tokenizing import BATCH_BYTES, broadcast_file, encode_by_word
from classmill.llm.transducers import SPACE, PieceType, Normaliser, PieceTransducer
from classmill.tasks import Batches, map_batches

# Map Python's surrogate escapes to U+FFFD, since SentencePiece emits one replacement character per invalid byte.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text. Null or empty text produces no tokens.

    With `verify`, the ids are decoded and `round_trip` indicates whether the result matches the input. It is false if
    the normaliser changes the text, or if the text contains U+2581, which the model treats as a space.
    """
    model = broadcast_file(docs.sparkSession, model_file)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            codec = _load_codec(model.value)
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if verify:
                columns["round_trip"] = pc.equal(
                    codec.decode(columns["ids"]), batch["text"]
                )
            yield pa.record_batch(columns)

    corpus = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_batches(
        corpus,
        encode_batches,
        "doc_id bigint, ids array<int>" + ", round_trip boolean" * verify,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token `ids` and return `doc_id` and `text`.

    A null list is treated as empty. Null or out-of-vocabulary ids decode as the unknown token.
    """
    model = broadcast_file(encoded.sparkSession, model_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _load_codec(model.value).decode(batch["ids"]),
                }
            )

    ids = coalesce(col("ids").cast("array<int>"), array().cast("array<int>")).alias(
        "ids"
    )
    return map_batches(
        encoded.select(col("doc_id").cast("bigint"), ids),
        decode_batches,
        "doc_id bigint, text string",
    )


class PieceCodec:
    """A compiled SentencePiece model that encodes and decodes Arrow columns."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        self._normalise = Normaliser(model.normalizer_spec)
        self._pieces = PieceTransducer(model)
        self._fuses_unknowns = not model.trainer_spec.byte_fallback
        # Decoding lookup table: the mid-text surface forms of all ids, followed by their start-of-text forms.
        surfaces = [
            _surface_form(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        strip_leading_space = (
            model.normalizer_spec.add_dummy_prefix
            or model.normalizer_spec.remove_extra_whitespaces
        )
        initial_surfaces = [
            text[strip_leading_space and piece.piece[0] == SPACE :]
            for text, piece in zip(surfaces, model.pieces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])

    def encode(self, text: pa.Array) -> pa.ListArray:
        data, offsets = byte_view(
            pa.array(map(self._normalise, text.to_pylist()), pa.large_string())
        )
        is_word_start = (
            _mark_word_starts(data)
            if self._pieces.splits_at_words
            else np.zeros(len(data), bool)
        )
        ids = encode_by_word(data, offsets, is_word_start, self._encode_words)
        return self._fuse_unknowns(ids) if self._fuses_unknowns else ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_silent)
        unknown_id = self._pieces.unknown_id
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= vocab_size), unknown_id, flat_ids
        )
        nonempty_positions = np.append(
            np.flatnonzero(~self._is_silent[flat_ids]), len(flat_ids)
        )
        first_nonempty = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        flat_ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
        text_bytes = pc.binary_join(
            list_column(self._surfaces.take(flat_ids), offsets), pa.scalar(b"")
        )
        return pa.array(map(_decode_utf8, text_bytes.to_pylist()), pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        paths = self._pieces.shortest_paths(
            words.take(order).cast(pa.large_string()).to_pylist()
        )
        return list_column(*paths).take(pc.sort_indices(order))

    def _fuse_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        keep_mask = (flat_ids != self._pieces.unknown_id) | (
            np.roll(flat_ids, 1) != self._pieces.unknown_id
        )
        keep_mask[offsets[offsets < len(flat_ids)]] = True
        return list_column(flat_ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)


def _surface_form(piece: ModelProto.SentencePiece, unknown_surface: str) -> bytes:
    if piece.type == PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: unknown_surface}
        .get(piece.type, piece.piece.replace(SPACE, " "))
        .encode()
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte in each run of space markers."""
    marker = SPACE.encode()
    padded = np.append(data, np.zeros(2, np.uint8))
    mask = (data == marker[0]) & (padded[1:-1] == marker[1]) & (padded[2:] == marker[2])
    mask[len(marker) :] &= ~mask[: -len(marker)]
    return mask


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            INVALID_BYTE_REPLACEMENTS
        )
