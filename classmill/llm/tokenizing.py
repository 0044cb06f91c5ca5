"""Text encoding with a saved tokenizer, deduplicating words so that each is encoded once per batch."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

from classmill.llm.arrays import (
    binary_column,
    byte_view,
    list_column,
    lengths_to_offsets,
)

BATCH_BYTES = 8 << 20
MAX_TOKENIZER_BYTES = 128 << 20
WORDS_PER_TEXT = 256
# Rank-based merging is quadratic in word length.
MAX_RANKED_CHARACTERS = 1 << 14
# Pre-tokenization regex used by byte-level tokenizers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Characters that regex engines may classify differently, depending on their Unicode version.
VERSION_SENSITIVE_CHARACTER = re.compile("[^\0-\u07ff\u2000-\u205f]")
# Lookup table of the bytes that can start a UTF-8 whitespace character.
MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. The file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_TOKENIZER_BYTES} bytes, which is too large for a tokenizer"
        )
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Encode texts by tokenizing each distinct word once. Tokens must not cross a boundary in `is_word_start`."""
    is_word_start = np.append(is_word_start, True)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = binary_column(data, word_offsets).dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return list_column(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
    )


class TextEncoder:
    """Encoder for a `tokenizers` JSON file. It does not add special tokens, pad or truncate.

    For a plain byte-level BPE, it encodes only distinct words and uses `tiktoken` wherever that gives the same ids.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        config = json.loads(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        can_split_words = _splits_before_spaces(config)
        self._token_bytes = self._token_sizes() if can_split_words else None
        self._by_rank = (
            _build_rank_encoder(config, self._tokenizer) if can_split_words else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._token_bytes is None:
            return pa.array(
                [self._ids(text.as_py()) for text in texts], pa.list_(pa.int32())
            )
        data, offsets = byte_view(texts)
        return encode_by_word(
            data, offsets, _mark_word_starts(data, offsets), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte offset, which is much cheaper than one call per word."""
        data, offsets = byte_view(words)
        can_concat = np.append(_mark_word_starts(data, offsets)[offsets[:-1]], False)
        can_concat[::WORDS_PER_TEXT] = False
        chunks = (
            binary_column(data, offsets[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.concatenate([self._ids(text) for text in chunks or [""]])
        return list_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        if (
            self._by_rank
            and len(text) < MAX_RANKED_CHARACTERS
            and not VERSION_SENSITIVE_CHARACTER.search(text)
        ):
            return np.array(self._by_rank.encode(text, allowed_special="all"), np.int32)
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _token_sizes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes


@lru_cache(maxsize=1)
def text_encoder(content: bytes) -> TextEncoder:
    """Return the worker's cached encoder for a tokenizer file. It defaults to one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(content)


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed, within the same text, by a byte that cannot start whitespace."""
    is_word_start = data == ord(" ")
    is_word_start[offsets[offsets > 0] - 1] = False
    space_indices = np.flatnonzero(is_word_start)
    is_word_start[space_indices[MAY_BEGIN_SPACE[data[space_indices + 1]]]] = False
    return is_word_start


def _splits_before_spaces(config: dict) -> bool:
    """Check for a plain byte-level BPE whose tokens cover every byte and never cross a `_mark_word_starts` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _build_rank_encoder(config: dict, tokenizer: Tokenizer) -> Encoding | None:
    """Build a `tiktoken` encoder that uses token ids as merge ranks, or return None if its output could differ.

    Ids must follow merge order, every token must encode to itself, and there can be at most one added token.
    """
    vocabulary = config["model"]["vocab"]
    merges = config["model"]["merges"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token: rank for token, rank in vocabulary.items() if token not in added_tokens
    }
    merged_ids = [vocabulary["".join(merge).replace(" ", "")] for merge in merges]
    has_unreachable_token = any(
        len(tokenizer.model.tokenize(token)) > 1 for token in ranks
    )
    if (
        has_unreachable_token
        or len(added_tokens) > 1
        or merged_ids != sorted(set(merged_ids))
    ):
        return None
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
    )
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in ranks.items()
    }
    return Encoding(
        "by rank",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_token(token: dict) -> bool:
    has_match_options = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not has_match_options and all(
        "!" <= character <= "~" for character in token["content"]
    )
