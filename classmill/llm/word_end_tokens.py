"""Encoding texts with a lower-casing BPE that marks the ends of words, each distinct word of a batch only once.

Such a tokenizer drops white space, so no token spans it, and a space is free to stand for the end-of-word mark. That
makes the vocabulary a plain byte-level one, which `tiktoken` merges several times faster than `tokenizers`.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from classmill.llm.arrays import byte_view, list_column, split_words, restore_order
from classmill.llm.tokenizing import PRINTABLE_BYTES, TextEncoder, text_encoder

# The steps before merging that this module can stand in for, as a tokenizer's file states them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Short words of Latin and Cyrillic letters and common signs. Composition leaves them alone, their lower case does not
# depend on context, and all versions of Unicode agree on their classes. Other words go through `tokenizers`.
NON_PLAIN_CHAR_PATTERN = r"[^!-~\x{a1}-\x{24f}\x{400}-\x{45f}\x{2010}-\x{2027}]"
MAX_PLAIN_BYTES = 256
# `SPLIT_PATTERN` for plain words, each of which is followed by a line feed.
PLAIN_SPLIT = re.compile(
    r"[^\W\d_²³¹¼-¾]+|[\n\d²³¹¼-¾]|'(?:s|t|re|ve|m|ll|d)|(?:[^\w\n]|_)+"
)


class WordEndEncoder:
    """A tokenizer for which `marks_word_ends` holds. It adds no special tokens, padding or truncation."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        model = json.loads(content)["model"]
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._unusual = "|".join([NON_PLAIN_CHAR_PATTERN, *map(re.escape, added)])
        ranks = _build_mergeable_ranks(model)
        self._by_rank = Encoding(
            "word ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )
        self._line_feed = ranks[b"\n "]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        data, offsets = byte_view(texts)
        words, bounds = split_words(
            data, offsets, (data != ord(" ")) & (data != ord("\n"))
        )
        distinct = words.dictionary.cast(pa.large_string())
        too_long = pc.greater(pc.binary_length(distinct), MAX_PLAIN_BYTES)
        unusual = pc.or_(
            pc.match_substring_regex(distinct, self._unusual), too_long
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._plain_ids(distinct.filter(~unusual)),
            self._unusual_ids(distinct.filter(unusual)),
        ]
        place = restore_order(
            np.arange(len(unusual)), np.argsort(unusual, kind="stable")
        )
        ids = pa.concat_arrays(encoded).take(place[words.indices.to_numpy()])
        return list_column(ids.values, ids.offsets.to_numpy()[bounds])

    def _plain_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode all words as one text, in which a line feed follows each, and part the ids at those."""
        data, offsets = byte_view(words)
        lines = np.insert(data, offsets[1:], ord("\n")).tobytes().decode().lower()
        ids = self._by_rank.encode_to_numpy(
            " ".join([*PLAIN_SPLIT.findall(lines), ""])
        ).astype(np.int32)
        ends = np.flatnonzero(ids == self._line_feed)
        return list_column(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _unusual_ids(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def fastest_encoder(content: bytes) -> WordEndEncoder | TextEncoder:
    """The worker's encoder for any tokenizer file. It uses one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        WordEndEncoder(content)
        if is_word_end_bpe(json.loads(content))
        else text_encoder(content)
    )


def is_word_end_bpe(definition: dict) -> bool:
    """Whether this is such a BPE, with a token for every byte in and at the end of a word, and ids by merge order."""
    model = definition["model"]
    if not (
        (definition["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and model.get("type") == "BPE"
        and model.get("end_of_word_suffix") == "</w>"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
    ):
        return False
    vocabulary = model["vocab"]
    added = definition["added_tokens"]
    singles = [
        rank
        for token, rank in vocabulary.items()
        if len(token.removesuffix("</w>")) == 1
    ]
    in_order = [
        *sorted(singles),
        *[vocabulary["".join(pair)] for pair in _parse_merges(model)],
    ]
    plainly_added = all(
        not token["normalized"] and re.fullmatch("[!-~]+", token["content"])
        for token in added
    )
    return len(singles) == 512 and in_order == sorted(set(in_order)) and plainly_added


def _parse_merges(model: dict) -> list[tuple[str, str]]:
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]


def _build_mergeable_ranks(model: dict) -> dict[bytes, int]:
    """The tokens that the merges can reach, as bytes. Merging those by rank is the same as merging by pair.

    A merge is reached unless, while its two halves are being built, an earlier merge joins across the seam.
    """
    vocabulary = model["vocab"]
    merges = _parse_merges(model)
    rank_of = {pair: vocabulary["".join(pair)] for pair in merges}
    halves = {"".join(pair): pair for pair in merges}
    reached = {token for token in vocabulary if len(token.removesuffix("</w>")) == 1}

    def seam_holds(left: str, right: str) -> bool:
        while left in halves or right in halves:
            # Undo the later of the two last merges. Of equal merges the one on the left comes first.
            if vocabulary[left] > vocabulary[right]:
                until, left = vocabulary[left], halves[left][1]
            else:
                until = vocabulary[right] + 1
                right = halves[right][0]
            if rank_of.get((left, right), until) < until:
                return False
        return True

    for left, right in merges:
        if left in reached and right in reached and seam_holds(left, right):
            reached.add(left + right)
    shifted = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100))
    return {
        token.replace("</w>", " ")
        .translate(shifted)
        .encode("latin-1"): vocabulary[token]
        for token in reached
    }
