"""Sentence segmentation and hashed word feature extraction for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from classmill.llm.arrays import (
    binary_column,
    byte_view,
    sliding_uint64_view,
    mix64,
    split_words,
)

# Word prefixes of these byte lengths are also hashed, so that inflections of the same stem share features.
STEM_BYTES = (4, 5, 6, 7, 8)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
IS_LETTER = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Maps the UTF-8 prefixes of the Latin-1, general and CJK punctuation blocks to their character length in bytes.
PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts. A sentence ends at a line break, or at whitespace after `.`, `!` or `?`."""

    text_of: np.ndarray
    start: np.ndarray
    content: pa.Array
    sentence_of_word: np.ndarray
    words: pa.DictionaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        data, offsets = byte_view(texts)
        is_boundary = np.append(False, data == ord("\n"))
        is_boundary[2:] |= IS_SENTENCE_END[data[:-1]] & IS_SPACE[data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        content = binary_column(data, bounds).cast(pa.large_string())
        lowercase_data, lowercase_bounds = byte_view(pc.utf8_lower(content))
        words, word_bounds = split_words(
            lowercase_data, lowercase_bounds, _word_byte_mask(lowercase_data)
        )
        sentence_indices = np.repeat(np.arange(len(content)), np.diff(word_bounds))
        return cls(
            text_indices,
            bounds[:-1] - offsets[text_indices],
            content,
            sentence_indices,
            words,
        )

    def features(self) -> np.ndarray:
        """Return a row of 64-bit hashes per distinct word: the full word, then each stem (0 if the word is too short)."""
        data, offsets = byte_view(self.words.dictionary)
        prefixes = sliding_uint64_view(data)[offsets[:-1]]
        sizes = np.diff(offsets)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.words.dictionary.to_pylist()), np.uint64
        )
        stem_hashes = [
            mix64(prefixes << 64 - 8 * size) * (sizes >= size) for size in STEM_BYTES
        ]
        return np.stack([word_hashes, *stem_hashes], axis=1).view(np.int64)

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for features in the sorted `vocabulary`."""
        features = self.features()
        feature_indices = (
            pc.index_in(features.ravel(), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            .reshape(features.shape)
        )
        word_indices = self.words.indices.to_numpy()
        matched_positions = np.flatnonzero(
            (feature_indices >= 0).any(axis=1)[word_indices]
        )
        matches = feature_indices[word_indices[matched_positions]]
        pairs = np.unique(
            (
                self.sentence_of_word[matched_positions, None] * len(vocabulary)
                + matches
            )[matches >= 0]
        )
        return np.divmod(pairs, max(len(vocabulary), 1))


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = IS_LETTER[data]
    for prefix, size in PUNCTUATION.items():
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        is_word_byte[starts[:, None] + np.arange(size)] = False
    return is_word_byte
