"""NumPy and Arrow helpers for processing bounded, in-memory batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from classmill.tasks import Batches

LOW_32_MASK = (1 << 32) - 1


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets delimiting each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing `values` at consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_batches_by_size(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries so that `column` holds at most `target_bytes` bytes plus one value."""
    for batch in batches:
        offsets = byte_view(batch[column])[1]
        byte_bounds = np.linspace(
            0, offsets[-1], offsets[-1] // target_bytes + 1, endpoint=False
        )
        row_bounds = np.unique(
            np.append(np.searchsorted(offsets, byte_bounds), batch.num_rows)
        )
        for start, stop in zip(row_bounds, row_bounds[1:]):
            yield batch.slice(start, stop - start)


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words (runs of bytes in `word_mask`) and each text's offsets into those words."""
    is_word_start = word_mask.copy()
    is_word_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = word_mask[text_starts]
    word_bytes = data[word_mask]
    words = binary_column(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def index_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce `values` within each run and repeat the result for every row of that run."""
    return ufunc.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Undo the permutation `order`, returning `values` in the original row order."""
    restored = np.empty_like(values)
    restored[..., order] = values
    return restored


def lexicographic_argsort(
    columns: Iterable[np.ndarray], merging: bool = False
) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers, with the first column as the primary sort key.

    Packs as many leading bits as fit into one 64-bit key with the row index, so a single sort does most of the work of
    `np.lexsort`. Only groups of distinct rows that tie on that key are sorted further. Set `merging` for a faster sort
    when the input is a concatenation of a few sorted runs.
    """
    remaining = list(columns)
    row_ids = np.arange(len(remaining[0]))
    row_bits = len(row_ids).bit_length()
    keys = np.zeros_like(row_ids)
    free_bits = 63 - row_bits
    while remaining and free_bits:
        column = remaining.pop(0)
        bits = int(column.max(initial=0)).bit_length()
        if bits > free_bits:
            remaining.insert(0, column & (1 << bits - free_bits) - 1)
            column, bits = column >> bits - free_bits, free_bits
        keys <<= bits
        keys |= column
        free_bits -= bits
    if 63 - row_bits - free_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    keys <<= row_bits
    keys |= row_ids
    keys.sort(kind="stable" if merging else None)
    order = keys & (1 << row_bits) - 1
    if remaining:
        is_run_start = mark_run_starts(keys >> row_bits)
        run_ids = np.cumsum(is_run_start, dtype=np.uint32)
        needs_sort = np.zeros(len(row_ids) + 1, bool)
        needs_sort[
            run_ids[
                mark_run_starts(*[column.take(order) for column in remaining])
                & ~is_run_start
            ]
        ] = True
        tied = np.flatnonzero(needs_sort.take(run_ids))
        order[tied] = order[tied][
            lexicographic_argsort(
                [run_ids[tied], *[column.take(order[tied]) for column in remaining]]
            )
        ]
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits: unsigned up to 32 bits, otherwise int64."""
    return values.astype(_smallest_dtype(int(np.bitwise_or.reduce(values))), copy=False)


def pack(values: np.ndarray) -> bytes:
    """Serialize integers to a compressed blob, stored by byte plane. All-zero planes are omitted."""
    header = np.array([len(values), np.bitwise_or.reduce(values)], "<i8")
    planes = [(values >> shift).astype(np.uint8) for shift in _plane_shifts(header)]
    return header.tobytes() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpack(blob: bytes, narrow: bool = False) -> np.ndarray:
    """Deserialize the output of `pack` as int64, or as the smallest dtype that fits if `narrow` is set."""
    header = np.frombuffer(blob, "<i8", 2)
    values = np.zeros(
        header[0], _smallest_dtype(int(header[1])) if narrow else np.int64
    )
    shifts = _plane_shifts(header)
    body = pa.decompress(
        memoryview(blob)[header.nbytes :], len(values) * len(shifts), "zstd"
    )
    planes = np.frombuffer(body, np.uint8).reshape(len(shifts), len(values))
    for plane, step in zip(planes[::-1], np.diff([0, *shifts])[::-1].tolist()):
        values |= plane
        if step:
            values <<= step
    return values


def _plane_shifts(header: np.ndarray) -> list[int]:
    return (8 * np.flatnonzero(header[1:].view(np.uint8))).tolist()


def _smallest_dtype(bit_mask: int) -> np.dtype:
    return (
        np.min_scalar_type(bit_mask)
        if 0 <= bit_mask <= LOW_32_MASK
        else np.dtype(np.int64)
    )
