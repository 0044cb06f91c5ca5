"""Distributed DC3 suffix sorting, using the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples starting at positions 1 and 2 modulo 3 (the *sample*) and name each by its rank.
2. Recursively rank the suffixes of the reduced text formed by those names, which is two thirds as long.
3. Merge the remaining suffixes with the sample suffixes. A shift of at most two moves any pair of suffixes into the
   sample, so two symbols and a sample rank are enough to compare them.
4. Compare adjacent suffixes in the resulting suffix array to find runs with a common prefix.

Suffixes are sorted only to a given depth, so the recursion ends after log3(depth) levels regardless of repeat length.
A text is a table of blocks (`block`, `symbols`) of positive symbols. Zero separates strings, strings never span
blocks, and only suffixes with at least `depth` symbols left in their string are included.

Every sort is a sample sort: each block sorts and deduplicates its suffixes locally, sampled splitters partition the
keys into ranges of bounded size, and each range merges the records it receives and returns their ranks. Within a
block, sample suffixes use local ranks instead of global ranks to keep the sort keys short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from classmill.llm.arrays import (
    mark_run_starts,
    lexicographic_argsort,
    narrowed,
    lengths_to_offsets,
    reduce_over_runs,
    pack,
    unpack,
    restore_order,
)
from classmill.llm.exchange import (
    query_shards,
    apply_replies,
    map_blocks,
    repartition_by_block,
    materialize_blocks,
)
from classmill.workspace import drop_scratch_tables

SAMPLES_PER_RANGE = 48
MAX_SAMPLES = 1 << 20
MIN_MERGE_DEPTH = 5
# Block-local ranks of the sample suffixes, and the delta-encoded global rank for each local rank.
SAMPLE_SCHEMA = "block bigint, sample binary, rank_steps binary"


# Columnar records: one array per field, each in the smallest dtype that fits.
Records = Sequence[np.ndarray]


@dataclass(frozen=True)
class _TupleComparator:
    """Compares suffixes symbol by symbol. Used for the sample triples and for the base case of the recursion."""

    depth: int
    sample_only: bool = False

    def records(
        self, symbols: np.ndarray, starts: np.ndarray, sample_ranks: np.ndarray | None
    ) -> Records:
        return [symbols[offset:].take(starts) for offset in range(self.depth)]

    def order(self, records: Records) -> np.ndarray:
        return lexicographic_argsort(records)

    def new_prefix(self, sorted_records: Records) -> np.ndarray:
        return mark_run_starts(*sorted_records)


@dataclass(frozen=True)
class _CoverComparator:
    """Compares suffixes using the ranks of the sample suffixes.

    Each record holds the start position modulo 3, the ranks of the next sample suffixes at 1 and 2 modulo 3, the first
    two symbols, and the trailing symbols up to `depth` that a sample rank may not cover.
    """

    depth: int
    sample_only = False

    @property
    def inner_depth(self) -> int:
        return (self.depth - 2) // 3

    def records(
        self, symbols: np.ndarray, starts: np.ndarray, sample_ranks: np.ndarray
    ) -> Records:
        triple_index = starts // 3
        mod2_offset = len(symbols[1::3]) + 1
        residues = (starts - 3 * triple_index).astype(np.uint8)
        offsets = [0, 1, *range(3 * self.inner_depth, self.depth)]
        next_ranks = sample_ranks.take(triple_index + (residues >> 1)), sample_ranks[
            mod2_offset:
        ].take(triple_index)
        return [
            residues,
            *next_ranks,
            *[symbols[offset:].take(starts) for offset in offsets],
        ]

    def order(self, records: Records) -> np.ndarray:
        """Sort the sample suffixes, sort the rest using the sample suffix that follows each, and merge the two."""
        residues = records[0]
        ranks = records[1:3]
        head = records[3:5]
        tail = records[5:]

        def build_sort_keys(shift: int, *groups: tuple[int, np.ndarray]) -> Records:
            """Build sort keys for (residue, rows) groups. `shift` must move every residue into the sample."""
            fields = [
                [*head[:shift], ranks[(residue + shift) % 3 - 1], *tail[shift:]]
                for residue, _ in groups
            ]
            return [
                np.concatenate(
                    [column.take(rows) for column, (_, rows) in zip(field, groups)]
                )
                for field in zip(*fields)
            ]

        mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))
        sample = np.concatenate([mod1, mod2]).take(
            lexicographic_argsort(build_sort_keys(0, (1, mod1), (2, mod2)))
        )
        mod0 = mod0.take(lexicographic_argsort(build_sort_keys(1, (0, mod0))))
        # Both merges count the preceding non-sample suffixes, so subtract them once to avoid double counting.
        positions = -np.arange(len(mod0))
        for residue in (1, 2):
            sample_rows = sample.compress(residues.take(sample) == residue)
            merged = lexicographic_argsort(
                build_sort_keys(residue, (0, mod0), (residue, sample_rows)),
                merging=True,
            )
            positions += np.flatnonzero(merged < len(mod0))
        order = np.full(len(residues), -1)
        order[positions] = mod0
        order[np.flatnonzero(order < 0)] = sample
        return order

    def new_prefix(self, sorted_records: Records) -> np.ndarray:
        """Flag suffixes whose prefix differs from the previous one, using a shift that moves both into the sample."""
        residues, rank_at_1, rank_at_2 = sorted_records[:3]
        residue_diff = np.diff(residues.astype(np.int8))
        differs = mark_run_starts(*sorted_records[3:])
        for delta, (previous, current) in enumerate(
            [(rank_at_1,) * 2, (rank_at_1, rank_at_2), (rank_at_2, rank_at_1)]
        ):
            differs[1:] |= ((residue_diff == delta) | (residue_diff == delta - 3)) & (
                previous[:-1] != current[1:]
            )
        return differs


_Comparator = _TupleComparator | _CoverComparator


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts the suffixes of a text of about `size` symbols.

    Each task holds one block, or one range of about `range_size` suffixes, at a time. Suffix shuffles are larger than
    triple shuffles, so they are split across multiple `passes` to reduce peak disk usage.
    """

    size: int
    range_size: int = 400_000
    passes: int = 3

    def ranks(self, text: DataFrame, depth: int) -> DataFrame:
        """Return (`block`, `ranks`), ranking each position by its first `depth` symbols. Excluded positions get 0."""
        return self._per_position(*self._sorted_runs(text, depth), "ranks")

    def least_owners(self, text: DataFrame, depth: int) -> DataFrame:
        """Return (`block`, `least`): per position, the minimum owner among suffixes sharing its first `depth` symbols.

        `text` must also have an `owners` column with one integer per position. Excluded positions get 0.
        """
        return self._per_position(*self._sorted_runs(text, depth), "least")

    def _sorted_runs(
        self, text: DataFrame, depth: int
    ) -> tuple[DataFrame, _Comparator]:
        """Rank the sample, then sort the suffixes within each block. Drops `text` if it is a scratch table."""
        if depth < MIN_MERGE_DEPTH:
            runs = self._sort_blocks(text, _TupleComparator(depth))
            drop_scratch_tables(text)
            return runs, _TupleComparator(depth)
        triple_comparator = _TupleComparator(3, sample_only=True)
        cover_comparator = _CoverComparator(depth)
        sorted_triples = self._sort_blocks(
            text.select("block", "symbols"), triple_comparator
        )
        reduced_text = self._per_position(
            sorted_triples, triple_comparator, "symbols", _build_reduced_text
        )
        sample_ranks = self._merge_runs(
            *self._sorted_runs(reduced_text, cover_comparator.inner_depth),
            _to_sample_row,
            SAMPLE_SCHEMA,
        )
        symbols, sample = (
            repartition_by_block(df, self._blocks).hint("merge")
            for df in (text, sample_ranks)
        )
        runs = self._sort_blocks(symbols.join(sample, "block"), cover_comparator)
        drop_scratch_tables(text, sample_ranks)
        return runs, cover_comparator

    def _sort_blocks(self, text: DataFrame, comparison: _Comparator) -> DataFrame:
        sort = partial(
            _sort_block, comparison=comparison, sample_step=self._sample_step
        )
        schema = ", ".join(
            [*map(" ".join, text.dtypes), "places binary", "samples array<binary>"]
        )
        return materialize_blocks(map_blocks(text, sort, schema), packed=True)

    def _per_position(
        self,
        runs: DataFrame,
        comparison: _Comparator,
        output_column: str,
        reorder: Callable = np.asarray,
    ) -> DataFrame:
        def expand_to_positions(block: dict, values_by_rank: np.ndarray) -> dict:
            values = narrowed(values_by_rank).take(
                reorder(unpack(block["places"], narrow=True))
            )
            return {"block": [block["block"]], output_column: [pack(values)]}

        return self._merge_runs(
            runs,
            comparison,
            expand_to_positions,
            f"block bigint, {output_column} binary",
        )

    def _merge_runs(
        self, runs: DataFrame, comparison: _Comparator, finalize: Callable, schema: str
    ) -> DataFrame:
        """Merge the sorted runs by range, drop their scratch table, and return the output of `finalize` for each block.

        `finalize` receives the block with its local ranks (`places`), and an array mapping each local rank to its
        global rank, or to its minimum owner if `runs` has an `owners` column.
        """
        splitters = self._splitters(runs, comparison.depth)
        has_owners = "owners" in runs.columns
        broadcast_splitters = runs.sparkSession.sparkContext.broadcast(splitters)
        distinct_counts = runs.sparkSession.sparkContext.accumulator(
            {}, _RangeAccumulatorParam()
        )

        def build_request(block: dict, range_ids: range) -> tuple[Records, np.ndarray]:
            symbols, local_ranks = (
                unpack(block[name], narrow=True) for name in ("symbols", "places")
            )
            starts = np.zeros(int(local_ranks.max(initial=0)) + 1, np.int64)
            starts[local_ranks] = np.arange(len(local_ranks))
            bounds = _range_bounds(
                symbols, starts[1:], broadcast_splitters.value, range_ids
            )
            records = comparison.records(
                symbols, starts[1:][bounds[0] : bounds[-1]], _unpack_sample_ranks(block)
            )
            if "rank_steps" in block:
                records[1:3] = map(
                    np.cumsum(unpack(block["rank_steps"])).take, records[1:3]
                )
            if has_owners:
                records.append(
                    unpack(block["owners"], narrow=True)[bounds[0] : bounds[-1]]
                )
            return records, np.repeat(range_ids, np.diff(bounds))

        def merge_range(range_id: int, records: np.ndarray) -> np.ndarray:
            keys = list(map(narrowed, records[:-1] if has_owners else records))
            order = comparison.order(keys)
            is_run_start = comparison.new_prefix([field.take(order) for field in keys])
            if has_owners:
                return restore_order(
                    reduce_over_runs(np.minimum, records[-1][order], is_run_start),
                    order,
                )[None]
            distinct_counts.add({range_id: int(np.count_nonzero(is_run_start))})
            return np.stack(
                [
                    np.full(len(order), range_id),
                    restore_order(np.cumsum(is_run_start), order),
                ]
            )

        passes = 1 if comparison.sample_only else self.passes
        replies = query_shards(
            runs.drop("samples"), build_request, merge_range, len(splitters) + 1, passes
        )
        rank_offsets = lengths_to_offsets(
            [
                distinct_counts.value.get(range_id, 0)
                for range_id in range(len(splitters) + 1)
            ]
        )

        def handle_reply(block: dict, reply: np.ndarray | None) -> dict:
            if reply is None:
                return finalize(block, np.zeros(1, np.int64))
            return finalize(
                block,
                np.append(
                    0, reply[0] if has_owners else rank_offsets[reply[0]] + reply[1]
                ),
            )

        merged = materialize_blocks(
            apply_replies(
                runs.select("block", "places"),
                self._blocks,
                [replies],
                handle_reply,
                schema,
            ),
            packed=True,
        )
        drop_scratch_tables(runs, *replies)
        broadcast_splitters.destroy()
        return merged

    def _splitters(self, runs: DataFrame, depth: int) -> np.ndarray:
        """Return the lower-bound prefix of every range except the first, using at most about `MAX_SAMPLES` samples."""
        samples = sorted(runs.select(explode("samples")).toArrow()[0].to_pylist())
        stride = max(1, self.range_size // self._sample_step)
        return (
            np.frombuffer(b"".join(dict.fromkeys(samples[stride::stride])), ">i8")
            .astype(np.int64)
            .reshape(-1, depth)
        )

    @property
    def _sample_step(self) -> int:
        return max(self.range_size // SAMPLES_PER_RANGE, self.size // MAX_SAMPLES, 1)

    @property
    def _blocks(self) -> int:
        return self.size // self.range_size + 1


def _to_sample_row(block: dict, ranks: np.ndarray) -> dict:
    return {
        "block": [block["block"]],
        "sample": [block["places"]],
        "rank_steps": [pack(np.diff(ranks, prepend=0))],
    }


def _sort_block(block: dict, comparison: _Comparator, sample_step: int) -> dict:
    """Add `places` (each suffix's local dense rank) and `samples` (evenly spaced distinct prefixes) to the block."""
    symbols = unpack(block["symbols"], narrow=True)
    starts = _suffix_starts(symbols, comparison)
    records = comparison.records(symbols, starts, _unpack_sample_ranks(block))
    order = comparison.order(records)
    starts = starts.take(order)
    is_run_start = comparison.new_prefix([field.take(order) for field in records])
    local_ranks = np.zeros(len(symbols), np.uint32)
    local_ranks[starts] = np.cumsum(is_run_start, dtype=np.uint32)
    run_starts = np.flatnonzero(is_run_start)
    if "owners" in block:
        block["owners"] = pack(
            np.minimum.reduceat(
                unpack(block["owners"], narrow=True).take(starts), run_starts
            )
        )
    sampled_starts = starts[
        run_starts[
            np.random.default_rng(block["block"]).integers(sample_step) :: sample_step
        ]
    ]
    samples = [
        symbols[start : start + comparison.depth].astype(">i8").tobytes()
        for start in sampled_starts
    ]
    return {
        name: [value]
        for name, value in {
            **block,
            "places": pack(local_ranks),
            "samples": samples,
        }.items()
    }


def _unpack_sample_ranks(block: dict) -> np.ndarray | None:
    return unpack(block["sample"], narrow=True) if "sample" in block else None


class _RangeAccumulatorParam(AccumulatorParam):
    """Accumulates one value per range. Updates are idempotent because a retried task reports the same value."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, acc: dict, updates: dict) -> dict:
        acc.update(updates)
        return acc


def _suffix_starts(symbols: np.ndarray, comparison: _Comparator) -> np.ndarray:
    is_valid, window_size = symbols != 0, 1
    while window_size < comparison.depth:
        step = min(window_size, comparison.depth - window_size)
        is_valid = is_valid[:-step] & is_valid[step:]
        window_size = window_size + step
    if comparison.sample_only:
        is_valid[::3] = False
    return np.flatnonzero(is_valid)


def _build_reduced_text(names: np.ndarray) -> np.ndarray:
    return np.concatenate([names[1::3], np.zeros(1, names.dtype), names[2::3]])


def _range_bounds(
    symbols: np.ndarray,
    sorted_starts: np.ndarray,
    splitters: np.ndarray,
    range_ids: range,
) -> np.ndarray:
    """Find the offsets of the given ranges in a block's sorted suffixes using a vectorized binary search."""
    count = len(sorted_starts)
    active_splitters = splitters[max(range_ids.start - 1, 0) : range_ids.stop]
    bounds = np.zeros(len(active_splitters), np.int64)
    indices = np.arange(len(active_splitters))
    prefixes = sliding_window_view(symbols, splitters.shape[1]) if count else None
    for bit in reversed(range(count.bit_length())):
        candidates = np.minimum(bounds + (1 << bit), count)
        difference = prefixes[sorted_starts[candidates - 1]] - active_splitters
        bounds = np.where(
            difference[indices, (difference != 0).argmax(axis=1)] < 0,
            candidates,
            bounds,
        )
    return np.concatenate([[0], bounds, [count]])[min(range_ids.start, 1) :][
        : len(range_ids) + 1
    ]
