"""Subtractable document fingerprints based on invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher 2011).

Each distinct paragraph's digest is inserted into one cell in each of three rows. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cancels the paragraphs common to both texts. A *pure*
cell holds exactly one digest, which can be recovered and removed from its other cells (*peeling*). This exposes more
pure cells until the table is empty. If peeling stalls, the difference is too large for the sketch size, and the
comparison is retried with larger sketches.

A paragraph ends at a line break or at the first sentence boundary that makes it at least 64 characters long, and is
capped at 256 characters, so the rest of a long line can still match after an edit. Surrounding whitespace, blank lines,
paragraph order and duplicates are ignored. Null and blank texts have no paragraphs. Texts are never truncated.

All operations are column expressions over built-in functions, with no shuffles or Python UDFs.
Only non-empty cells are stored, and they are aggregated by sorting, so n paragraphs take O(n log n) time. The
expressions read only their input texts, so other columns, duplicate rows and empty tables are unaffected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

SENTENCE_END_PATTERN = r"(?:[.!?](?= )|[。！？])"
MIN_CHARACTERS = 64
MAX_CHARACTERS = 256
PARAGRAPH_PATTERN = rf"\S(?:[^\n]{{{MIN_CHARACTERS - 2},{MAX_CHARACTERS - 2}}}?{SENTENCE_END_PATTERN}|[^\n]{{0,{MAX_CHARACTERS - 1}}})"
SKETCH_ROWS = 3
SKETCH_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
MAX_ATTEMPTS = 16
PEELING_ROUNDS = 12
CELL_FIELDS = ("cell", "count", "digests", "checks")
DIFF_FIELDS = ("only_left", "only_right")


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(PARAGRAPH_PATTERN), 0)
    return array_distinct(
        transform(
            paragraphs, lambda paragraph: xxhash64(btrim(paragraph, lit(" \t\r\v\f")))
        )
    )


def sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build an IBLT of `digests` with `width` cells per row and return its non-empty cells."""
    return _let(
        lit(width),
        lambda width: _aggregate_cells(_to_cell_entries(_with_sign(digests, 1), width)),
    )


def sketch_text(text: Column | str) -> Column:
    """Build an input for `compare_sketched_texts`: the text's `sketch`, plus its `digests` for larger retries."""
    return _let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"), sketch(digests).alias("sketch")
        ),
    )


def to_fingerprint(cells: Column) -> Column:
    """Serialize a sketch's cells to a hexadecimal string of bounded length. Equal texts produce equal strings."""
    hex_cells = transform(
        cells, lambda cell: concat_ws(":", *[F.hex(cell[name]) for name in CELL_FIELDS])
    )
    return concat(lit("["), array_join(hex_cells, " "), lit("]"))


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Deserialize a sketch from the output of `to_fingerprint`."""

    def parse_cell(hex_cell: Column) -> Column:
        return _cell_struct(
            *[
                conv(split(hex_cell, ":")[i], 16, -10).cast("bigint")
                for i in range(len(CELL_FIELDS))
            ]
        )

    return transform(regexp_extract_all(fingerprint, lit("[0-9A-F:]+"), 0), parse_cell)


def diff_sketches(
    left: Column, right: Column, width: Column | int = SKETCH_WIDTH
) -> Column:
    """Subtract two sketches and peel the result into `only_left` and `only_right` digests, with a `complete` flag."""
    negated = transform(
        right,
        lambda cell: _cell_struct(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _let(
        lit(width),
        lambda width: _peel_cells(_aggregate_cells(concat(left, negated)), width),
    )


def compare_sketched_texts(left: Column, right: Column) -> Column:
    """Diff two `sketch_text` results, retrying with wider sketches until decoding is complete.

    Returns the `diff_sketches` fields, the final `width`, and `likeness`: the Jaccard similarity of the two paragraph
    sets, or 1 if both are empty.
    """

    def diff_with_retries(pair: Column) -> Column:
        left, right = pair["left"], pair["right"]

        def retry(state: Column, _: Column) -> Column:
            width = state["width"] * WIDTH_GROWTH_FACTOR
            signed_digests = concat(
                _with_sign(left["digests"], 1), _with_sign(right["digests"], -1)
            )
            next_attempt = _attempt_struct(
                _peel_cells(
                    _aggregate_cells(_to_cell_entries(signed_digests, width)), width
                ),
                width,
            )
            return when(state["outcome"]["complete"], state).otherwise(next_attempt)

        def build_result(state: Column) -> Column:
            diff = state["outcome"]
            left_size = size(left["digests"])
            jaccard = try_divide(
                left_size - size(diff["only_left"]),
                left_size + size(diff["only_right"]),
            )
            fields = [diff[name].alias(name) for name in (*DIFF_FIELDS, "complete")]
            return struct(
                *fields,
                state["width"].alias("width"),
                coalesce(jaccard, lit(1.0)).alias("likeness"),
            )

        first_attempt = _attempt_struct(
            diff_sketches(left["sketch"], right["sketch"]), lit(SKETCH_WIDTH)
        )
        return aggregate(
            sequence(lit(2), lit(MAX_ATTEMPTS)), first_attempt, retry, build_result
        )

    return _let(struct(left.alias("left"), right.alias("right")), diff_with_retries)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), body)[0]


def _attempt_struct(outcome: Column, width: Column) -> Column:
    return struct(outcome.alias("outcome"), width.cast("bigint").alias("width"))


def _cell_struct(*values: Column) -> Column:
    return struct(*[value.alias(name) for name, value in zip(CELL_FIELDS, values)])


def _with_sign(digests: Column, sign: int) -> Column:
    count = lit(sign).cast("bigint")
    return transform(
        digests, lambda digest: struct(digest.alias("digest"), count.alias("sign"))
    )


def _to_cell_entries(signed_digests: Column, width: Column) -> Column:
    """Expand each (`digest`, `sign`) pair into one cell entry per sketch row."""
    width = width.cast("bigint")

    def build_entries(item: Column) -> Column:
        digest = item["digest"]
        cell_ids = [
            row * width + pmod(xxhash64(digest, row + width), width)
            for row in range(SKETCH_ROWS)
        ]
        return array(
            [
                _cell_struct(cell_id, item["sign"], digest, xxhash64(digest))
                for cell_id in cell_ids
            ]
        )

    return flatten(transform(signed_digests, build_entries))


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate entries by cell and return the non-empty cells in sorted order."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xor_sums = [acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")]
        return _cell_struct(acc["cell"], acc["count"] + entry["count"], *xor_sums)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(sorted_entries, i)["cell"].eqNullSafe(
                get(sorted_entries, i - 1)["cell"]
            )

        def aggregate_runs(bounds: Column) -> Column:
            def aggregate_run(stop: Column, run_index: Column) -> Column:
                start = bounds[run_index]
                return aggregate(
                    F.slice(sorted_entries, start + 2, stop - start - 1),
                    sorted_entries[start],
                    merge_entry,
                )

            return transform(F.slice(bounds, 2, size(bounds)), aggregate_run)

        return _let(
            F.filter(sequence(lit(0), size(sorted_entries)), is_boundary),
            aggregate_runs,
        )

    cells = _let(sort_array(entries), aggregate_sorted)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _peel_cells(cells: Column, width: Column) -> Column:
    """Decode an IBLT by iteratively removing the digests found in pure cells."""

    def build_state(*values: Column) -> Column:
        return struct(
            *[
                value.alias(name)
                for name, value in zip(("cells", *DIFF_FIELDS, "moving"), values)
            ]
        )

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (xxhash64(cell["digests"]) == cell["checks"]),
        )
        return array_distinct(pure_cells["digests"])

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            inverse_entries = _to_cell_entries(
                concat(_with_sign(digests[0], -1), _with_sign(digests[1], 1)), width
            )
            recovered = [
                concat(state[side], digests[i]) for i, side in enumerate(DIFF_FIELDS)
            ]
            return build_state(
                _aggregate_cells(concat(state["cells"], inverse_entries)),
                *recovered,
                size(flatten(digests)) > 0,
            )

        pure_digests = array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return when(
            state["moving"] & (size(state["cells"]) > 0),
            _let(pure_digests, remove_digests),
        ).otherwise(state)

    def build_result(final_state: Column) -> Column:
        recovered = [sort_array(final_state[side]).alias(side) for side in DIFF_FIELDS]
        return struct(*recovered, (size(final_state["cells"]) == 0).alias("complete"))

    empty_digests = array().cast("array<bigint>")
    initial_state = build_state(cells, empty_digests, empty_digests, lit(True))
    return aggregate(
        sequence(lit(1), lit(PEELING_ROUNDS)), initial_state, peel_round, build_result
    )
