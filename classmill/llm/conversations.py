"""Repair the structure of conversations stored as rows of `conv_id`, `turn`, `role` and `text`.

Rows in a conversation are ordered by turn (nulls first), role and text. Each row gets the first fault that applies:
*blank* if its text is all ASCII whitespace, *duplicate* if an earlier row has the same role and text, or *truncated* if
its text does not end in `.`, `!` or `?`. Blank and duplicate rows are always dropped. Other rows are kept, relabeled or
deleted, and empty turns are inserted, to produce a valid role sequence at minimum cost (see `edit_search`). Roles are
identified by their first character: s(ystem), u(ser) or a(ssistant). Any other role is invalid.

Null roles and texts are treated as empty, and rows with a null `conv_id` form one conversation. Repeated rows count as
duplicates. Texts of any length are checked and preserved in full. Other columns are ignored, and empty input produces
empty output.

Conversations are split into *parts*. A task holds at most one part of a conversation, and only its outline (a
signature of roles and faults) is sent to Python. For long conversations, each part's best transitions are aggregated
up a tree, the root selects the minimum-cost path, and the resulting entry and goal states are propagated back down to
the parts. The result does not depend on the part size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    least,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_add,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from classmill.functions.numeric import ceil_divide, integer_divide
from classmill.llm import edit_search
from classmill.llm.documents import make_arrow_udf
from classmill.llm.edit_search import CLOSED, EMPTY, EditCosts, Transition, Step
from classmill.llm.exchange import iter_block_rows
from classmill.operators.ordering import with_row_number
from classmill.operators.relational import attach, salted_left_join
from classmill.tasks import Batches, map_batches, rebatch, compute_partition_count
from classmill.workspace import materialize, drop_scratch_tables

FAULTS = ("blank", "duplicate", "truncated")
REPAIR_METRICS = ("gaps", *FAULTS, "illegal", "cost")
WHITESPACE = " \t\n\v\f\r"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# [cost, end state] of the best transitions across a span of parts, indexed by entry state and ordered by audit string.
TRANSITIONS_SCHEMA = "array<array<array<bigint>>>"
BOUNDARY_STATES_SCHEMA = "array<struct<entry: int, goal: int>>"
REPAIR_SCHEMA = (
    "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 512
) -> DataFrame:
    """Repair conversations in parts of up to `part_rows` rows, returning one row per `conv_id` and `part` (0-based).

    Each row has the conversation's number of `parts`, counts of skipped turn numbers (`gaps`), of each fault and of
    `illegal` adjacent role pairs, and the repair's `cost`, `audit` string and `repaired` roles and texts. Cost ties are
    broken by the smallest `audit` in ASCII order. `turns` is scanned up to three times.
    """
    if min(costs) < 1 or part_rows < 2:
        raise ValueError("costs must be positive, and a part needs two rows at least")
    string_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    rows = turns.select("conv_id", col("turn").cast("bigint"), *string_columns)
    long_convs = materialize(
        rows.groupBy("conv_id").count().where(col("count") > part_rows)
    )
    max_rows = long_convs.agg(F.max("count")).first()[0]
    if not max_rows:
        drop_scratch_tables(long_convs)
        return _repair_parts(_group_short_conversations(rows), costs)
    parts = _split_long_conversations(
        attach(rows, long_convs, ["conv_id"], "left_semi"), part_rows
    )
    boundary_states = _find_boundary_states(
        parts, -(-max_rows // part_rows), part_rows, costs
    )
    long_parts = attach(parts, boundary_states, ["conv_id", "part"])
    return _repair_parts(
        _group_short_conversations(
            attach(rows, long_convs, ["conv_id"], "left_anti")
        ).unionByName(long_parts),
        costs,
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode `repair_conversations` output into rows of `conv_id`, `turn` (consecutive from 0), `role` and `text`."""
    sizes = parts.where(col("parts") > 1).select(
        "conv_id", "part", size("repaired").alias("size")
    )
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = materialize(
        sizes.select(
            "conv_id", "part", F.sum("size").over(preceding_parts).alias("start")
        )
    )
    exploded = attach(parts, offsets, ["conv_id", "part"], "left").select(
        "conv_id", "start", posexplode("repaired")
    )
    return exploded.select(
        "conv_id", (zeroifnull("start") + col("pos")).alias("turn"), "col.*"
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its summed metrics, concatenated `audit` and `repaired_sha256`.

    The digest covers the repaired turns formatted as `role:text` and joined by newlines. SHA-256 must be computed
    sequentially, so the parts of a long conversation are streamed through a single task, one part at a time.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    transcript = array_join(lines, "\n").cast("binary")
    digest = sha2(transcript, 256).alias("repaired_sha256")
    short_report = parts.where(col("parts") == 1).select(
        "conv_id", *REPAIR_METRICS, "audit", digest
    )
    long_parts = parts.where(col("parts") > 1).select(
        "conv_id", "part", *REPAIR_METRICS, "audit", transcript.alias("transcript")
    )
    arrow_schema = pa.schema(to_arrow_type(short_report.schema.toNullable()))

    def aggregate_parts(batches: Batches) -> Batches:
        for conv_id, conv_parts in groupby(
            iter_block_rows(batches), itemgetter("conv_id")
        ):
            totals, audits, hasher, separator = (
                dict.fromkeys(REPAIR_METRICS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {
                    name: min(total + part[name], (1 << 63) - 1)
                    for name, total in totals.items()
                }
                audits.append(part["audit"])
                if part["transcript"]:
                    hasher.update(separator + part["transcript"])
                    separator = b"\n"
            row = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": hasher.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    sorted_parts = long_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return short_report.union(
        map_batches(
            sorted_parts,
            lambda batches: rebatch(aggregate_parts(batches), 64),
            short_report.schema.toNullable(),
        )
    )


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_first("turn"), asc("role"), asc("text")]


def _annotate_fault(is_duplicate: Column) -> Column:
    """Build a struct of the row's fields, its `position` and the first `fault` that applies."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return struct(
        col("position").cast("bigint").alias("position"),
        "turn",
        "role",
        "text",
        fault.alias("fault"),
    )


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each short conversation into a single part. Both windows and the aggregation share one shuffle."""
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(*_turn_sort_order())
    )
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("position")
        )
        > 1
    )
    annotated = rows.withColumn("position", position).select(
        "conv_id", _annotate_fault(is_duplicate).alias("row")
    )
    return (
        annotated.groupBy("conv_id")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .withColumns(
            {
                "part": lit(0).cast("bigint"),
                "parts": lit(1).cast("bigint"),
                "before": lit(None).cast("struct<turn: bigint, role: string>"),
                "entry": lit(EMPTY),
                "goal": lit(CLOSED),
            }
        )
    )


def _split_long_conversations(rows: DataFrame, part_rows: int) -> DataFrame:
    """Split long conversations into a scratch table of parts. `before` holds the preceding row's turn and role."""
    dedup_key = sha2(to_json(struct("conv_id", "role", sha2("text", 256))), 256)
    numbered = materialize(
        with_row_number(rows, _turn_sort_order(), ["conv_id"]).withColumn(
            "said", unhex(dedup_key)
        )
    )
    key_counts = numbered.groupBy("said").agg(
        F.min("position").alias("first"), count("*").alias("times")
    )
    duplicates = materialize(key_counts.where(col("times") > 1).drop("times"))
    part = integer_divide(col("position") - 1, part_rows).alias("part")
    num_parts = ceil_divide(col("group_size"), part_rows).alias("parts")
    joined = salted_left_join(numbered, duplicates, "said", ["position"])
    annotated = joined.select(
        "conv_id",
        part,
        num_parts,
        _annotate_fault(col("position") > col("first")).alias("row"),
    )
    last_rows = numbered.where(
        (col("position") % part_rows == 0) & (col("position") < col("group_size"))
    )
    preceding_rows = last_rows.select(
        "conv_id",
        (part + 1).alias("part"),
        num_parts,
        struct("turn", "role").alias("before"),
    )
    combined = annotated.unionByName(
        preceding_rows, allowMissingColumns=True
    ).repartition(compute_partition_count(rows), "conv_id", "part")
    aggregations = [
        sort_array(collect_list("row")).alias("rows"),
        F.max("before").alias("before"),
    ]
    parts = materialize(combined.groupBy("conv_id", "part", "parts").agg(*aggregations))
    drop_scratch_tables(numbered, duplicates)
    return parts


def _build_signature() -> Column:
    def encode_row(row: Column) -> Column:
        initial = left(row["role"], lit(1))
        fault = row["fault"]
        fault_code = when(fault.isNull(), edit_search.SOUND).when(
            fault == "truncated", edit_search.TRUNCATED
        )
        return concat(
            when(initial.isin(*"sua"), initial).otherwise("?"),
            fault_code.otherwise(edit_search.USELESS),
        )

    return concat_ws(
        "",
        transform("rows", encode_row),
        when(col("part") == col("parts") - 1, edit_search.END_MARKER),
    )


def _find_boundary_states(
    parts: DataFrame, max_parts: int, fan_in: int, costs: EditCosts
) -> DataFrame:
    """Return each part's `entry` and `goal` states on the minimum-cost path through its conversation."""

    def compose_and_serialize(steps: list[Step]) -> list:
        return [
            [[transition.cost, transition.state] for transition in transitions]
            for transitions in edit_search.compose_steps(steps)
        ]

    def deserialize_steps(children: list) -> list[Step]:
        """Rebuild the steps, using each transition's index within its entry state in place of its audit string."""
        return [
            tuple(
                tuple(
                    Transition(str(index), *fields)
                    for index, fields in enumerate(transitions)
                )
                for transitions in child
            )
            for child in children
        ]

    def resolve_child_states(
        children: list, state: int, goal: int
    ) -> list[tuple[int, int]]:
        child_states = []
        for child, index in zip(
            children,
            edit_search.find_min_cost_path(
                deserialize_steps(children), state, goal
            ).audit,
        ):
            child_states.append((state, state := child[state][int(index)][1]))
        return child_states

    leaf_udf = _make_row_udf(
        parts,
        lambda outline: compose_and_serialize(edit_search.build_steps(outline, costs)),
        TRANSITIONS_SCHEMA,
    )
    merge_udf = _make_row_udf(
        parts,
        lambda children: compose_and_serialize(deserialize_steps(children)),
        TRANSITIONS_SCHEMA,
    )
    nodes = parts.select("conv_id", "part", leaf_udf(_build_signature()).alias("moves"))
    levels = []
    while fan_in ** len(levels) < max_parts:
        children = sort_array(collect_list(struct("part", "moves")))["moves"].alias(
            "children"
        )
        parents = nodes.groupBy(
            "conv_id", integer_divide(col("part"), fan_in).alias("parent")
        ).agg(children)
        levels.append(materialize(parents.withColumnRenamed("parent", "part")))
        nodes = levels[-1].select(
            "conv_id", "part", merge_udf("children").alias("moves")
        )

    states = nodes.select(
        "conv_id", "part", lit(EMPTY).alias("entry"), lit(CLOSED).alias("goal")
    )
    for level in reversed(levels):
        child_state = posexplode(
            _make_row_udf(parts, resolve_child_states, BOUNDARY_STATES_SCHEMA)(
                "children", "entry", "goal"
            )
        )
        exploded = attach(level, states, ["conv_id", "part"]).select(
            "conv_id", "part", child_state
        )
        states = exploded.select(
            "conv_id", (col("part") * fan_in + col("pos")).alias("part"), "col.*"
        )
    states = materialize(states)
    drop_scratch_tables(*levels)
    return states


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    rows, repair = col("rows"), col("repair")

    def get_previous(index: Column, field: str) -> Column:
        return when(index == 0, col("before")[field]).otherwise(
            get(rows, index - 1)[field]
        )

    def is_invalid_transition(row: Column, index: Column) -> Column:
        return ~concat(
            *[left(role, lit(1)) for role in (get_previous(index, "role"), row["role"])]
        ).isin(*VALID_ROLE_TRANSITIONS)

    def build_turn(edit: Column) -> Column:
        row = get(rows, edit["row"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    max_bigint = lit((1 << 63) - 1)
    raw_gaps = transform(
        rows,
        lambda row, index: row["turn"].cast("decimal(20,0)")
        - get_previous(index, "turn")
        - 1,
    )
    gaps = transform(
        raw_gaps, lambda gap: least(greatest(gap, lit(0)), max_bigint).cast("bigint")
    )
    repair_udf = _make_row_udf(
        parts,
        lambda outline, entry, goal: _find_repair(outline, entry, goal, costs),
        REPAIR_SCHEMA,
    )
    return parts.withColumn(
        "repair", repair_udf(_build_signature(), "entry", "goal")
    ).select(
        "conv_id",
        "part",
        "parts",
        aggregate(
            gaps,
            lit(0).cast("bigint"),
            lambda acc, gap: coalesce(try_add(acc, gap), max_bigint),
        ).alias("gaps"),
        *[_count_matching(rows, _has_fault(name)).alias(name) for name in FAULTS],
        _count_matching(rows, is_invalid_transition).alias("illegal"),
        repair["cost"].alias("cost"),
        repair["audit"].alias("audit"),
        transform(repair["turns"], build_turn).alias("repaired"),
    )


@lru_cache(maxsize=1 << 12)
def _find_repair(outline: str, entry: int, goal: int, costs: EditCosts) -> tuple:
    """Find the minimum-cost repair. Cached per worker because most outlines are shared by many conversations."""
    best = edit_search.find_min_cost_path(
        edit_search.build_steps(outline, costs), entry, goal
    )
    return best.cost, best.audit, edit_search.apply_edits(best.audit, outline, entry)


def _has_fault(name: str) -> Callable[[Column], Column]:
    return lambda row: row["fault"] == name


def _count_matching(values: Column, condition: Callable[..., Column]) -> Column:
    return size(F.filter(values, condition)).cast("bigint")


def _make_row_udf(
    df: DataFrame, function: Callable, return_type: str
) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *[column.to_pylist() for column in columns]), arrow_type
        )

    return make_arrow_udf(df, process_batch, return_type)
