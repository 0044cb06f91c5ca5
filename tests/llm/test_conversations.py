"""Tests for conversation repair. The conversations built here are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from classmill.llm import edit_search
from classmill.llm.conversations import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from classmill.llm.edit_search import (
    END_MARKER,
    EditCosts,
    apply_edits,
    find_min_cost_path,
    build_steps,
)
from classmill.llm.jobs import repaired_conversations
from tests.llm.corpus import read_sample_rows
from tests.support import get_executed_plan, create_df, rows, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, rows string, position string, `a.b` string"
ROLES = {"u": "user", "a": "assistant"}
MARKS = {None: ".", "truncated": "~", "blank": "x", "duplicate": "x"}


def brute_force_repair(outline_rows, costs):
    """Find the minimum (cost, audit) over all edits of (initial, mark) rows, with up to two insertions per position."""
    insertions = [
        (len(inserted) * costs.insert, "I" * len(inserted), inserted)
        for inserted in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for initial, mark in outline_rows:
        penalty = costs.truncated * (mark == "~")
        keep_options = [
            (penalty, "K", initial),
            *[(penalty + costs.rerole, "R", new_role) for new_role in "ua"],
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_options * (mark != "x")],
            insertions,
        ]
    paths = {(0, "", "")}
    for options in choices:
        extended = {
            tuple(a + b for a, b in zip(prefix, option))
            for prefix, option in product(paths, options)
        }
        paths = {path for path in extended if re.fullmatch("s?(ua)*u?", path[2])}
    return min(path for path in paths if re.fullmatch("(s?(ua)+)?", path[2]))


def reference_report(turns):
    """Compute a conversation's metrics, audit and repaired turns from (turn, role, text) rows by dynamic programming."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen, best = [], set(), {"": (0, "", ())}

    def relax(best_by_role, last_role, candidate, role):
        if last_role + role[:1] in ("s", "u", "su", "ua", "au") and role:
            best_by_role[role[0]] = min(best_by_role.get(role[0], candidate), candidate)

    def relax_insertions():
        for _ in range(2):
            for (last_role, (cost, audit, repaired)), role in product(
                list(best.items()), ROLES.values()
            ):
                relax(
                    best,
                    last_role,
                    (cost + 5, audit + "I", (*repaired, (role, ""))),
                    role,
                )

    for _, role, text in turns:
        stripped = text.rstrip(" \t\n\v\f\r")
        fault_flags = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": not stripped.endswith(tuple(".!?")),
        }
        faults.append(next((name for name in FAULTS if fault_flags[name]), None))
        seen.add((role, text))
        relax_insertions()
        next_best = {
            last_role: (cost + 2, audit + "D", repaired)
            for last_role, (cost, audit, repaired) in best.items()
        }
        for last_role, (cost, audit, repaired) in best.items():
            for edit, new_role in [("K", role), ("R", "user"), ("R", "assistant")] * (
                MARKS[faults[-1]] != "x"
            ):
                new_cost = cost + (edit == "R") + 5 * (faults[-1] == "truncated")
                relax(
                    next_best,
                    last_role,
                    (new_cost, audit + edit, (*repaired, (new_role, text))),
                    new_role,
                )
        best = next_best
    relax_insertions()
    cost, audit, repaired = min(
        candidate for last_role, candidate in best.items() if last_role in ("", "a")
    )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        min(gaps, 2**63 - 1),
        *map(faults.count, FAULTS),
        invalid_transitions,
        cost,
        audit,
        digest,
    ), list(repaired)


def random_turns(rng, count):
    roles = rng.choices(
        ["user", "assistant", "system", "tool", "User", "", None],
        [9, 9, 2, 1, 1, 1, 1],
        k=count,
    )
    texts = [
        "Hello.",
        "Hello.",
        "cut off",
        "Sí?\n\t",
        " \r\n",
        "",
        None,
        "\xa0",
        *[f"Line {n}!" for n in range(60)],
    ]
    return [
        (rng.choice([None, *range(-2, 2 * count)]), role, rng.choice(texts))
        for role in roles
    ]


def table(spark, conversations):
    records = [
        (conv_id, *row, "clash", "clash", "clash")
        for conv_id, turns in conversations.items()
        for row in turns
    ]
    return create_df(
        spark, random.Random(0).sample(records, len(records)), TURNS_SCHEMA
    )


@pytest.mark.parametrize(
    "costs",
    [
        EditCosts(),
        EditCosts(rerole=3, delete=5, insert=1, truncated=2),
        EditCosts(1, 1, 1, 1),
    ],
)
@pytest.mark.parametrize("depth", [2, edit_search.MAX_DEPTH])
def test_min_cost_path_matches_brute_force(costs, depth, monkeypatch):
    monkeypatch.setattr(edit_search, "MAX_DEPTH", depth)
    rng, edits = random.Random(1), set()
    for _ in range(150):
        outline_rows = [
            (rng.choice("suuaa?"), rng.choice("....~x"))
            for _ in range(rng.randint(0, 4))
        ]
        outline = "".join(map("".join, outline_rows)) + END_MARKER
        best = find_min_cost_path(build_steps(outline, costs))
        initials = "".join(
            role[0] if role else outline_rows[row][0]
            for row, role in apply_edits(best.audit, outline, 0)
        )
        assert (best.cost, best.audit, initials) == brute_force_repair(
            outline_rows, costs
        )
        edits |= set(best.audit)
    assert ("I" in edits) == (costs.insert < 5)


def test_repair_matches_worked_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And th"),
    ]
    parts = repair_conversations(
        table(spark, {7: [(2 * turn, *row) for turn, row in enumerate(messages)]})
    )
    assert collect_tuples(build_repair_report(parts).drop("repaired_sha256")) == [
        (7, 4, 0, 1, 1, 3, 5, "KKDRD")
    ]
    expected = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi!"),
        (7, 2, "assistant", "Hello."),
    ]
    assert collect_tuples(explode_repaired_turns(parts), "turn") == expected


@pytest.mark.parametrize("part_rows", [5, 512])
def test_edge_case_repairs_match_reference_regardless_of_part_size(spark, part_rows):
    rng = random.Random(2)
    conversations = {
        n: random_turns(rng, size)
        for n, size in enumerate([*range(1, 13), 25, 26, 130] * 3)
    }
    conversations |= {
        None: random_turns(rng, 9),
        -1: [(3, "user", "Same.")] * 40,
        -2: [
            (0, "user", "x" * 3_000_000 + "?"),
            (1, "assistant", " " * 3_000_000),
            (2, "assistant", "🦊."),
        ],
        -3: [(-(2**63), "user", "First."), (2**63 - 1, "assistant", "Last.")],
    }
    expected = {
        conv_id: reference_report(
            [(turn, role or "", text or "") for turn, role, text in turns]
        )
        for conv_id, turns in conversations.items()
    }
    parts = repair_conversations(table(spark, conversations), part_rows=part_rows)
    assert {row[0]: row[1:] for row in collect_tuples(build_repair_report(parts))} == {
        n: report[0] for n, report in expected.items()
    }
    expected_turns = {
        (n, turn, *row)
        for n, (_, repaired) in expected.items()
        for turn, row in enumerate(repaired)
    }
    assert set(collect_tuples(explode_repaired_turns(parts))) == expected_turns
    assert max(len(row["audit"]) for row in rows(parts.select("audit"))) <= part_rows


def test_low_insert_cost_adds_empty_turns(spark):
    turns = table(
        spark,
        {
            1: [
                (0, "system", "Be brief."),
                (1, "assistant", "Yes."),
                (2, "user", "Good."),
            ]
        },
    )
    parts = repair_conversations(
        turns, EditCosts(rerole=9, delete=9, insert=1), part_rows=2
    )
    assert collect_tuples(build_repair_report(parts).select("cost", "audit")) == [
        (2, "KIKKI")
    ]
    assert [
        text for *_, text in collect_tuples(explode_repaired_turns(parts), "turn")
    ] == ["Be brief.", "", "Yes.", "Good.", ""]


def test_short_conversations_shuffle_once_and_empty_input_returns_no_rows(spark):
    turns = spark.range(100).selectExpr(
        "id % 9 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    assert get_executed_plan(repair_conversations(turns)).count("Exchange") == 1
    assert build_repair_report(repair_conversations(table(spark, {}))).count() == 0


def test_repairs_match_reference_on_sample_conversations(spark, tiny_dir):
    conversations, actual = {}, {}
    for conv_id, *row in read_sample_rows(
        tiny_dir, "conversations", ("conv_id", "turn", "role", "text")
    ):
        conversations.setdefault(conv_id, []).append(row)
    for conv_id, _, role, text in collect_tuples(
        repaired_conversations(spark, tiny_dir), "turn"
    ):
        actual.setdefault(conv_id, []).append((role, text))
    assert actual == {
        conv_id: repaired
        for conv_id, turns in conversations.items()
        if (repaired := reference_report(turns)[1])
    }
