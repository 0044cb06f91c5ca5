import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from classmill.llm.paragraph_sketches import (
    SKETCH_WIDTH,
    compare_sketched_texts,
    diff_sketches,
    from_fingerprint,
    to_fingerprint,
    sketch_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import get_executed_plan, create_df, rows, collect_tuples

PAIRS_SCHEMA = "left string, right string, cells string"
WHITE_SPACE = " \t\r\v\f"


def make_multiline_text(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def split_paragraphs(text):
    for line in (text or "").split("\n"):
        while line := line.lstrip(WHITE_SPACE):
            offsets = range(64, min(len(line), 256) + 1)
            sentence_ends = (
                i
                for i in offsets
                if line[i - 1 : i + 1] in (". ", "! ", "? ") or line[i - 1] in "。！？"
            )
            split_at = next(sentence_ends, 256)
            yield line[:split_at].rstrip(WHITE_SPACE)
            line = line[split_at:]


def hash_paragraphs(text):
    return {
        int.from_bytes(xxh64_intdigest(paragraph.encode(), 42).to_bytes(8), signed=True)
        for paragraph in split_paragraphs(text)
    }


def make_single_line_text(seeds, terminator=". "):
    return "".join(random_text(seed, 6 + seed % 9) + terminator for seed in seeds)


def test_peeling_recovers_exactly_the_differing_paragraphs(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("a\nb\nb\n\nc", " c\r\nb\na"),
        (
            make_single_line_text(range(300)),
            make_single_line_text(range(100, 350), "。"),
        ),
        *[
            ("🦊" * size + ". Tail", "🦊" * size + "? ")
            for size in (62, 63, 64, 254, 255, 256, 600)
        ],
        (make_multiline_text(range(20_000)), make_multiline_text(range(2, 20_001))),
        (make_multiline_text(range(3000)), make_multiline_text(range(1500, 6000))),
        *[
            (
                make_multiline_text(range(size)),
                make_multiline_text(range(size // 2, 2 * size)),
            )
            for size in range(40)
        ],
    ]
    pairs_df = create_df(spark, [(*pair, "clash") for pair in pairs], PAIRS_SCHEMA)
    compared_df = pairs_df.select(
        "left",
        "right",
        compare_sketched_texts(sketch_text("left"), sketch_text("right")).alias(
            "outcome"
        ),
    )
    widths = {}
    for left, right, diff in collect_tuples(compared_df):
        left = hash_paragraphs(left)
        right = hash_paragraphs(right)
        assert diff["complete"]
        assert (diff["only_left"], diff["only_right"]) == (
            sorted(left - right),
            sorted(right - left),
        )
        assert diff["likeness"] == pytest.approx(
            len(left & right) / len(left | right) if left | right else 1
        )
        widths[len(left)] = diff["width"]
    assert widths[20_000] == SKETCH_WIDTH < widths[3000]


def test_local_edit_in_long_line_keeps_similarity_high(spark):
    text = make_single_line_text(range(200))
    unpunctuated = random_text("no stops", 2000)
    pairs = [
        (
            text,
            "A new opening. "
            + make_single_line_text([*range(100), 999, *range(100, 200)]),
            "inserted",
        ),
        (text, make_single_line_text(range(200, 400)), "stranger"),
        (
            unpunctuated,
            unpunctuated[:-1000] + random_text("other", 100),
            "unpunctuated",
        ),
    ]
    similarity = compare_sketched_texts(
        sketch_text("left"), sketch_text("right")
    ).likeness.alias("likeness")
    actual = dict(
        collect_tuples(
            create_df(spark, pairs, PAIRS_SCHEMA).select("cells", similarity)
        )
    )
    assert (
        actual["inserted"] > 0.9
        and actual["unpunctuated"] > 0.8
        and actual["stranger"] == 0
    )


def test_stored_fingerprints_recover_small_diff_and_flag_large_diff_incomplete(spark):
    pairs = [
        (make_multiline_text(range(500)), make_multiline_text(range(1, 500)), "small"),
        (make_multiline_text(range(500)), None, "large"),
        (None, "", "none"),
    ]
    fingerprints = {
        side: to_fingerprint(sketch_text(side).sketch) for side in ("left", "right")
    }
    fingerprints_df = create_df(spark, pairs, PAIRS_SCHEMA).withColumns(fingerprints)
    diff = diff_sketches(from_fingerprint("left"), from_fingerprint("right")).alias(
        "outcome"
    )
    large, empty, small = rows(
        fingerprints_df.select(diff, "cells", length("left").alias("size")), "cells"
    )
    assert small["outcome"] == {
        "only_left": [*hash_paragraphs(make_multiline_text([0]))],
        "only_right": [],
        "complete": True,
    }
    assert empty["outcome"]["complete"] and not large["outcome"]["complete"]
    assert small["size"] < 2500


def test_plan_has_no_python_udf_or_shuffle_and_empty_input_returns_no_rows(spark):
    similarity = compare_sketched_texts(
        sketch_text("left"), sketch_text("right")
    ).likeness
    plan = get_executed_plan(
        spark.range(3)
        .selectExpr("string(id) AS left", "'1' AS right")
        .select(similarity)
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert create_df(spark, [], PAIRS_SCHEMA).select(similarity).count() == 0
