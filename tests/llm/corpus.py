"""Small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "spans",
    "block",
    "role",
    "ids",
    "start",
    "text_hash",
    "fingerprint",
    "count",
    "a.b",
]
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "dor",
    "ül",
    "pi",
    "no",
    "zan",
    "水",
    "Qu",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "Two WORDS",
    "  leading and trailing  ",
    "it's they'll 1234567 a  b  c   d　 e \x0b f \x1c g \x85 h",
    "nul\x00inside \x00",
    "🦊🦊 日本語のテキスト ﬁ Å İ ẞ",
    "before<|endoftext|>after <|endoftext|> <s> </s> <0x41>",
    " " * 70 + "x" + "\n" * 9,
    "a" * 300,
]


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id=10_000):
    """Return rows covering edge-case texts, a duplicate row, an id with two different texts, and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate = (first_id - 1, random_text("twice", 40))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id - 1, random_text("other", 30)),
        (None, duplicate[1]),
        (None, None),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame with extra columns whose names conflict with internal ones."""
    schema = ", ".join(
        [DOCS_SCHEMA, *[f"`{name}` string" for name in CONFLICTING_COLUMNS]]
    )
    return create_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).repartition(partitions)


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
