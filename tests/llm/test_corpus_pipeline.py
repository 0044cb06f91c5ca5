from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from classmill.llm.jobs import BYTE_TOKENIZER, SCHEMAS
from classmill.llm.tokenizing import tokenizer_path
from classmill.workspace import materialize
from tests.llm.corpus import make_edge_case_rows, documents, random_text
from tests.support import create_df, rows

PASSAGE = "This sentence is long enough to count as a repeated passage wherever it turns up again."


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = {n: f"{n} {random_text(n, 40)}." for n in range(100)}
    # "grobnik" is a made-up insult.
    toxic = {
        n: f"{random_text(n, 20)}. You grobnik! {random_text(-n, 20)}"
        for n in range(100, 125)
    }
    texts = {
        **clean,
        **toxic,
        200: clean[7],
        201: f"first[{PASSAGE}]",
        202: f"second<{PASSAGE}>",
        203: None,
    }
    labels = [(n, 1, int(n in toxic)) for n in range(20, 120)]
    for name, values in (
        ("documents", [(*row, "en", "web", 0) for row in texts.items()]),
        ("labels", labels),
    ):
        create_df(spark, values, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    for piece in rows(corpus_pipeline.run(spark, str(tmp_path)), "start"):
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = {**clean, 201: texts[201], 202: "second<>", 203: ""}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "corpus",
    [[], [*make_edge_case_rows(), (1, random_text("long", 200_000))]],
    ids=["empty", "awkward"],
)
def test_stages_preserve_extra_columns_and_long_text(spark, tiny_dir, corpus):
    docs = documents(spark, corpus)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = materialize(stage(spark, docs, tiny_dir))
        assert result.dtypes == docs.dtypes
        docs = result
    assert (
        pack(spark, docs, tiny_dir).filter("start = 0").count()
        == docs.count()
        >= bool(corpus)
    )
    assert [row["text"] for row in rows(docs.filter("doc_id = 1"))] == [
        text for doc_id, text in corpus if doc_id == 1
    ]
