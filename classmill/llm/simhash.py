"""Near-duplicate detection using SimHash (Charikar 2002) and a trie self-join.

Text is split into words on ASCII whitespace, with A-Z lowercased. Every shingle of `shingle_words` words, including
duplicates, is hashed with XXH64; a shorter text forms a single shingle. A fingerprint bit is set if it is set in more
than half of the hashes, so null, empty and blank texts have fingerprint zero and form one group. Fingerprints are
deduplicated before the join. Texts are never truncated, and empty input returns no rows.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from classmill.llm.components import connected_components, star_forest
from classmill.llm.documents import text_hash, select_texts, wrap_rows
from classmill.llm.trie_join import BITS, find_close_pairs
from classmill.operators.relational import attach, salted_left_join
from classmill.tasks import Batches, map_batches
from classmill.workspace import (
    materialize,
    drop_scratch_tables,
    scratch_scope,
    eager_shuffle_cleanup,
)

SEED = 42
SHINGLES_PER_CHUNK = (1 << 16) - 1


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and 64-bit SimHash `fingerprint` as a bigint."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return map_batches(
        select_texts(docs, text_hash()),
        fingerprint_batches,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 1 << 15,
) -> DataFrame:
    """Label the output of `compute_fingerprints` with connected components of near-duplicates.

    Two fingerprints are linked if their Hamming distance is at most `max_distance`. `component_id` is the component's
    minimum id and `root` is its minimum fingerprint. All rows are returned, including duplicates. Rows with a null id
    are linked like any other; `component_id` is null only if every id in the component is null.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprints = materialize(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        with scratch_scope() as retained_tables:
            components = connected_components(
                find_close_pairs(
                    distinct_fingerprints,
                    max_distance,
                    subtree_size,
                    condense=star_forest,
                )
            )
            retained_tables.append(components)

        with_roots = distinct_fingerprints.join(
            components.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = materialize(
            salted_left_join(
                with_roots.drop("first_id"), component_ids, "root", ["fingerprint"]
            )
        )
        drop_scratch_tables(distinct_fingerprints, components, with_roots)
        return salted_left_join(fingerprints, assignments, "fingerprint", ["doc_id"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, with all columns: a row with the minimum `doc_id`, even if that id is duplicated."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    join_keys = ["doc_id", "text_hash"]
    candidates = (
        groups.filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root", *join_keys)
        .count()
    )
    representatives = materialize(
        candidates.groupBy("root")
        .agg(F.min(struct(*join_keys, "count")).alias("first"))
        .select("first.*")
    )
    # Only rows with duplicate keys need their texts shuffled a second time for deduplication.
    unique_keys = representatives.filter(col("count") == 1)
    duplicate_keys = materialize(representatives.filter(col("count") > 1))
    deduplicated = attach(wrap_rows(docs), unique_keys, join_keys).union(
        attach(wrap_rows(docs), duplicate_keys, join_keys).dropDuplicates(join_keys)
    )
    return deduplicated.select("row.*")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for chunk_start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[chunk_start : chunk_start + SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)
