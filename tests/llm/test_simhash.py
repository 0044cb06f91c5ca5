import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from classmill.llm.components import connected_components
from classmill.llm.jobs import simhash_groups
from classmill.llm.simhash import drop_near_duplicates, group_near_duplicates
from classmill.llm.trie_join import find_close_pairs
from classmill.workspace import materialize, list_folder, get_shared_folder
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import create_df, collect_tuples


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(corpus):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in corpus]
    distinct = {value for _, value in fingerprints}
    components = components_of(
        distinct,
        [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 2],
    )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if other in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("max_distance, subtree_size", [(2, 60), (3, 10_000)])
def test_trie_join_finds_every_close_pair_once(spark, max_distance, subtree_size):
    rng, values = random.Random(3), {0, 1, 2**63, 2**64 - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        bits = rng.sample(range(64), 5) + [63, 60, 57]
        values |= {
            centre ^ sum({1 << bit for bit in rng.sample(bits, rng.randint(0, 4))})
            for _ in range(30)
        }
    fingerprints_df = materialize(
        create_df(
            spark, [(to_signed_int64(value),) for value in values], "fingerprint bigint"
        )
    )
    expected = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(
        map(
            sorted,
            collect_tuples(
                find_close_pairs(fingerprints_df, max_distance, subtree_size)
            ),
        )
    ) == sorted(map(sorted, expected))


def test_connected_components_merge_across_tasks(spark):
    nodes = random.Random(5).sample(range(-500, 500), 120)
    path = zip(nodes[:25], nodes[1:26])
    star = [(nodes[30], leaf) for leaf in nodes[31:100]]
    edges = [*path, *star, (nodes[101], nodes[102])] * 2
    expected = [
        (node, min(component))
        for node, component in components_of(nodes, edges).items()
        if node != min(component)
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), links_per_task=40
    )
    assert collect_tuples(components_df, "node") == sorted(expected)


def test_clusters_match_brute_force_on_edge_cases(spark, as_if_large):
    base_text = random_text("base", 700)
    near_duplicates = [
        (n, f"{base_text} {random_text(n, n % 9)}") for n in range(100, 160)
    ]
    corpus = [
        *make_edge_case_rows(),
        *near_duplicates,
        (1, random_text("long", 70_000)),
        (None, random_text("alone", 9)),
    ]
    clusters_df = group_near_duplicates(documents(spark, corpus)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert Counter(collect_tuples(clusters_df)) == Counter(
        (doc_id, to_signed_int64(value), cluster_id)
        for doc_id, value, cluster_id in reference_clusters(corpus)
    )


def test_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (random_text(n, 50) for n in range(3))
    corpus = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (7, text_b),
        (7, f" {text_b}"),
        (None, text_c),
        (9, None),
        (10, " "),
    ]
    actual = collect_tuples(drop_near_duplicates(documents(spark, corpus)), "doc_id")
    assert [
        (doc_id, text and text.strip(), *rest) for doc_id, text, *rest in actual
    ] == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(None, text_c), (3, text_a), (7, text_b), (9, None)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_clusters_match_reference_on_sample_corpus(spark, tiny_dir):
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_clusters(read_sample_rows(tiny_dir))
    ]
    assert collect_tuples(simhash_groups(spark, tiny_dir), "doc_id") == sorted(expected)


def test_clustering_retains_only_the_two_scratch_tables_backing_its_result(spark):
    scratch_dir = f"{get_shared_folder(spark)}/classmill-scratch"
    initial_count = len(list_folder(spark, scratch_dir))
    clusters_df = group_near_duplicates(
        documents(spark, [(1, "a b c"), (2, "a b c"), (3, "d e f")])
    )
    assert (
        len(list_folder(spark, scratch_dir)) == initial_count + 2
        and clusters_df.count() == 3
    )
