"""Tests for reading directory trees and TFRecord shards from disk. All files, including corrupt ones, are synthetic."""

import tracemalloc

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from classmill.sources import folders
from classmill.sources.record_source import TFRecordDataSource
from classmill.sources.records import ShardFiles, read_records, summarize_shards
from tests.made_up import masked_crc32c, encode_tfrecord
from tests.support import get_executed_plan, create_df, collect_tuples, write_tree


def test_manifest_includes_all_visible_files_and_lists_each_level_once(
    spark, tmp_path, monkeypatch
):
    files = {
        "train/0/a b%20.png": b"one",
        "train/0/empty.png": b"",
        "train/[1]/c.png": b"three",
        "d/e/r/d.txt": b"4",
    }
    write_tree(tmp_path, files | {"train/0/.hidden": b"x", "_temporary/0/e.png": b"x"})
    list_folder, list_calls = folders.list_folder, []
    monkeypatch.setattr(
        folders, "list_folder", lambda *args: list_calls.append(1) or list_folder(*args)
    )
    files_df = folders.read_files(spark, tmp_path)
    assert dict(collect_tuples(files_df)) == files and len(list_calls) == 4
    assert not any(
        keyword in get_executed_plan(files_df)
        for keyword in ("binaryFile", "listfolder")
    )

    images_df = folders.scan_image_dataset(spark, tmp_path).select(
        "split_name", "class_folder"
    )
    assert sorted(collect_tuples(images_df)) == [
        ("train", "0"),
        ("train", "0"),
        ("train", "[1]"),
    ]
    filtered_df = folders.list_files(spark, tmp_path, "c.*", ["train", "absent"])
    assert collect_tuples(filtered_df.select("path", "size")) == [
        ("train/[1]/c.png", 5)
    ]
    assert folders.read_files(spark, tmp_path, folders=["absent"]).count() == 0


def test_list_folder_streams_entries_as_rows_without_explode(spark, tmp_path):
    write_tree(
        tmp_path,
        {f"{n}.png": bytes(n) for n in range(300)}
        | {"notes.txt": b"x", "inner/0.png": b""},
    )
    entries_df = folders.list_folder(
        create_df(spark, [(f"file:{tmp_path}",)], "location string"), "*.png"
    )
    expected = {f"file:{tmp_path}/{n}.png": n for n in range(300)} | {
        f"file:{tmp_path}/inner": None
    }
    assert dict(
        collect_tuples(entries_df)
    ) == expected and "Generate" not in get_executed_plan(entries_df)


def test_partitions_are_balanced_by_size_despite_folder_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "OPENING_BYTES", 1)
    write_tree(
        tmp_path,
        {f"big/{n}": bytes(1000) for n in range(200)}
        | {f"small/{n}": bytes(10) for n in range(900)},
    )
    files_df = folders.read_manifest(
        folders.list_files(spark, tmp_path), group_bytes=10_000
    )
    sizes = [
        size
        for _, size in collect_tuples(
            files_df.groupBy(spark_partition_id()).agg(F.sum(length("content")))
        )
    ]
    assert sum(sizes) == 209_000 and max(sizes) <= 11_000


@pytest.mark.parametrize(
    "damage, ending",
    [(b"", "clean"), (b"\1" * 5, "truncated"), (b"\1" * 900, "bad_length")],
)
def test_split_shard_read_matches_whole_shard_read(spark, tmp_path, damage, ending):
    # Some payloads contain complete nested TFRecords.
    content = (
        b"".join(
            encode_tfrecord(encode_tfrecord(b"inner") * (n % 4) + bytes([n]))
            for n in range(100)
        )
        + damage
    )
    write_tree(
        tmp_path,
        shards := {
            "train/large.tfrec": content,
            "val/small.tfrec": encode_tfrecord(b"one"),
        },
    )
    shard_files = ShardFiles(
        spark,
        f"file:{tmp_path}",
        {path: len(data) for path, data in shards.items()},
        500,
    )
    split_df = read_records(shard_files)
    whole_df = read_records(
        create_df(spark, list(shards.items()), "path string, content binary")
    )
    assert (
        sorted(collect_tuples(split_df)) == sorted(collect_tuples(whole_df))
        and split_df.rdd.getNumPartitions() >= 8
    )
    assert [
        (row[1], row[-1])
        for row in sorted(collect_tuples(summarize_shards(shard_files)))
    ] == [(100, ending), (1, "clean")]


def test_shard_over_2gb_is_streamed_with_bounded_memory(tmp_path):
    length_bytes = (1 << 20).to_bytes(8, "little")
    num_records = 2100
    with open(tmp_path / "sparse.tfrec", "wb") as file:
        for _ in range(num_records):
            file.write(length_bytes + masked_crc32c(length_bytes))
            file.seek((1 << 20) + 4, 1)
        file.write(b"cut")
    source = TFRecordDataSource({"path": str(tmp_path)})
    reader = source.reader(source.schema())
    frames = []
    tracemalloc.start()
    for batch in reader.read(*reader.partitions()):
        frames += batch.select(["record_index", "offset", "ending"]).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert frames[-1] == {
        "record_index": num_records,
        "offset": num_records * ((1 << 20) + 16),
        "ending": "truncated",
    }
    assert (
        frames[-1]["offset"] > 1 << 31
        and len(frames) == num_records + 1
        and peak_bytes < 100 << 20
    )
