"""Check that streaming jobs match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException

from classmill.catalog import JOBS
from classmill.sources.sinks import write_table
from classmill.sources.tables import stream_table
from classmill.streaming import cameras, lease, promotion, sinks
from classmill.streaming.runner import run_stream
from tests import brute_force
from tests.made_up import (
    HEADER,
    make_camera_frame,
    make_employee,
    export_line,
    make_timestamp,
    make_trial_saves,
)
from tests.support import (
    append_input_file,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    read_input_rows,
    rows,
    run_sql_statement,
    collect_tuples,
)

EARLY_FRAMES = [
    make_camera_frame(10, 1, 149),
    make_camera_frame(11, 1, 150),
    make_camera_frame(12, 1, 999, pixels=b"cut"),
    make_camera_frame(20, 2, 5),
    make_camera_frame(30, 3, 7, "flowers", size=(3, 410)),
    make_camera_frame(31, 3, 8, "flowers", requested=None),
]
LATE_FRAMES = [
    make_camera_frame(13, 1, 0),
    make_camera_frame(14, 1, -3 * 86_400_000),
    make_camera_frame(21, 2, 5, size=(410, 3)),
    make_camera_frame(32, 2, 6, "flowers"),
    make_camera_frame(33, 4, 9, "flowers", pixels=None),
]


def run_incrementally(spark, job_name, tmp_path, tiny_dir, table, batches):
    """Run a job after appending each input batch, then once more with no new data, and return the final result."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for static_table in ("stored_models", "class_names", "employees"):
        (input_dir / f"{static_table}.parquet").symlink_to(
            Path(tiny_dir, f"{static_table}.parquet").resolve()
        )
    for batch in batches:
        JOBS[job_name](
            spark, append_input_file(input_dir, table, batch), tmp_path / "out"
        )
    return JOBS[job_name](spark, str(input_dir), tmp_path / "out")


def make_batches_with_duplicates(records):
    """Shuffle the records into three batches, appending duplicates of a fifth of them to the last batch."""
    records = random.Random(0).sample(records, len(records))
    return [records[0::3], records[1::3], records[2::3] + records[::5]]


@pytest.fixture(scope="module")
def pet_answers(tiny_dir):
    forward = brute_force.make_forward_fn(
        brute_force.read_stored_model(tiny_dir, "pets_net")
    )
    class_names = brute_force.class_names(tiny_dir, "pets")
    predictions = {}
    for row in EARLY_FRAMES + LATE_FRAMES:
        if (
            row["app"] == "pets"
            and (image := brute_force.row_to_image(row, 4)) is not None
        ):
            (score,) = forward(
                brute_force.to_grayscale(brute_force.hermite(image[:400, :400]))
            )
            predictions[row["frame_id"]] = row | {
                "score": score,
                "class_name": class_names[score >= 0.5],
            }
    return predictions


@pytest.mark.parametrize("name", ["stream_latest_frame", "stream_frame_shedding"])
def test_frame_jobs_handle_late_and_duplicate_frames(spark, tmp_path, tiny_dir, name):
    result_df = run_incrementally(
        spark,
        name,
        tmp_path,
        tiny_dir,
        "camera_frames",
        [EARLY_FRAMES, LATE_FRAMES + EARLY_FRAMES],
    )
    assert_matches_sql(result_df, name, tmp_path / "in")


def test_running_metrics_deduplicate_across_batches(spark, tmp_path, tiny_dir):
    name = "stream_running_metrics"
    batches = make_batches_with_duplicates(
        read_input_rows(tiny_dir, "promotion_scores")
    )
    assert_matches_sql(
        run_incrementally(spark, name, tmp_path, tiny_dir, "promotion_scores", batches),
        name,
        tmp_path / "in",
    )


def test_corrupt_save_of_newer_attempt_permanently_removes_older_attempt(
    spark, tmp_path, tiny_dir
):
    name = "stream_trial_upsert"
    saves = make_trial_saves()
    older_saves = [
        save
        for save in saves
        if save["started_at"] == make_timestamp(0) and save["save_id"] not in (2, 10)
    ]
    batches = [
        older_saves,
        [save for save in saves if save not in older_saves],
        older_saves,
    ]
    assert_matches_sql(
        run_incrementally(spark, name, tmp_path, tiny_dir, "trial_files", batches),
        name,
        tmp_path / "in",
    )
    assert {
        row["save_id"] for row in rows(spark.read.parquet(f"{tmp_path}/out/quarantine"))
    } == {4, 8, 11}


def test_every_pet_frame_is_classified_once(spark, tmp_path, tiny_dir, pet_answers):
    result_df = run_incrementally(
        spark,
        "stream_pet_classify_frames",
        tmp_path,
        tiny_dir,
        "camera_frames",
        [EARLY_FRAMES * 2, LATE_FRAMES + EARLY_FRAMES],
    )
    assert_same_rows(
        rows(result_df),
        [
            {column: row[column] for column in result_df.columns}
            for row in pet_answers.values()
        ],
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("batch")
    ) == [(12, 1, "wrong_length")]


def test_late_frame_does_not_overwrite_live_label(
    spark, tmp_path, tiny_dir, pet_answers
):
    result_df = run_incrementally(
        spark,
        "stream_pet_live_label",
        tmp_path,
        tiny_dir,
        "camera_frames",
        [EARLY_FRAMES, LATE_FRAMES, EARLY_FRAMES[3:]],
    )
    assert_same_rows(
        rows(result_df),
        [
            {column: pet_answers[latest_id][column] for column in result_df.columns}
            for latest_id in (11, 21)
        ],
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/skipped").drop("batch")
    ) == [(1, "wrong_length", 1)]


def test_each_requested_flower_frame_is_classified_once_across_runs(
    spark, tmp_path, tiny_dir
):
    result_df = run_incrementally(
        spark,
        "stream_flower_on_demand",
        tmp_path,
        tiny_dir,
        "camera_frames",
        [EARLY_FRAMES, LATE_FRAMES + EARLY_FRAMES],
    )
    forward = brute_force.make_forward_fn(
        brute_force.read_stored_model(tiny_dir, "flowers_net")
    )
    crops = [
        brute_force.row_to_image(row, 4)[:400, :400, :3]
        for row in (EARLY_FRAMES[4], LATE_FRAMES[3])
    ]
    probs = [forward(brute_force.stretch(crop, 224)) for crop in crops]
    assert collect_tuples(result_df.drop("class_name"), "frame_id") == [
        (*ids, p.argmax(), pytest.approx(p.max(), rel=1e-9))
        for ids, p in zip([(30, 3), (32, 2)], probs)
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("batch")
    ) == [(33, 4, "no_pixels")]


def test_incoming_exports_are_scored_line_by_line(spark, tmp_path, tiny_dir):
    files = read_input_rows(tiny_dir, "employee_files")
    result_df = run_incrementally(
        spark,
        "stream_score_employee_files",
        tmp_path,
        tiny_dir,
        "employee_files",
        [files[1:], files[:1]],
    )
    scorer = brute_force.make_employee_scorer(
        brute_force.read_stored_model(tiny_dir, "promotion_a")
    )
    expected = [
        dict(
            zip(
                result_df.columns,
                (row["path"], row["employee_id"], scorer(row), int(scorer(row) > 0.5)),
            )
        )
        for row in run_sql_statement("employee_csv_ingest", tiny_dir).to_pylist()
    ]
    assert_same_rows(rows(result_df), expected)


def test_saved_feature_pipelines_transform_incoming_exports_without_refitting(
    spark, tmp_path, tiny_dir
):
    name = "stream_apply_saved_features"
    files = read_input_rows(tiny_dir, "employee_files")
    # Synthetic export with values far outside the training range.
    outlier_csv = "\n".join(
        [HEADER, *[export_line(1, previous_year_rating=900, avg_training_score="")] * 2]
    )
    run_incrementally(spark, name, tmp_path, tiny_dir, "employee_files", [files])
    (employees_path := tmp_path / "in" / "employees.parquet").rename(
        backup_path := tmp_path / "aside"
    )
    result_df = JOBS[name](
        spark,
        append_input_file(
            tmp_path / "in", "employee_files", [("wild.csv", outlier_csv)]
        ),
        tmp_path / "out",
    )
    backup_path.rename(employees_path)
    assert_matches_sql(result_df, name, tmp_path / "in")


def test_retry_after_failure_following_append_is_idempotent(
    spark, tmp_path, tiny_dir, monkeypatch
):
    # Synthetic export with a duplicate line and a malformed line.
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "\n".join([HEADER, export_line(1), export_line(1), "broken"])
    )

    def run_job():
        return promotion.stream_score_employee_files(
            spark, tiny_dir, tmp_path / "out", files_dir=f"{tmp_path}/exports"
        )

    def append_then_fail(*args):
        sinks.append_batch(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(promotion, "append_batch", append_then_fail)
        run_job()
    score = brute_force.make_employee_scorer(
        brute_force.read_stored_model(tiny_dir, "promotion_a")
    )(make_employee(1))
    assert (
        collect_tuples(run_job().select("employee_id", "score"))
        == [(1, pytest.approx(score))] * 2
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_upsert_failure_during_part_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    def run_job():
        return cameras.stream_frame_shedding(spark, str(tmp_path), tmp_path / "out")

    def truncate_part_then_fail(changes_df, path):
        write_table(changes_df.limit(0), path)
        raise InterruptedError

    monkeypatch.setattr(sinks, "PARTS_PER_LEVEL", 2)
    append_input_file(tmp_path, "camera_frames", EARLY_FRAMES)
    run_job()
    append_input_file(tmp_path, "camera_frames", LATE_FRAMES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "write_table", truncate_part_then_fail)
        run_job()
    append_input_file(tmp_path, "camera_frames", LATE_FRAMES)
    assert_matches_sql(run_job(), "stream_frame_shedding", tmp_path)


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    append_input_file(tmp_path, "camera_frames", EARLY_FRAMES)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            cameras.stream_latest_frame,
            spark,
            str(tmp_path),
            tmp_path / "out",
            "150 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_input_file(tmp_path, "camera_frames", LATE_FRAMES)
            # Wait twice: the first call can return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), "stream_latest_frame", tmp_path)


def test_concurrent_run_from_another_session_is_rejected(spark, tmp_path):
    append_input_file(tmp_path, "camera_frames", EARLY_FRAMES)
    errors = []

    def start_concurrent_run(batch_df, batch_id):
        with pytest.raises(lease.RunInProgress, match="already active") as exc_info:
            cameras.stream_latest_frame(
                spark.newSession(), str(tmp_path), tmp_path / "out"
            )
        errors.append(exc_info)

    run_stream(
        stream_table(spark, str(tmp_path), "camera_frames", 1),
        start_concurrent_run,
        f"{tmp_path}/out",
    )
    assert len(errors) == 1 and not list((tmp_path / "out" / "lease").iterdir())


def test_lease_of_crashed_run_is_acquired_after_expiry(spark, tmp_path):
    (tmp_path / "1").touch()
    os.utime(tmp_path / "1", (0, time.time() - lease.EXPIRY_SECONDS + 1))
    with lease.lease(spark, str(tmp_path)):
        assert (tmp_path / "2").exists()


def test_lease_stays_exclusive_after_one_failed_renewal(spark, tmp_path, monkeypatch):
    original_touch = lease.Lease._touch
    failures = [Py4JError("a fault made up for the test")]

    def fail_first_touch(active_lease):
        if failures:
            raise failures.pop()
        original_touch(active_lease)

    monkeypatch.setattr(lease, "RENEWAL_SECONDS", 0.1)
    monkeypatch.setattr(lease, "EXPIRY_SECONDS", 3)
    monkeypatch.setattr(lease.Lease, "_touch", fail_first_touch)
    with lease.lease(spark, str(tmp_path)) as active_lease:
        time.sleep(3.5)
        with pytest.raises(lease.RunInProgress):
            lease.Lease(spark, str(tmp_path))
        active_lease.check()
    assert not failures


def test_lease_is_lost_when_not_renewed_in_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lease, "EXPIRY_SECONDS", 0.3)
    with lease.lease(spark, str(tmp_path)) as active_lease, pytest.raises(
        lease.LeaseLost
    ):
        time.sleep(0.25)
        active_lease.check()


def test_stream_stops_writing_after_lease_takeover(spark, tmp_path):
    for batch in (EARLY_FRAMES, LATE_FRAMES):
        append_input_file(tmp_path, "camera_frames", batch)
    written_batch_ids = []

    def write_then_lose_lease(batch_df, batch_id):
        written_batch_ids.append(batch_id)
        (tmp_path / "out" / "lease" / "2").touch()

    with pytest.raises(lease.LeaseLost):
        run_stream(
            stream_table(spark, str(tmp_path), "camera_frames", 1),
            write_then_lose_lease,
            f"{tmp_path}/out",
        )
    assert written_batch_ids == [0]


def test_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    def measure_second_batch_bytes(num_table_rows):
        table_dir = tmp_path / str(num_table_rows)
        file_sizes = []
        for batch_id, count in enumerate([num_table_rows, 50]):
            changes_df = spark.range(count).selectExpr("id", "md5(string(id)) AS v")
            sinks.upsert(
                changes_df, str(table_dir), sinks.replace_by_key("id"), batch_id
            )
            file_sizes.append(
                {file: file.stat().st_size for file in table_dir.rglob("*.parquet")}
            )
        return sum(
            size for file, size in file_sizes[1].items() if file not in file_sizes[0]
        )

    assert measure_second_batch_bytes(100) == measure_second_batch_bytes(100_000) > 0


def test_compaction_keeps_latest_rows_and_limits_part_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "PARTS_PER_LEVEL", 3)
    merge_strategy = sinks.replace_by_key("id")
    expected = {}
    for batch_id in [*range(9), 8, 9, 10]:
        changes_df = create_df(
            spark,
            [(batch_id % 4, batch_id), (100 + batch_id, batch_id)],
            "id bigint, version bigint",
        )
        sinks.upsert(changes_df, str(tmp_path), merge_strategy, batch_id)
        expected |= {batch_id % 4: batch_id, 100 + batch_id: batch_id}
    for before_batch in (None, 11):
        assert (
            dict(
                collect_tuples(
                    sinks.read_upserted(
                        spark,
                        str(tmp_path),
                        changes_df.schema,
                        merge_strategy,
                        before_batch,
                    )
                )
            )
            == expected
        )
    assert len(list(tmp_path.iterdir())) == 5


def test_duplicate_frame_is_not_rescored(spark, tmp_path, tiny_dir, monkeypatch):
    original_predict_score = cameras.predict_score
    scored_frame_ids = []

    def spy_predict_score(frames_df, *args):
        scored_frame_ids.extend(
            frame_id for (frame_id,) in collect_tuples(frames_df.select("frame_id"))
        )
        return original_predict_score(frames_df, *args)

    monkeypatch.setattr(cameras, "predict_score", spy_predict_score)
    (work_dir := tmp_path / "a 100% odd+name").mkdir()
    run_incrementally(
        spark,
        "stream_pet_classify_frames",
        work_dir,
        tiny_dir,
        "camera_frames",
        [EARLY_FRAMES * 2, EARLY_FRAMES],
    )
    assert sorted(scored_frame_ids) == [10, 11, 12, 20]
