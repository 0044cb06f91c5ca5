import json
from collections import Counter

import numpy as np
import pytest
from classmill.plans.trials.searches import (
    search_folder_report,
    search_sample_configurations,
    trial_store_load,
)
from classmill.sources import trial_files
from tests.made_up import make_trial_save, make_trial_saves
from tests.support import (
    append_input_file,
    create_df,
    rows,
    run_sql_statement,
    collect_tuples,
)


@pytest.mark.parametrize("part", ["OUTCOME", "VALUES", "SPACE", "METRICS"])
def test_parse_saves_accepts_only_a_single_complete_json_object(spark, part):
    # The malformed bodies are synthetic, deliberately corrupted test data.
    valid_body = make_trial_save(1, "s", "0001")["body"]
    parseable = [
        valid_body,
        f" {valid_body}\n",
        "{}",
        '{"hyperparameters": 5, "metrics": [], "score": {}}',
    ]
    malformed = [valid_body[:end] for end in range(len(valid_body))]
    malformed += [
        None,
        "null",
        "5",
        "[]",
        f"[{valid_body}]",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "x",
        "{'a': 1}",
    ]
    malformed += [
        '{"a": 1,}',
        '{"status": tru}',
        valid_body.replace(": ", ":: ", 1),
        valid_body + "]",
        valid_body + "}",
    ]
    bodies_df = create_df(
        spark, [(body,) for body in parseable + malformed], "body string"
    )
    parsed_df = trial_files.parse_saves(bodies_df, getattr(trial_files, part))
    assert [
        row["body"]
        for row in rows(parsed_df.filter("trial is not null").select("body"))
    ] == parseable


def test_reloading_a_search_overwrites_only_that_search(spark, tmp_path):
    out_dir = tmp_path / "out"
    before = collect_tuples(
        trial_store_load(
            spark,
            append_input_file(tmp_path / "a", "trial_files", make_trial_saves()),
            out_dir,
        )
    )
    quarantine_reasons = dict(
        collect_tuples(
            spark.read.parquet(f"{out_dir}/quarantine").select("save_id", "reason")
        )
    )
    assert quarantine_reasons == {4: "broken_body", 8: "no_body", 11: "broken_body"}

    reload_dir = append_input_file(
        tmp_path / "b", "trial_files", [make_trial_save(99, "año / 1", "0042")]
    )
    after = collect_tuples(trial_store_load(spark, reload_dir, out_dir))
    assert {row for row in after if row[0] != "año / 1"} == {
        row for row in before if row[0] != "año / 1"
    }
    assert [row[1] for row in after if row[0] == "año / 1"] == ["0042"]


def test_stored_trials_are_deleted_when_restarted_search_has_no_valid_saves(
    spark, tmp_path
):
    input_dir = append_input_file(
        tmp_path / "in",
        "trial_files",
        [make_trial_save(1, "s", "0001"), make_trial_save(2, "t", "0001")],
    )
    assert trial_store_load(spark, input_dir, tmp_path / "out").count() == 2
    append_input_file(
        input_dir,
        "trial_files",
        [make_trial_save(3, "s", "0001", attempt=1) | {"body": None}],
    )
    reloaded_rows, fresh_rows = (
        collect_tuples(trial_store_load(spark, input_dir, tmp_path / folder))
        for folder in ("out", "fresh")
    )
    assert reloaded_rows == fresh_rows and [row[0] for row in reloaded_rows] == ["t"]


def test_folder_report_matches_for_table_and_disk_sources(spark, tmp_path):
    best_save = make_trial_save(2, "año 1", "0002", score=0.4)
    current_saves = [
        make_trial_save(1, "año 1", "0001", saved=1) | {"body": ""},
        best_save | {"body": best_save["body"].replace("val loss", "val_loss")},
        make_trial_save(3, "año 1", "0003", score=0.4),
        make_trial_save(4, "año 1", "0004", score=None, status="RUNNING"),
        make_trial_save(5, "other", "0001", attempt=1, score=None, status="FAILED"),
        make_trial_save(6, "other", "0002", attempt=1)
        | {"body": best_save["body"][:-1]},
    ]
    superseded_saves = [
        make_trial_save(7, "año 1", "0001", score=0.9),
        make_trial_save(8, "other", "0009"),
    ]
    for save in current_saves:
        trial_dir = (
            tmp_path / "tuner" / save["search_name"] / f"trial_{save['trial_id']}"
        )
        trial_dir.mkdir(parents=True)
        (trial_dir / "trial.json").write_text(save["body"])
        (trial_dir / "build_config.json").write_text("{}")
        (trial_dir.parent / "trial.json").write_text("{}")

    expected = [
        ("año 1", 4, 1, 2, 1, 0, "0002", 0.4, 0.25, *[None] * 4),
        ("other", 2, 1, 0, 0, 1, *[None] * 7),
    ]
    table_report_df = search_folder_report(
        spark,
        append_input_file(
            tmp_path, "trial_files", current_saves * 2 + superseded_saves
        ),
    )
    assert collect_tuples(table_report_df, "search_name") == expected
    assert (
        collect_tuples(
            search_folder_report(spark, "unused", f"{tmp_path}/tuner"), "search_name"
        )
        == expected
    )


def test_builds_trial_table_from_directories_on_disk(spark, tmp_path):
    trial_dir = tmp_path / "first + best" / "trial_0007"
    trial_dir.mkdir(parents=True)
    (trial_dir / "trial.json").write_text(
        make_trial_save(1, "", "0007", lr=0.5)["body"]
    )
    (trial_dir / "other.json").write_text("{}")
    trials_df = trial_files.build_trial_table(
        trial_files.scan_trials(spark, str(tmp_path), max_epochs=30)
    )
    assert collect_tuples(
        trials_df.select("search_name", "trial_id", "score", "lr")
    ) == [("first + best", "0007", 0.3, 0.5)]


def collect_configurations(df):
    configurations = {}
    for row in rows(df, "parameter"):
        assert (
            (row["number"] is None)
            == (row["kind"] == "Choice")
            == (row["choice"] is not None)
        )
        configurations.setdefault((row["search_name"], row["draw"]), {})[
            row["parameter"]
        ] = (row["choice"] or row["number"])
    return configurations


def test_each_search_samples_uniformly_from_its_search_space(spark, data_dir):
    saves = sorted(
        run_sql_statement("current_saves", data_dir).to_pylist(),
        key=lambda save: save["trial_id"],
    )
    search_spaces = {
        save["search_name"]: json.loads(save["body"])["hyperparameters"]["space"]
        for save in saves
    }
    samples = collect_configurations(search_sample_configurations(spark, data_dir))
    assert len(samples) == 62 * len(search_spaces)
    for (search_name, _), params in samples.items():
        configs = {
            entry["config"]["name"]: entry["config"]
            for entry in search_spaces[search_name]
        }
        assert params.keys() == configs.keys()
        for name, config in configs.items():
            if "values" in config:
                assert params[name] in config["values"]
            else:
                assert config["min_value"] <= params[name] <= config["max_value"]
    unit_counts = Counter(params["units_layer_1"] for params in samples.values())
    assert sorted(unit_counts) == list(range(16, 129, 16)) and max(
        unit_counts.values()
    ) < 2 * min(unit_counts.values())
    assert np.log10(
        [params["lr"] for params in samples.values()]
    ).mean() == pytest.approx(-3, abs=0.1)
