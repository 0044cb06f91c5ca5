"""Jobs for handwritten digit images stored as `<train|test>/<digit>/<name>.png`.

A file is valid if its path matches this layout and it contains a complete 28x28 8-bit grayscale PNG. Every job reads
the `digit_files` table, or the same directory layout under `files_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, contains, lit, substring, when

from classmill.functions.decisions import categorical_cross_entropy, top_class
from classmill.kernels.learners import Learner
from classmill.kernels.network import Layer
from classmill.operators.images import (
    PICTURE_COLUMNS,
    decode_images,
    normalize_pixels,
    transform_pictures,
)
from classmill.operators.inputs import Pictures, Vectors
from classmill.operators.networks import (
    convolution_blocks,
    dense,
    dropout,
    new_network,
    split_network,
    stack_networks,
)
from classmill.operators.sampling import assign_batches, in_split, shuffle_epochs
from classmill.operators.scoring import Model, predict
from classmill.operators.training import Trainer, checkpoint_folder
from classmill.plans.outputs import write_training
from classmill.sources.folders import folder_at_depth, read_files
from classmill.sources.model_store import load_model
from classmill.sources.sinks import (
    filter_valid_rows,
    quarantine_invalid_rows,
    write_validated,
)
from classmill.sources.tables import read_table
from classmill.tasks import repartition_small_scan
from classmill.workspace import materialize, resolve_output_folder

SIDE = 28
EPOCHS, FINE_TUNING_EPOCHS = 5, 10
NORMALIZED_INPUTS = Pictures([normalize_pixels("unit")])

PATH_PATTERN = r"\A(train|test)/[0-9]/[^/]+\.png\z"
# PNG bytes 17 to 26 (width, height, bit depth, colour type) for 28x28 8-bit grayscale, and the trailing IEND chunk.
EXPECTED_HEADER = SIDE.to_bytes(4) * 2 + bytes([8, 0])
PNG_IEND_CHUNK = b"\0\0\0\0IEND\xae\x42\x60\x82"


def validate_digit_files(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return each file with its `split_name`, `label` and decoded image, or the `reason` it failed validation."""
    files = (
        read_files(spark, files_dir)
        if files_dir
        else repartition_small_scan(read_table(spark, data_dir, "digit_files"), "path")
    )
    content = col("content")
    label = folder_at_depth(2).try_cast("int")
    precheck_error = (
        when(~col("path").rlike(PATH_PATTERN), "unexpected_path")
        .when(~contains(content, lit(PNG_IEND_CHUNK)), "not_a_complete_png")
        .when(
            substring(content, 17, len(EXPECTED_HEADER)) != lit(EXPECTED_HEADER),
            "not_28x28_gray",
        )
    )
    reason = precheck_error.when(col("pixels").isNull(), "undecodable")
    return decode_images(
        files, when(precheck_error.isNull(), content), "png", channels=1
    ).select(
        "path",
        folder_at_depth(1).alias("split_name"),
        label.alias("label"),
        *PICTURE_COLUMNS,
        reason.alias("reason"),
    )


def digit_folder_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the valid files as labelled tensors of 784 values in [0, 1].

    Writes `tensors/usable=true`, partitioned by split, and the paths of invalid files to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "digit_folder_load")
    tensors = transform_pictures(
        validate_digit_files(spark, data_dir, files_dir), NORMALIZED_INPUTS.steps
    )
    return write_validated(
        tensors.drop("height", "width"), out_dir, "tensors", ["path"], ["split_name"]
    )


def digit_epoch_batches(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Shuffle the training files deterministically for each of five epochs and assign them to batches of 32."""
    train = in_split(
        filter_valid_rows(validate_digit_files(spark, data_dir, files_dir)), "train"
    )
    shuffled = shuffle_epochs(
        materialize(train.select("path", "label")), "path", EPOCHS
    )
    batches = assign_batches(shuffled, ["shuffle_key", "path"], by=["epoch"])
    return batches.select("epoch", "path", "label", "position", "batch", "batch_size")


def digit_predict(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    model: str = "digits_net",
    store: str | None = None,
) -> DataFrame:
    """Score each valid file with a stored model, returning the ten class probabilities and the predicted digit."""
    images = filter_valid_rows(validate_digit_files(spark, data_dir, files_dir)).drop(
        "split_name"
    )
    scored = predict(
        images,
        load_model(spark, data_dir, model, store).network,
        probs=NORMALIZED_INPUTS,
    )
    return scored.withColumns(top_class(col("probs")))


def digit_classifier_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    epochs: int = EPOCHS,
    batch_size: int = 32,
    shards: int | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Train a convolutional classifier on the train split (five epochs by default) and score the test split.

    Writes `quarantine`, `history` (with validation metrics computed on the test split) and the model
    `digits_trained` in `models`.
    """
    checkpoint_dir = checkpoint_folder(out_dir)
    out_dir = resolve_output_folder(spark, out_dir, "digit_classifier_training")
    train, test = _prepare_train_test(
        validate_digit_files(spark, data_dir, files_dir), out_dir
    )
    conv_layers, num_features = convolution_blocks(SIDE)
    head_layers = [
        dropout(0.5),
        Layer("flatten"),
        dense(num_features, 512, "relu"),
        dense(512, 10, "softmax"),
    ]
    learner = Learner(new_network([*conv_layers, *head_layers]))
    with Trainer(
        train,
        test,
        ["path"],
        NORMALIZED_INPUTS,
        batch_size=batch_size,
        shards=shards,
        rounds=rounds,
    ) as trainer:
        trainer.fit([learner], epochs, checkpoint_dir)
    write_training(
        spark,
        out_dir,
        [Model("digits_trained", "digits", learner.trained)],
        {"fit": learner},
    )
    return (
        predict(test, learner.trained, probs=NORMALIZED_INPUTS)
        .withColumns(top_class(col("probs")))
        .drop("probs")
    )


def digit_fine_tune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    epochs: int = FINE_TUNING_EPOCHS,
    batch_size: int = 32,
    shards: int | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Fine-tune only the dense layers of `digits_net` and return each test file's loss before and after.

    The frozen layers run once per image, and every epoch (ten by default) reuses their outputs. Writes `quarantine`,
    `history` and the model `digits_net_tuned` in `models`.
    """
    checkpoint_dir = checkpoint_folder(out_dir)
    out_dir = resolve_output_folder(spark, out_dir, "digit_fine_tune")
    pretrained = load_model(spark, data_dir, "digits_net").network
    backbone_depth = next(
        index
        for index, layer in enumerate(pretrained.layers)
        if layer.kind in ("dropout", "dense")
    )
    backbone, head = split_network(pretrained, backbone_depth)
    feature_extractor = stack_networks(backbone, new_network([Layer("flatten")]))
    encoded = predict(
        validate_digit_files(spark, data_dir, files_dir),
        feature_extractor,
        features=NORMALIZED_INPUTS,
    )
    train, test = _prepare_train_test(encoded, out_dir)

    learner = Learner(head, learning_rate=1e-4)
    with Trainer(
        train, test, ["path"], batch_size=batch_size, shards=shards, rounds=rounds
    ) as trainer:
        trainer.fit([learner], epochs, checkpoint_dir)
    tuned_model = Model(
        "digits_net_tuned", "digits", stack_networks(backbone, learner.trained)
    )
    write_training(spark, out_dir, [tuned_model], {"fine_tune": learner})

    scored = predict(
        test.withColumn("copy", col("features")), head, before=Vectors("copy")
    )
    scored = predict(scored, learner.trained, after=Vectors())
    label = col("label")
    probs_before = col("before")
    probs_after = col("after")
    return scored.select(
        "path",
        label,
        categorical_cross_entropy(label, probs_before).alias("loss_before"),
        categorical_cross_entropy(label, probs_after).alias("loss_after"),
        top_class(probs_after)["predicted"].alias("predicted"),
    )


def _prepare_train_test(
    validated: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    valid_rows = quarantine_invalid_rows(materialize(validated), out_dir, ["path"])
    return in_split(valid_rows, "train").drop("split_name"), in_split(
        valid_rows, "test"
    ).drop("split_name")
