"""Jobs for flower images in 104 classes, stored as JPEGs in `<train|val|test>/*.tfrec` TFRecord shards.

A record is valid if it precedes any truncation or corrupt length field in its shard, passes its checksum, and contains
one complete JPEG and, except in the test split, one in-range class label. Every job reads the `flower_shards` table,
or shard files of any size under `files_dir`.

The networks take images at their native resolution and produce no output if either side is under 10 pixels. Such images
are never upscaled: they are quarantined as 'too_small' or returned without a prediction. Inference uses a stored model's
ONNX file if it has one, which requires `onnxruntime` on the executors; with `onnx=false` its layers run in NumPy. The
scoring jobs also accept a full classifier as `onnx_file`, with its `output` name and, if required, the input size `side`.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    least,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from classmill.functions.decisions import top_class
from classmill.kernels.learners import Learner, EarlyStopping
from classmill.kernels.network import Network
from classmill.operators.augmentation import (
    augment,
    random_contrast,
    random_flip,
    random_rotate,
    random_zoom,
)
from classmill.operators.class_metrics import weighted_metrics
from classmill.operators.images import (
    PICTURE_COLUMNS,
    decode_images,
    resize_bilinear,
    transform_pictures,
    nullify_invalid_pixels,
)
from classmill.operators.inputs import Pictures, Vectors
from classmill.operators.neighbour_graph import graph_neighbours
from classmill.operators.neighbours import approximate_neighbours
from classmill.operators.networks import backbone_of, softmax_head, stack_networks
from classmill.operators.profiling import class_weights, with_class_weights
from classmill.operators.relational import decode_labels
from classmill.operators.sampling import in_split
from classmill.operators.scoring import Model, OnnxModel, extract_features, predict
from classmill.operators.training import Trainer, checkpoint_folder
from classmill.plans.outputs import write_class_reports, write_training
from classmill.sources.folders import folder_at_depth
from classmill.sources.model_store import load_model
from classmill.sources.onnx_files import open_classifier
from classmill.sources.records import (
    ShardFiles,
    Shards,
    parse_examples,
    summarize_shards,
)
from classmill.sources.sinks import (
    filter_valid_rows,
    quarantine_invalid_rows,
    write_validated,
    write_table,
)
from classmill.sources.tables import read_or_empty, read_table, create_small_df
from classmill.tasks import extract_and_repartition
from classmill.workspace import materialize, resolve_output_folder

NUM_CLASSES = 104
RECORD_KEYS = ["path", "record_index"]
HEAD_EPOCHS = 30
TOTAL_EPOCHS = 40
TUNED_LAYERS = 20
EARLY_STOPPING = EarlyStopping("val_loss", patience=5)

MIN_SIDE = 10
RAW_PICTURES = Pictures()
AUGMENTATION = [
    random_flip(),
    random_rotate(72, fill="reflect"),
    random_zoom(fill="reflect"),
    random_contrast(0.1),
]


def read_shards(
    spark: SparkSession, data_dir: str, files_dir: str | None = None, *splits: str
) -> Shards:
    """Return the shard files for the given splits, or for all splits if none are given."""
    if files_dir:
        return ShardFiles.under(spark, files_dir, "*.tfrec", splits)
    files = read_table(spark, data_dir, "flower_shards")
    split_filter = reduce(
        or_, [col("path").startswith(f"{name}/") for name in splits] or [lit(True)]
    )
    return files.filter(col("path").endswith(".tfrec") & split_filter)


def parse_records(shards: Shards, endings: bool = False) -> DataFrame:
    """Parse each complete record into a row with a `status` and, if that is 'ok', its `label` and `image` bytes.

    `endings` adds one row per shard with its end-of-file status in `ending`, as in `parse_examples`.
    """
    examples = parse_examples(shards, {"image": "binary", "class": "bigint"}, endings)
    requires_label = folder_at_depth(1) != "test"
    status = (
        when(~col("checksum_ok"), "bad_checksum")
        .when(~col("parsable"), "unparsable")
        .when(col("image").isNull(), "no_image")
        .when(
            requires_label & ~col("class").between(0, NUM_CLASSES - 1).eqNullSafe(True),
            "bad_class",
        )
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return examples.withColumn("status", status).select(
        *RECORD_KEYS,
        folder_at_depth(1).alias("split_name"),
        "status",
        when(is_ok & requires_label, col("class")).cast("int").alias("label"),
        when(is_ok, col("image")).alias("image"),
        *["ending"] * endings,
    )


def validate_pictures(shards: Shards, endings: bool = False) -> DataFrame:
    """Return each complete record with its image decoded to RGB bytes, or the `reason` it failed validation."""
    reason = when(col("status") != "ok", col("status")).when(
        col("pixels").isNull(), "undecodable"
    )
    parse = partial(parse_records, endings=endings)
    records = (
        parse(shards)
        if isinstance(shards, ShardFiles)
        else extract_and_repartition(shards, parse, *RECORD_KEYS)
    )
    decoded = decode_images(records, "image", "jpeg", keys=RECORD_KEYS)
    return decoded.select(
        *RECORD_KEYS,
        "split_name",
        "label",
        *PICTURE_COLUMNS,
        reason.alias("reason"),
        *["ending"] * endings,
    )


def picture_inputs_for(model: Network | OnnxModel) -> Pictures:
    """Return an input spec that resizes images if the model has a fixed input size and otherwise leaves them as is."""
    side = model.side if isinstance(model, OnnxModel) else None
    return Pictures([resize_bilinear(side, side)]) if side else RAW_PICTURES


def network_inputs(shards: Shards) -> DataFrame:
    """Run `validate_pictures`, then set a `reason` and null the pixels for images too small for the networks."""
    reason = coalesce("reason", when(least("height", "width") < MIN_SIDE, "too_small"))
    return nullify_invalid_pixels(
        validate_pictures(shards).withColumn("reason", reason)
    )


def flower_shard_scan(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Report each shard's record count, checksum failures and end-of-file status to detect corruption before training."""
    report = summarize_shards(read_shards(spark, data_dir, files_dir))
    return report.select(
        "path", folder_at_depth(1).alias("split_name"), *report.columns[1:]
    )


def flower_record_parse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse each complete record into a typed row with a status, without decoding the images.

    Writes valid records to `records/usable=true`, partitioned by split, and invalid records to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "flower_record_parse")
    records = parse_records(read_shards(spark, data_dir, files_dir))
    validated = records.withColumn("reason", nullif("status", lit("ok")))
    valid_records = write_validated(
        validated, out_dir, "records", records.columns, ["split_name"]
    )
    return valid_records.union(
        read_or_empty(spark, f"{out_dir}/quarantine", records.schema)
    )


def flower_decode_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Decode each valid record to RGB values in [0, 255] at its native resolution.

    Writes `pictures/usable=true`, partitioned by split, and invalid records to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "flower_decode_images")
    images = transform_pictures(
        validate_pictures(read_shards(spark, data_dir, files_dir))
    )
    return write_validated(images, out_dir, "pictures", RECORD_KEYS, ["split_name"])


def flower_class_weights(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Compute balanced class weights for the loss from the training records, without decoding the images."""
    records = parse_records(read_shards(spark, data_dir, files_dir, "train")).filter(
        col("status") == "ok"
    )
    weights = decode_labels(
        class_weights(records),
        read_table(spark, data_dir, "class_names"),
        "flowers",
        "label",
    )
    return weights.select("label", "class_name", "examples", "weight")


def flower_augment(
    spark: SparkSession, data_dir: str, files_dir: str | None = None, variants: int = 2
) -> DataFrame:
    """Augment each training image with random flip, rotation, zoom and contrast, and include the sampled parameters."""
    train = filter_valid_rows(
        validate_pictures(read_shards(spark, data_dir, files_dir, "train"))
    ).drop("split_name")
    param_columns = [name for step in AUGMENTATION for name in step.draws]
    augmented = augment(train, RECORD_KEYS, AUGMENTATION, variants)
    return augmented.select(
        *RECORD_KEYS, "variant", "label", "height", "width", *param_columns, "pixels"
    )


def flower_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    onnx: bool = True,
) -> DataFrame:
    """Compute an embedding for each valid image with the frozen backbone of `flowers_net`.

    Writes `embeddings/usable=true`, partitioned by split, and invalid records to `quarantine`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "flower_embeddings")
    model = load_model(spark, data_dir, "flowers_net")
    return _write_embeddings(
        read_shards(spark, data_dir, files_dir), model, out_dir, onnx
    )


def flower_nearest_train_pictures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    onnx: bool = True,
) -> DataFrame:
    """Find each validation and test image's five approximate nearest neighbours among the training embeddings.

    Writes `embeddings` and `quarantine` as `flower_embeddings` does.
    """
    out_dir = resolve_output_folder(spark, out_dir, "flower_nearest_train_pictures")
    embeddings = flower_embeddings(
        spark, data_dir, out_dir, files_dir, onnx
    ).withColumnRenamed("embedding", "features")
    knn = approximate_neighbours(
        in_split(embeddings, "val", "test"),
        RECORD_KEYS,
        5,
        in_split(embeddings, "train"),
        ["label"],
    )

    def format_neighbour(neighbour: Column) -> Column:
        aliases = {
            "path": "neighbour_path",
            "record_index": "neighbour_index",
            "label": "neighbour_label",
        }
        fields = [neighbour[name].alias(new_name) for name, new_name in aliases.items()]
        return struct(sqrt(neighbour.squared_distance).alias("distance"), *fields)

    exploded = knn.select(
        "*", posexplode(sort_array(transform("neighbours", format_neighbour)))
    )
    neighbour_columns = [
        f"col.{name}"
        for name in ("neighbour_path", "neighbour_index", "neighbour_label", "distance")
    ]
    return exploded.select(
        *RECORD_KEYS,
        (col("pos") + 1).alias("position"),
        "split_name",
        "label",
        *neighbour_columns,
    )


def flower_label_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    onnx: bool = True,
) -> DataFrame:
    """Detect mislabelled training images by counting how many of their five nearest neighbours share their label.

    If this count (`agreeing`) is zero, `suggested` holds the neighbours' majority label, if any. Writes `embeddings` and
    `quarantine` for the training records, and `search_rounds` with the neighbour search's recall after each round.
    """
    out_dir = resolve_output_folder(spark, out_dir, "flower_label_check")
    model = load_model(spark, data_dir, "flowers_net")
    embeddings = _write_embeddings(
        read_shards(spark, data_dir, files_dir, "train"), model, out_dir, onnx
    )
    knn, rounds = graph_neighbours(
        embeddings.withColumnRenamed("embedding", "features"), RECORD_KEYS, 5, ["label"]
    )
    round_stats = [
        {"round": index, **stats._asdict()} for index, stats in enumerate(rounds)
    ]
    write_table(
        create_small_df(spark, round_stats, "round int, degree int, recall double"),
        f"{out_dir}/search_rounds",
    )

    def count_votes(label: Column) -> Column:
        return size(
            F.filter(
                "neighbours.label", lambda neighbour_label: neighbour_label == label
            )
        )

    majority_label = get(
        F.filter(
            "neighbours.label",
            lambda label: 2 * count_votes(label) > size("neighbours"),
        ),
        0,
    )
    votes = knn.withColumn("agreeing", count_votes(col("label")))
    return votes.select(
        *RECORD_KEYS,
        "label",
        "agreeing",
        when(col("agreeing") == 0, majority_label).alias("suggested"),
    )


def flower_predict_unlabelled(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    model: str = "flowers_net",
    store: str | None = None,
    onnx: bool = True,
    onnx_file: str | None = None,
    output: str = "probs",
    side: int | None = None,
) -> DataFrame:
    """Return the predicted class and its probability for each unlabelled test record."""
    classifier = open_classifier(
        spark, data_dir, model, store, onnx, onnx_file, output, side
    )
    images = _prepare_model_inputs(
        classifier, read_shards(spark, data_dir, files_dir, "test")
    )
    decodable_images = images.filter(
        col("reason").isNull() | (col("reason") == "too_small")
    )
    predictions = _predict_classes(
        decodable_images, classifier, picture_inputs_for(classifier)
    )
    with_class_names = decode_labels(
        predictions, read_table(spark, data_dir, "class_names"), "flowers", "predicted"
    )
    return with_class_names.select(
        *RECORD_KEYS, "predicted", "class_name", "confidence"
    )


def flower_evaluate_model(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    model: str = "flowers_net",
    store: str | None = None,
    onnx: bool = True,
    onnx_file: str | None = None,
    output: str = "probs",
    side: int | None = None,
) -> DataFrame:
    """Compute a stored model's accuracy and support-weighted precision, recall and F1 on the validation split."""
    classifier = open_classifier(
        spark, data_dir, model, store, onnx, onnx_file, output, side
    )
    images = filter_valid_rows(
        _prepare_model_inputs(
            classifier, read_shards(spark, data_dir, files_dir, "val")
        )
    )
    predictions = _predict_classes(images, classifier, picture_inputs_for(classifier))
    return weighted_metrics(predictions, ["split_name"])


def flower_head_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    onnx: bool = True,
    epochs: int = HEAD_EPOCHS,
    batch_size: int = 32,
    shards: int | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Train a class-weighted linear classifier on frozen embeddings and score the validation split.

    The backbone runs once per image, regardless of the number of epochs. Writes `quarantine`,
    `embeddings`, `history` and the model `flowers_head` in `models`.
    """
    checkpoint_dir = checkpoint_folder(out_dir)
    out_dir = resolve_output_folder(spark, out_dir, "flower_head_training")
    model = load_model(spark, data_dir, "flowers_net")
    inputs = Vectors("embedding")
    embeddings = _write_embeddings(
        read_shards(spark, data_dir, files_dir, "train", "val"), model, out_dir, onnx
    )
    train = with_class_weights(in_split(embeddings, "train"))
    val = in_split(embeddings, "val")
    head = Learner(
        softmax_head(backbone_of(model.network), NUM_CLASSES), watch=EARLY_STOPPING
    )
    with Trainer(
        train,
        val,
        RECORD_KEYS,
        inputs,
        batch_size=batch_size,
        shards=shards,
        rounds=rounds,
    ) as trainer:
        trainer.fit([head], epochs, checkpoint_dir)
    write_training(
        spark, out_dir, [Model("flowers_head", "flowers", head.trained)], {"fit": head}
    )
    return _predict_classes(val, head.trained, inputs).drop("split_name")


def flower_transfer_learning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    head_epochs: int = HEAD_EPOCHS,
    epochs: int = TOTAL_EPOCHS,
    batch_size: int = 32,
    shards: int | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Train a new head on the frozen backbone, fine-tune both, and score the validation and test splits.

    Both phases train with class weights and on-the-fly augmentation, and keep the weights from the epoch with the
    lowest validation loss. Writes `quarantine`, `history`, the model `flowers_tuned` in `models`,
    `predictions` and, for the validation split, `metrics`, `confusion_matrix` and `class_report`.
    """
    checkpoint_dir = checkpoint_folder(out_dir)
    out_dir = resolve_output_folder(spark, out_dir, "flower_transfer_learning")
    images = quarantine_invalid_rows(
        materialize(network_inputs(read_shards(spark, data_dir, files_dir))),
        out_dir,
        RECORD_KEYS,
    )
    train = with_class_weights(in_split(images, "train"))
    val = in_split(images, "val")
    backbone = backbone_of(load_model(spark, data_dir, "flowers_net").network)
    backbone_depth = len(backbone.layers)

    augmented_inputs = Pictures(AUGMENTATION)
    with Trainer(
        train,
        val,
        RECORD_KEYS,
        RAW_PICTURES,
        augmented_inputs,
        batch_size,
        shards=shards,
        rounds=rounds,
    ) as trainer:
        classifier = stack_networks(backbone, softmax_head(backbone, NUM_CLASSES))
        head = Learner(classifier, frozen_layers=backbone_depth, watch=EARLY_STOPPING)
        trainer.fit([head], head_epochs, checkpoint_dir)
        num_frozen = max(0, backbone_depth - TUNED_LAYERS)
        tuned = Learner(
            head.trained,
            learning_rate=1e-4,
            frozen_layers=num_frozen,
            watch=EARLY_STOPPING,
            epoch=head.epoch,
        )
        trainer.fit([tuned], epochs, checkpoint_dir)
    model = Model("flowers_tuned", "flowers", tuned.trained)
    write_training(spark, out_dir, [model], {"fit": head, "fine_tune": tuned})

    predictions = _predict_classes(
        in_split(images, "val", "test"), model.network, RAW_PICTURES
    )
    predictions = write_table(predictions, f"{out_dir}/predictions")
    write_class_reports(in_split(predictions, "val"), out_dir)
    return predictions


def _write_embeddings(
    shards: Shards, model: Model, out_dir: str, onnx: bool
) -> DataFrame:
    backbone = (
        OnnxModel(model.onnx, "embedding")
        if onnx and model.onnx
        else backbone_of(model.network)
    )
    embeddings = extract_features(network_inputs(shards), backbone, RAW_PICTURES)
    return write_validated(
        embeddings, out_dir, "embeddings", RECORD_KEYS, ["split_name"]
    )


def _prepare_model_inputs(model: Network | OnnxModel, shards: Shards) -> DataFrame:
    """Decode and validate images, skipping the minimum size check if they will be resized for the model."""
    return (
        network_inputs(shards)
        if picture_inputs_for(model) is RAW_PICTURES
        else validate_pictures(shards)
    )


def _predict_classes(
    df: DataFrame, model: Network | OnnxModel, inputs: Pictures | Vectors
) -> DataFrame:
    return (
        predict(df, model, probs=inputs)
        .withColumns(top_class(col("probs")))
        .drop("probs")
    )
