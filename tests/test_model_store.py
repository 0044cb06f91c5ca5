import pytest

from classmill.operators.networks import binary_perceptron, new_network
from classmill.operators.scoring import Model
from classmill.plans.models.store import model_summary
from classmill.sources import model_store
from tests import brute_force
from tests.support import create_df, rows


def make_small_model(name, seed):
    network = new_network(binary_perceptron(1, [(2, 0.5, 0.1)]), seed)
    return Model(name, "promotion", network, [("age", 30.0, 35.0, 7.0)])


def test_save_overwrites_only_model_with_same_name(spark, tmp_path):
    unchanged = make_small_model("007", 1)
    replacement = make_small_model("a/b c", 3)
    for models in (
        [unchanged, make_small_model("a/b c", 2)],
        [replacement],
        [replacement],
    ):
        model_store.save_models(model_store.models_to_df(spark, models), str(tmp_path))
    stored_models = model_store.collect_models(
        model_store.load_models(spark, str(tmp_path))
    )
    for loaded, saved in zip(stored_models, [unchanged, replacement], strict=True):
        assert (loaded.name, loaded.features) == (saved.name, saved.features)
        assert loaded.network.layers == saved.network.layers
        assert loaded.network.weights.tobytes() == saved.network.weights.tobytes()
    with pytest.raises(LookupError):
        model_store.load_model(spark, "unused", "absent", str(tmp_path))


@pytest.mark.parametrize("tensor", ["kernel", "bias"])
def test_load_fails_on_tensor_shape_mismatch(spark, tiny_dir, tmp_path, tensor):
    corrupt_model = brute_force.read_stored_model(tiny_dir, "promotion_a")
    corrupt_model["layers"][0][tensor].pop()
    model_store.save_models(
        create_df(spark, [corrupt_model], model_store.SCHEMA), str(tmp_path)
    )
    with pytest.raises(Exception, match="does not fit its shape in model promotion_a"):
        model_store.explode_tensors(
            model_store.load_models(spark, str(tmp_path))
        ).collect()


def test_summary_reports_output_shapes_and_parameter_counts(spark, tiny_dir):
    layers = rows(model_summary(spark, tiny_dir), "layer_index")

    def get_layer_values(model_name, column):
        return [layer[column] for layer in layers if layer["model_name"] == model_name]

    assert get_layer_values("digits_net", "output_shape") == [
        *(
            [26, 26, 32],
            [13, 13, 32],
            [11, 11, 64],
            [5, 5, 64],
            [3, 3, 128],
            [1, 1, 128],
            [1, 1, 128],
        ),
        *([128], [512], [10]),
    ]
    assert get_layer_values("flowers_net", "output_shape")[-4:] == [
        [54, 54, 128],
        [128],
        [128],
        [104],
    ]
    assert get_layer_values("promotion_a", "parameters") == [128, 0, 528, 0, 17]
    assert set(get_layer_values("digits_net", "model_parameters")) == {163_850}
    assert set(get_layer_values("pets_net", "model_parameters")) == {1_372_873}
