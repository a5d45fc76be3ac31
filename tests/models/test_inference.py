import numpy as np
import pytest

from fitwright.models.inference import batch_infer, load_inference_model
from tests.onnx_graphs import build_flatten_graph
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("shape", [(2, 3), (1,)])
def test_batches_are_reshaped_to_onnx_input_shape(
    spark, examples, random, both_sizes, tmp_path, shape
):
    (tmp_path / "model.onnx").write_bytes(build_flatten_graph(shape))
    model = load_inference_model(spark, str(tmp_path / "model.onnx"))
    features = random.normal(size=(100, model.inputs))
    rows = collect_sorted_rows(
        batch_infer(examples(features, np.zeros(100)), model), "id", "embedding"
    )
    np.testing.assert_allclose(
        [embedding for _, embedding in rows], np.tanh(features), atol=1e-6
    )
