"""Model persistence, so that a model trained in one job can be reused by later scoring jobs.

Models are serialized as NumPy arrays and JSON, never pickled, so loading one executes no code.
"""

import io
import json
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from chargebook.llm.convolution import TextNetwork
from chargebook.llm.language import LanguageModel
from chargebook.llm.personal_data import SpanModel
from chargebook.llm.quality import QualityModel
from chargebook.llm.toxicity import ToxicityModel
from chargebook.llm.whitening import WhiteningModel
from chargebook.sources import files
from chargebook.sources.scratch import broadcast_if_small

Model = LanguageModel | QualityModel | SpanModel | ToxicityModel | WhiteningModel

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (LanguageModel, QualityModel, SpanModel, TextNetwork, WhiteningModel)
}
_PARAMETERS_FILE = "parameters.npz"
_THRESHOLDS_FILE = "thresholds.parquet"


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model to a new directory. It cannot be loaded until the write completes."""
    if files.list_names(spark, str(model_dir)):
        raise FileExistsError(model_dir)
    if isinstance(model, ToxicityModel):
        model.thresholds.write.parquet(f"{model_dir}/{_THRESHOLDS_FILE}")
    parameters = model.network.value if isinstance(model, ToxicityModel) else model
    files.create_bytes(spark, f"{model_dir}/{_PARAMETERS_FILE}", _to_bytes(parameters))


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model written by `save_model`. It produces the same scores as the original."""
    binary_df = spark.read.format("binaryFile").load(f"{model_dir}/{_PARAMETERS_FILE}")
    parameters = _from_bytes(binary_df.first()["content"])
    if not isinstance(parameters, TextNetwork):
        return parameters
    thresholds = broadcast_if_small(
        spark.read.parquet(f"{model_dir}/{_THRESHOLDS_FILE}")
    )
    return ToxicityModel(spark.sparkContext.broadcast(parameters), thresholds)


def _to_bytes(parameters: Any) -> bytes:
    arrays = {}

    def register_array(array: np.ndarray) -> dict[str, str]:
        name = str(len(arrays))
        arrays[name] = array
        return {"array": name}

    fields_json = json.dumps(vars(parameters), default=register_array)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, kind=type(parameters).__name__, fields=fields_json, **arrays
    )
    return buffer.getvalue()


def _from_bytes(content: bytes) -> Any:
    with np.load(io.BytesIO(content), allow_pickle=False) as archive:

        def resolve_array(value: dict[str, Any]) -> Any:
            return archive[value["array"]] if value.keys() == {"array"} else value

        fields = json.loads(archive["fields"].item(), object_hook=resolve_array)
        return _MODEL_CLASSES[archive["kind"].item()](**fields)
