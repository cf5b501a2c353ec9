"""Save and load a trained forest with its scaler and feature names."""

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from casetide.models.forecaster import Forecaster
from casetide.models.tree_arrays import TreeArrays
from casetide.operators.scaling import Scaler
from casetide.sources import filesystem

FOREST_DIR = "forest"
SCALER_FILE = "scaler.json"
FEATURES_FILE = "features.json"
RANKING_FILE = "feature_ranking.json"

# Maps each model artifact to the files that indicate it was fully written.
_REQUIRED_ARTIFACTS = {
    "forest": [
        f"{FOREST_DIR}/{subdir}/_SUCCESS"
        for subdir in ("metadata", "treesMetadata", "data")
    ],
    "scaler": [SCALER_FILE],
    "feature names": [FEATURES_FILE],
}


class IncompleteModelError(RuntimeError):
    """A saved model is missing an artifact or mixes artifacts from different training runs."""


def save_model(spark: SparkSession, forecaster: Forecaster, model_dir: str) -> None:
    """Save the forest, scaler, feature names in model order, measures and feature ranking."""
    provenance = {"forest": forecaster.model.uid}
    forecaster.model.write().overwrite().save(f"{model_dir}/{FOREST_DIR}")
    documents = {
        SCALER_FILE: provenance | forecaster.scaler.to_json(),
        FEATURES_FILE: provenance
        | {"features": forecaster.features, "measures": forecaster.measures},
        RANKING_FILE: [
            {"feature": name, "importance": importance}
            for name, importance in forecaster.ranking()
        ],
    }
    for name, document in documents.items():
        filesystem.write_json(spark, f"{model_dir}/{name}", document)


def load_model(spark: SparkSession, model_dir: str) -> Forecaster:
    """Load a saved model, raising ``IncompleteModelError`` on missing or mismatched artifacts."""
    missing = [
        artifact
        for artifact, files in _REQUIRED_ARTIFACTS.items()
        if not all(filesystem.exists(spark, f"{model_dir}/{name}") for name in files)
    ]
    if missing:
        raise IncompleteModelError(
            f"the model in {model_dir} lacks its {', '.join(missing)}"
        )
    forest = RandomForestRegressionModel.load(f"{model_dir}/{FOREST_DIR}")
    scaler_json = filesystem.read_json(spark, f"{model_dir}/{SCALER_FILE}")
    features_json = filesystem.read_json(spark, f"{model_dir}/{FEATURES_FILE}")
    if {scaler_json["forest"], features_json["forest"]} != {forest.uid}:
        raise IncompleteModelError(
            f"the parts of the model in {model_dir} do not belong together"
        )
    trees = TreeArrays.read(spark, f"{model_dir}/{FOREST_DIR}")
    return Forecaster(
        forest, Scaler.from_json(scaler_json), tuple(features_json["features"]), trees
    )
