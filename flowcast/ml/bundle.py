"""Bundle a fitted model with the metadata needed for scoring, and save or load the bundle."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowcast.functions.columns import quoted
from flowcast.functions.metrics import unshift_prediction
from flowcast.ml.boosting import BoostedTrees
from flowcast.ml.forest import LargeForest
from flowcast.ml.matrix import FeatureSpace
from flowcast.sources import files

_MANIFEST = "manifest.json"

# Models trained on binned features. They take arrays instead of MLlib vectors.
BinnedModel = LargeForest | BoostedTrees


@dataclass(frozen=True)
class ModelBundle:
    """A model trained on flow plus `offset`, with the same scoring interface for any regressor.

    `test_mae` is the mean absolute error on the test set used for model selection, if any.
    """

    name: str
    model: PipelineModel | BinnedModel
    space: FeatureSpace
    offset: int
    test_mae: float | None = None

    @property
    def regressor(self) -> Transformer | BinnedModel:
        """The underlying regressor: the binned model itself or the last pipeline stage."""
        return (
            self.model if isinstance(self.model, BinnedModel) else self.model.stages[-1]
        )

    def predict(
        self, df: DataFrame, feature_exprs: Sequence[str] | None = None
    ) -> DataFrame:
        """Add `raw_prediction` (the model output) and `flow_pred` (the output minus the offset).

        Features are read by column name unless `feature_exprs` gives a SQL expression for each.
        """
        if isinstance(self.model, BinnedModel):
            scored_df = self.model.transform(df, self.space.values(feature_exprs))
        else:
            scored_df = self.model.transform(
                df.select("*", self.space.vector(feature_exprs))
            )
        output_df = scored_df.selectExpr(
            *map(quoted, df.columns), "prediction AS raw_prediction"
        )
        flow = unshift_prediction(col("raw_prediction"), self.offset)
        return output_df.withColumn("flow_pred", flow)


def save_model(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    """Save the model with a manifest of its offset and ordered features.

    The manifest is cleared first and written last, so an interrupted save leaves no loadable model
    rather than new trees with a stale offset. A `LargeForest` is always written to a new directory,
    because a running job may still be reading the previous forest's subtrees.
    """
    files.write_json(spark, f"{path}/{_MANIFEST}", {})
    manifest = {
        "name": bundle.name,
        "target_offset": bundle.offset,
        "features": bundle.space.names,
        "fill_values": bundle.space.fill_values,
        "test_mae": bundle.test_mae,
    }
    if isinstance(bundle.model, LargeForest):
        manifest["forest"] = f"forest-{uuid.uuid4().hex}"
        bundle.model.save(f"{path}/{manifest['forest']}")
    elif isinstance(bundle.model, BoostedTrees):
        manifest["boosted"] = "boosted.json"
        bundle.model.save(spark, f"{path}/{manifest['boosted']}")
    else:
        bundle.model.write().overwrite().save(f"{path}/regressor")
    files.write_json(spark, f"{path}/{_MANIFEST}", manifest)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model exists at `path`."""
    manifest_path = f"{path}/{_MANIFEST}"
    return files.exists(spark, manifest_path) and bool(
        files.read_json(spark, manifest_path)
    )


def load_model(spark: SparkSession, path: str) -> ModelBundle:
    """Load a model written by `save_model`."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"There is no complete model at {path}")
    manifest = files.read_json(spark, f"{path}/{_MANIFEST}")
    if "forest" in manifest:
        model = LargeForest.load(spark, f"{path}/{manifest['forest']}")
    elif "boosted" in manifest:
        model = BoostedTrees.load(spark, f"{path}/{manifest['boosted']}")
    else:
        model = PipelineModel.load(f"{path}/regressor")
    return ModelBundle(
        name=manifest["name"],
        model=model,
        space=FeatureSpace(tuple(manifest["features"]), tuple(manifest["fill_values"])),
        offset=manifest["target_offset"],
        test_mae=manifest["test_mae"],
    )
