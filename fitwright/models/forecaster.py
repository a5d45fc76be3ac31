"""A trained forecasting model that can be saved and loaded."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, transform

from fitwright import storage
from fitwright.models.kinds import MODEL_KINDS, Model, get_model_kind
from fitwright.operators.scaling import GroupScaler

MANIFEST = "forecaster.json"


@dataclass(frozen=True)
class Forecaster:
    """A global model for all series, with per-series scaling and the window configuration used in training.

    A window takes every ``step``-th of ``lookback`` rows, each holding the scaler's columns in order. The model
    predicts ``horizon`` values of ``target``, starting ``delay`` rows after the window.
    """

    model: Model
    scaler: GroupScaler
    target: str
    lookback: int
    horizon: int = 1
    step: int = 1
    delay: int = 0

    def predict(self, windows_df: DataFrame) -> DataFrame:
        """Add ``output`` for each flattened ``inputs`` window, both in original units.

        Series without scaling statistics are dropped.
        """
        stat_columns = zip(*map(self.scaler.figure_names, self.scaler.columns))
        (centers, scales), num_columns = (array(*names) for names in stat_columns), len(
            self.scaler.columns
        )
        features = transform(
            "inputs",
            lambda value, i: (value - centers[i % num_columns])
            / scales[i % num_columns],
        )
        predictions_df = self.model.predict(
            self.scaler.attach(windows_df).withColumn("features", features)
        )
        unscaled_output = transform(
            "output", lambda value: self.scaler.restored(self.target, value)
        )
        return predictions_df.select(
            *windows_df.columns, unscaled_output.alias("output")
        )

    def with_new_series(self, new_scaler: GroupScaler) -> "Forecaster":
        """Return a copy that also has the scaling statistics from ``new_scaler`` for previously unseen series."""
        existing_df = self.scaler.figures
        stats_df = existing_df.unionByName(
            new_scaler.figures.join(existing_df, list(self.scaler.by), "left_anti")
        )
        return replace(self, scaler=replace(self.scaler, figures=stats_df))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write artifacts to a new subfolder, then the manifest, so a failed save cannot corrupt a previous one."""
        subfolder = storage.unique_name("parts")
        self.model.save(spark, storage.join(folder, subfolder))
        self.scaler.figures.write.parquet(storage.join(folder, subfolder, "scaling"))
        window_config = {
            name: value
            for name, value in vars(self).items()
            if name not in ("model", "scaler")
        }
        manifest = {
            "kind": get_model_kind(self.model),
            "parts": subfolder,
            "by": self.scaler.by,
            "columns": self.scaler.columns,
        }
        storage.write_json(
            spark, storage.join(folder, MANIFEST), manifest | {"windows": window_config}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forecaster":
        """Load a forecaster from ``folder``."""
        manifest = storage.read_json(spark, storage.join(folder, MANIFEST))
        artifact_dir = storage.join(folder, manifest["parts"])
        scaler = GroupScaler(
            manifest["by"],
            manifest["columns"],
            spark.read.parquet(storage.join(artifact_dir, "scaling")),
        )
        return cls(
            MODEL_KINDS[manifest["kind"]].load(spark, artifact_dir),
            scaler,
            **manifest["windows"]
        )
