"""Package a model and everything needed for scoring in a single folder."""

from dataclasses import dataclass, field, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitwright import storage
from fitwright.models.kinds import (
    MODEL_KINDS,
    Model,
    get_model_kind,
    require_same_outputs,
)
from fitwright.models.preparation import PreparedModel
from fitwright.models.stacking import Stack
from fitwright.operators.prepare import match_column_case
from fitwright.operators.scoring import apply_prior_correction
from fitwright.operators.tabular import TabularEncoder
from fitwright.session import run_concurrently

BUNDLED_KINDS = MODEL_KINDS | {"prepared": PreparedModel, "stack": Stack}
MANIFEST = "manifest.json"


class IncompleteBundleError(ValueError):
    """Raised when a saved bundle is missing a required file or manifest field."""


@dataclass(frozen=True)
class ModelBundle:
    """A model, its fitted encoder, and the metadata needed to interpret its scores.

    ``train_rate`` is the positive rate in the training data and ``prior`` is the positive rate in the population.
    ``classes`` labels the outputs of a multiclass model.
    """

    name: str
    model: Model | PreparedModel | Stack
    encoder: TabularEncoder
    keys: list[str]
    algorithm: str
    version: str = "1.0"
    train_rate: float = 0.5
    prior: float = 0.5
    classes: list[str] = field(default_factory=list)
    build_month: str = field(default_factory=lambda: date.today().strftime("%Y%m"))
    built_by: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.upper())

    @property
    def features(self) -> list[str]:
        """The source columns that a scoring job must read."""
        return self.encoder.sources

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the model's ``output``. Column order and case do not matter."""
        encoded_df = self.encoder.transform(match_column_case(df, self.keys))
        return self.model.predict(encoded_df).drop("features", "unseen")

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``score``, the prior-corrected probability of class 1."""
        corrected_score = apply_prior_correction(
            col("output")[1], self.train_rate, self.prior
        )
        return self.predict(df).withColumn("score", corrected_score).drop("output")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write artifacts to a new subfolder, then the manifest, so a failed save cannot corrupt a previous one."""
        subfolder = storage.unique_name("parts")
        save_tasks = [
            partial(artifact.save, spark, storage.join(folder, subfolder))
            for artifact in (self.model, self.encoder)
        ]
        run_concurrently(spark, *save_tasks)
        kind = get_model_kind(self.model, BUNDLED_KINDS)
        files = storage.list_files(spark, storage.join(folder, subfolder))
        layout = {
            "kind": kind,
            "features": self.features,
            "parts": subfolder,
            "files": files,
        }
        storage.write_json(
            spark,
            storage.join(folder, MANIFEST),
            {name: getattr(self, name) for name in _METADATA_FIELDS} | layout,
        )

    def verify(self, folder: str, df: DataFrame) -> None:
        """Raise unless the bundle saved in ``folder`` scores ``df`` like this one. Rows must be unique on ``keys``."""
        require_same_outputs(
            self.predict(df), self.load(df.sparkSession, folder).predict(df), self.keys
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelBundle":
        """Load a bundle from ``folder``, raising :class:`IncompleteBundleError` if anything is missing."""
        if not cls.is_stored(spark, folder):
            raise IncompleteBundleError(f"{folder} has no {MANIFEST}.")
        manifest = storage.read_json(spark, storage.join(folder, MANIFEST))
        if missing := {*_METADATA_FIELDS, "kind", "parts", "files"} - set(manifest):
            raise IncompleteBundleError(
                f"The manifest in {folder} lacks {', '.join(sorted(missing))}."
            )
        artifact_dir = storage.join(folder, manifest["parts"])
        if missing := set(manifest["files"]) - set(
            storage.list_files(spark, artifact_dir)
        ):
            raise IncompleteBundleError(
                f"{artifact_dir} lacks {', '.join(sorted(missing))}."
            )
        model = BUNDLED_KINDS[manifest["kind"]].load(spark, artifact_dir)
        encoder = TabularEncoder.load(spark, artifact_dir)
        return cls(
            model=model,
            encoder=encoder,
            **{name: manifest[name] for name in _METADATA_FIELDS},
        )

    @staticmethod
    def is_stored(spark: SparkSession, folder: str) -> bool:
        """Return whether a save to ``folder`` has completed."""
        return storage.exists(spark, storage.join(folder, MANIFEST))


_METADATA_FIELDS = [
    f.name for f in fields(ModelBundle) if f.name not in ("model", "encoder")
]
