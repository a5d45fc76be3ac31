"""Binary text classifiers on word ids or frozen word embeddings, bundled with the preprocessing to score raw words."""

from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, array_distinct, col, get, lit

from fitwright import storage
from fitwright.functions.arrays import truncate_array
from fitwright.functions.columns import constant
from fitwright.functions.numeric import sigmoid
from fitwright.models.estimators import (
    TOLERANCE,
    fit_logistic_to_convergence,
    finite_intercepts,
)
from fitwright.models.kinds import MODEL_KINDS, Model, get_model_kind
from fitwright.models.shards import pin
from fitwright.operators.corpus import encode_sequences
from fitwright.operators.embeddings import pool_embeddings

MANIFEST_FILE = "text_classifier.json"


@dataclass(frozen=True)
class BagOfWords:
    """Logistic model whose log-odds are the intercept plus the weight of each distinct word id in ``features``."""

    weights: list[float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``output``, the probabilities of classes 0 and 1."""
        weights = constant(self.weights, "array<double>")
        word_ids = array_distinct("features")
        margin = aggregate(
            word_ids,
            lit(self.intercept),
            lambda acc, word_id: acc + get(weights, word_id),
        )
        probability = col("output")
        return df.withColumn("output", sigmoid(margin)).withColumn(
            "output", array(1 - probability, probability)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``bag_of_words.json``."""
        storage.write_json(
            spark, storage.join(folder, "bag_of_words.json"), asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BagOfWords":
        """Load a model written by :meth:`save`."""
        return cls(
            **storage.read_json(spark, storage.join(folder, "bag_of_words.json"))
        )


TEXT_MODEL_KINDS = MODEL_KINDS | {"bag_of_words": BagOfWords}


@dataclass(frozen=True)
class TextEncoder:
    """Encodes ``words`` as model ``features``: a sequence of at most ``length`` ids from a fitted vocabulary.

    Out-of-vocabulary words map to ``unknown_id`` if it is set, and are otherwise dropped before truncation. If
    ``vector_width`` is set, the vocabulary must have a ``vector`` column (null for words without an embedding), and
    the features are the sum of the sequence's embeddings.
    """

    vocabulary: DataFrame
    length: int
    truncating: Literal["pre", "post"]
    unknown_id: int | None = None
    vector_width: int | None = None

    def transform(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with ``features``."""
        encoded_df = encode_sequences(
            documents, "words", self.vocabulary, "features", self.unknown_id
        ).drop("words")
        sequences_df = encoded_df.withColumn(
            "features", truncate_array(col("features"), self.length, self.truncating)
        )
        if self.vector_width is None:
            return sequences_df
        embeddings_df = self.vocabulary.dropna(subset="vector").select(
            col("word_id").cast("int"), "vector"
        )
        pooled_df = pool_embeddings(
            sequences_df, "features", embeddings_df, self.vector_width
        )
        return pooled_df.withColumn("features", col("sum_vector")).drop(
            "matched", "sum_vector"
        )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model bundled with its text encoder."""

    encoder: TextEncoder
    model: Model | BagOfWords

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with the model's ``output``."""
        return self.model.predict(self.encoder.transform(documents)).drop("features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the artifacts to a new subfolder and the manifest last, so a failed save cannot corrupt an earlier one."""
        artifacts_dir, settings = storage.unique_name("parts"), dict(vars(self.encoder))
        settings.pop("vocabulary").write.parquet(
            storage.join(folder, artifacts_dir, "vocabulary")
        )
        self.model.save(spark, storage.join(folder, artifacts_dir))
        manifest = {
            "kind": get_model_kind(self.model, TEXT_MODEL_KINDS),
            "parts": artifacts_dir,
            "settings": settings,
        }
        storage.write_json(spark, storage.join(folder, MANIFEST_FILE), manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TextClassifier":
        """Load a classifier from the self-contained folder written by :meth:`save`."""
        manifest = storage.read_json(spark, storage.join(folder, MANIFEST_FILE))
        artifacts_path = storage.join(folder, manifest["parts"])
        encoder = TextEncoder(
            spark.read.parquet(storage.join(artifacts_path, "vocabulary")),
            **manifest["settings"]
        )
        return cls(
            encoder, TEXT_MODEL_KINDS[manifest["kind"]].load(spark, artifacts_path)
        )


def fit_text_classifier(
    df: DataFrame,
    key: str,
    vocab_size: int,
    penalty: float = 0.1,
    tolerance: float = TOLERANCE,
) -> BagOfWords:
    """Fit logistic regression on the presence of each id below ``vocab_size`` in ``features``, keeping vectors sparse."""
    sharded_df, _ = pin(df.select(key, "features", "label"), key)
    sequences_df = sharded_df.select(
        col("features").cast("array<string>").alias("ids"), "label"
    )
    vocabulary = [str(word_id) for word_id in range(vocab_size)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="ids", outputCol="features", binary=True
    )
    with storage.cached(vectorizer.transform(sequences_df).drop("ids")) as train_df:
        model = fit_logistic_to_convergence(train_df, tolerance, regParam=penalty)
    return BagOfWords(
        model.coefficients.toArray().tolist(), finite_intercepts(model)[0]
    )
