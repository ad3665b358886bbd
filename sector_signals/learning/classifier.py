"""Logistic regression on hashed token features, shared by the headline and closure risk models."""

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, col, element_at, lit

from sector_signals.functions.literals import string_array_literal
from sector_signals.scaling.bounded import collect_bounded
from sector_signals.sources.files import HadoopFiles
from sector_signals.sources.scratch import materialize
from sector_signals.tuning import get_tuning_value

# Tokens are hashed into this many features, so a model's size does not grow with the training data.
NUM_FEATURES = 1 << 15
MAX_ITERATIONS = 20

_MODEL_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Classifier:
    """Predicts a string ``label`` from the ``tokens`` array. If ``model`` is None, it predicts a constant label."""

    labels: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, train_df: DataFrame, fallback: str | None, penalty: float = 1.0
    ) -> "Classifier":
        """Fit with an L2 ``penalty`` divided by the row count. With no training rows, always predict ``fallback``."""
        train_df = materialize(
            train_df.select("label", "tokens"),
            get_tuning_value(train_df.sparkSession, "examplesPerTask"),
        )
        label_counts = dict(
            collect_bounded(train_df.groupBy("label").count(), "labels")
        )
        labels = sorted(label_counts)
        num_examples = sum(label_counts.values())
        if len(labels) < 2:
            return cls(labels or [fallback], None)
        estimator = LogisticRegression(
            featuresCol="_features",
            labelCol="_index",
            probabilityCol="_chances",
            predictionCol="",
            rawPredictionCol="",
            maxIter=MAX_ITERATIONS,
            regParam=penalty / num_examples,
            standardization=False,
        )
        label_index = array_position(string_array_literal(labels), col("label")) - 1
        return cls(
            labels,
            estimator.fit(_with_features(train_df).withColumn("_index", label_index)),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load the most recently saved classifier from ``folder``."""
        metadata = json.loads(
            HadoopFiles(spark).read(f"{folder}/{_MODEL_METADATA_FILE}")
        )
        return cls(
            metadata["labels"],
            metadata["model"]
            and LogisticRegressionModel.load(f"{folder}/{metadata['model']}"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new subdirectory, and only then update the metadata file that ``load`` reads."""
        model_name = self.model and f"model-{uuid.uuid4().hex}"
        if self.model:
            self.model.save(f"{folder}/{model_name}")
        HadoopFiles(spark).replace(
            f"{folder}/{_MODEL_METADATA_FILE}",
            json.dumps({"labels": self.labels, "model": model_name}),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the class probabilities (``chances``), the ``predicted`` label and its probability (``confidence``)."""
        if self.model is None:
            scored = df.withColumn("chances", array(lit(1.0)))
        else:
            scored = self.model.transform(_with_features(df))
            scored = scored.select(
                *df.columns, vector_to_array(col("_chances")).alias("chances")
            )
        max_probability = array_max("chances")
        predicted = element_at(
            string_array_literal(self.labels),
            array_position("chances", max_probability).cast("int"),
        )
        return scored.withColumns(
            {"predicted": predicted, "confidence": max_probability}
        )

    def chance_of(self, label: str) -> Column:
        """Return a column expression for the probability of ``label`` in the output of ``score``."""
        return (
            col("chances")[self.labels.index(label)]
            if label in self.labels
            else lit(0.0)
        )


def train_and_reload(
    train_df: DataFrame, folder: str, fallback: str | None, penalty: float = 1.0
) -> Classifier:
    """Train, save and reload a classifier, so that evaluation uses the same artifact as deployment."""
    Classifier.train(train_df, fallback, penalty).save(train_df.sparkSession, folder)
    return Classifier.load(train_df.sparkSession, folder)


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="_features", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)
