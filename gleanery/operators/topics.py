"""Suggest topic sets for unlabelled records with a text classifier trained on labelled records.

The model is multinomial naive Bayes over hashed words. Training is one pre-aggregated pass and
scoring needs no shuffle. Feature hashing keeps the model size independent of the vocabulary.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.catalog import DESCRIPTIVE_ELEMENTS
from gleanery.operators.versions import live_dublin_core
from gleanery.schema import ITEM_KEY

DEFAULT_FEATURES = 2**16


def topic_examples(feed: DataFrame, prefix: str) -> DataFrame:
    """Tokenize live Dublin Core records into `words` and label them with `known_set`.

    `known_set` is null unless the record has exactly one set starting with `prefix`.
    """
    topics = F.array_distinct(F.filter("setspec", lambda name: name.startswith(prefix)))
    text = F.lower(F.concat_ws(" ", *(f"dc.{name}" for name in DESCRIPTIVE_ELEMENTS)))
    return live_dublin_core(feed, DESCRIPTIVE_ELEMENTS).select(
        *ITEM_KEY,
        "datestamp",
        F.when(F.array_size(topics) == 1, topics[0]).alias("known_set"),
        F.split(text, r"[\s\p{Punct}]+").alias("words"),
    )


@dataclass(frozen=True)
class TopicModel:
    """A trained classifier; `stages` is None if there were no labelled examples."""

    stages: PipelineModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int = DEFAULT_FEATURES
    ) -> "TopicModel":
        """Train on the rows of `topic_examples` that have a `known_set`.

        Words are hashed into `n_features` buckets, regardless of the number of topics. On each
        executor, the model uses 8 bytes per topic and bucket (0.5 MB per topic by default).
        """
        labelled = examples.filter(F.col("known_set").isNotNull())
        distinct_labels = labelled.select("known_set").distinct().orderBy("known_set")
        labels = [row.known_set for row in distinct_labels.collect()]
        if not labels:
            return cls(None)
        indexed = StringIndexerModel.from_labels(
            labels, "known_set", "label"
        ).transform(labelled)
        stages = [
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=n_features,
                binary=True,
            ),
            NaiveBayes(smoothing=0.5),
            IndexToString(
                inputCol="prediction", outputCol="suggested_set", labels=labels
            ),
        ]
        return cls(Pipeline(stages=stages).fit(indexed))

    def suggest(self, examples: DataFrame) -> DataFrame:
        """Add the predicted `suggested_set` and its probability, `confidence`, to `examples`.

        Predictions use only `words`. Returns no rows if the model had no training data.
        """
        if self.stages is None:
            return examples.selectExpr(
                "*", "'' AS suggested_set", "0D AS confidence"
            ).limit(0)
        confidence = F.array_max(vector_to_array(F.col("probability"))).alias(
            "confidence"
        )
        predictions = self.stages.transform(examples)
        return predictions.select(*examples.columns, "suggested_set", confidence)
