"""Context-based named entity recognition for names and diagnoses, trained on annotated texts.

A logistic regression uses the text, suffixes and capitalisation of each word and its neighbours,
so it also detects names and conditions that do not appear in the member data.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.sources.scratch import stage_as_parquet

# A word's label is the 1-based index of its entity type, or 0 if it is not an entity.
ENTITY_TYPES = ("name", "diagnosis")
MAX_TRAINING_TEXTS = 100_000
NUM_FEATURES = 1 << 16
PENALTY, STEPS = 2e-6, 40
# Below 0.5 to favour recall: missing a name is worse than redacting a harmless word.
MIN_PROBABILITY = 0.35
CONTEXT_RADIUS = 3


@dataclass(frozen=True)
class WordTagger:
    """A fitted entity tagger for texts with ``text_no``, lower-cased ``words`` and ``shapes``."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, texts: DataFrame, max_texts: int = MAX_TRAINING_TEXTS
    ) -> "WordTagger | None":
        """Train on up to ``max_texts`` texts; return None if ``labels`` has under two classes."""
        sample = stage_as_parquet(
            texts.orderBy(F.xxhash64("text_no"), "text_no").limit(max_texts), "marked"
        )
        repartitioned = sample.repartition(
            texts.sparkSession.sparkContext.defaultParallelism, "text_no"
        )
        examples = (
            _extract_context_features(repartitioned)
            .groupBy(
                "context", F.col("labels")[F.col("place")].cast("double").alias("label")
            )
            .agg(F.count("*").cast("double").alias("weight"))
        )
        examples = stage_as_parquet(examples, "contexts")
        if examples.select("label").distinct().count() < 2:
            return None
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=PENALTY,
            maxIter=STEPS,
            standardization=False,
        )
        return cls(estimator.fit(_hash_features(examples)))

    def tag(self, texts: DataFrame) -> DataFrame:
        """Return ``text_no``, ``place`` and ``kind`` for each word predicted to be an entity."""
        probs = vector_to_array("probability")
        entity_probs = F.slice("odds", 2, len(ENTITY_TYPES))
        best_label = F.array_position(entity_probs, F.array_max(entity_probs)).cast(
            "int"
        )
        return (
            self.model.transform(_hash_features(_extract_context_features(texts)))
            .select("text_no", "place", F.explode(F.array(probs)).alias("odds"))
            .where(F.col("odds")[0] <= 1 - MIN_PROBABILITY)
            .select(
                "text_no",
                "place",
                F.element_at(F.lit(list(ENTITY_TYPES)), best_label).alias("kind"),
            )
        )


def _extract_context_features(texts: DataFrame) -> DataFrame:
    """Return one row per word, with its position (``place``) and ``context`` features."""

    def get_at_offset(array_col: str, offset: int) -> Column:
        return F.coalesce(F.get(array_col, F.col("place") + offset), F.lit(""))

    def get_words(*offsets: int) -> list[Column]:
        return [get_at_offset("words", offset) for offset in offsets]

    features = [
        *[get_words(offset) for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)],
        *[get_words(*pair) for pair in ((-2, -1), (-1, 1), (1, 2))],
        *[
            [F.substring(get_at_offset("words", 0), -length, length)]
            for length in (2, 3, 4)
        ],
        *[[F.substring(get_at_offset("words", offset), -3, 3)] for offset in (-1, 1)],
        [get_at_offset("shapes", offset) for offset in (-1, 0, 1)],
        [get_at_offset("shapes", 0)],
    ]
    terms = [
        F.concat_ws(" ", F.lit(str(index)), *parts)
        for index, parts in enumerate(features)
    ]
    exploded = texts.select("*", F.posexplode("words").alias("place", "word"))
    return exploded.withColumn("context", F.array(*terms))


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="context", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hasher.transform(df)
