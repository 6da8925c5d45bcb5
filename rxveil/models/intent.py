"""Intent classification trained on labelled questions, as an alternative to keyword routing."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import normalize_text
from rxveil.models.features import TRAIN, train_test_split
from rxveil.session import get_shuffle_partitions
from rxveil.sources.scratch import checkpoint

NUM_FEATURES = 2**15
NGRAM_LENGTH = 5
SMOOTHING = 0.1


def predict_intents(questions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``split``, ``predicted_intent`` and model ``confidence`` for each question.

    Naive Bayes over character n-grams is robust to typos and trains in a single pass.
    One in five labelled questions is held out as 'test' and does not affect the model.
    """
    split = F.when(
        F.col("reviewed_intent") != "", train_test_split("question_id")
    ).otherwise("unlabelled")
    # Compressed text yields too few scan tasks. A shuffle join reuses this partitioning.
    repartitioned = questions.repartition(
        get_shuffle_partitions(questions.sparkSession), "question_id"
    )
    df = checkpoint(
        repartitioned.join(labels, "question_id", "left").select(
            "question_id", "question", "reviewed_intent", split.alias("split")
        )
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    examples = hasher.transform(df.withColumn("grams", _char_ngrams("question")))
    train = examples.where(F.col("split") == TRAIN)

    intent = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if not train.isEmpty():
        indexer = StringIndexer(
            inputCol="reviewed_intent", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train)
        examples = (
            NaiveBayes(smoothing=SMOOTHING)
            .fit(indexer.transform(train))
            .transform(examples)
        )
        intent = F.lit(indexer.labels)[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array("probability"))
    return examples.select(
        "question_id",
        "split",
        intent.alias("predicted_intent"),
        confidence.alias("confidence"),
    )


def _char_ngrams(text_col: str) -> Column:
    """Extract overlapping character n-grams, mapping digits to 0 so ids of one format match."""
    normalized = F.translate(normalize_text(text_col), "123456789", "0" * 9)
    padded = F.concat(F.lit(" "), normalized, F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."), 1)
