"""Feature preparation shared by the models."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import or_zero
from rxveil.functions.text import ColumnOrName
from rxveil.operators.joins import lookup_join
from rxveil.schemas import SCORE
from rxveil.sources.scratch import checkpoint, stage_as_parquet

TRAIN, TEST = "train", "test"
HOLD_OUT_EVERY = 5
NUM_FOLDS = 10
# Target encoding smoothing: the weight of the global mean in each category's mean, in rows.
PRIOR_ROWS = 3


def train_test_split(id_col: str) -> Column:
    """Return a deterministic split: 'test' for every fifth id and 'train' for the rest."""
    return F.when(F.col(id_col) % HOLD_OUT_EVERY == 0, TEST).otherwise(TRAIN)


def log_scale(value: ColumnOrName) -> Column:
    """Return ln(1 + value) to compress long-tailed counts and spend. Nulls and negatives map to 0."""
    return F.log1p(F.greatest(or_zero(value).cast("double"), F.lit(0.0)))


def target_encode(
    df: DataFrame, categorical_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Replace each categorical value with its smoothed mean label over the training rows.

    There is no cardinality limit, and rare values shrink towards the global mean. Training rows
    use out-of-fold means to prevent target leakage.
    """
    is_train = F.col("split") == TRAIN
    (global_mean,) = (
        df.where(is_train)
        .agg(F.avg(F.col(label_col).cast(SCORE)).cast("double"))
        .first()
    )
    fold = F.when(is_train, F.pmod(F.hash("row_no"), F.lit(NUM_FOLDS))).otherwise(
        NUM_FOLDS
    )

    def out_of_fold_mean(held_out_fold: int) -> Column:
        # Summing decimals keeps the result independent of row order.
        labels = F.when(fold != held_out_fold, F.col(label_col).cast(SCORE))
        total = or_zero(F.sum(labels)).cast("double") + PRIOR_ROWS * global_mean
        return total / (F.count(labels) + PRIOR_ROWS)

    encoded = df
    for name in categorical_cols:
        fold_means = F.array(*map(out_of_fold_mean, range(NUM_FOLDS + 1))).alias(
            "_means"
        )
        means = df.where(is_train).groupBy(name).agg(fold_means)
        joined = lookup_join(
            encoded, stage_as_parquet(means, "means"), name, "left", sample_from=df
        )
        mean = F.coalesce(F.col("_means")[fold], F.lit(global_mean))
        encoded = joined.withColumn(name, mean).drop("_means")
    return checkpoint(encoded)


def assemble_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML estimators."""
    feature_cols = {
        f"_feature_{index}": feature for index, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols)).drop(*feature_cols)
