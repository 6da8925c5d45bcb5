"""Member-level models: risk score imputation, high-cost prediction and segmentation."""

from decimal import Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.spend import with_member_spend
from rxveil.functions.amounts import or_zero
from rxveil.functions.masking import TokenKey
from rxveil.functions.parsing import coerce_number
from rxveil.functions.risk import parse_risk_score
from rxveil.models.features import (
    TRAIN,
    train_test_split,
    log_scale,
    assemble_features,
    target_encode,
)
from rxveil.privacy.safe_layer import (
    deduplicate_members,
    identified,
    build_member_profiles,
    filter_parseable_claims,
    with_member_token,
)
from rxveil.schemas import SCORE
from rxveil.session import map_concurrently
from rxveil.sources.scratch import checkpoint

CATEGORICAL_COLUMNS = ("age_group", "chronic_condition")
HIGH_COST_THRESHOLD = Decimal("2000.00")
RIDGE_PENALTY = 0.001
LOGISTIC_PENALTY, NEWTON_STEPS = 0.01, 7
# Digits beyond this precision vary with the order in which partial sums are merged.
DECIMAL_PLACES = 6
NUM_SEGMENTS = 5
# K-means converges to a local optimum, so fit with several seeds and keep the best model.
SEGMENT_SEEDS = (1, 2, 3)


def impute_risk_scores(
    members: DataFrame, claims: DataFrame, key: TokenKey
) -> DataFrame:
    """Predict every member's risk score from age, condition and claims using ridge regression.

    Members without a valid score get the split 'missing'; one in five of the rest is held out.
    """
    score = coerce_number("risk_score", SCORE)
    reported_score = F.when(score.between(0, 1), score)
    split = F.when(reported_score.isNull(), "missing").otherwise(
        train_test_split("row_no")
    )
    columns = ["row_no", "member_token", "split", "reported_score"]
    df = checkpoint(
        with_member_spend(
            with_member_token(deduplicate_members(identified(members)), key), claims
        )
        .withColumns({"reported_score": reported_score, "split": split})
        .select(*columns, *CATEGORICAL_COLUMNS, "claim_count", "total_spend")
    )
    is_train = F.col("split") == TRAIN
    predicted_score = F.lit(None).cast("double")
    if not df.where(is_train).isEmpty():
        usage_features = [
            log_scale("claim_count"),
            log_scale("total_spend"),
            F.col("claim_count") == 0,
        ]
        df = target_encode(df, CATEGORICAL_COLUMNS, "reported_score")
        df = assemble_features(df, [*usage_features, *map(F.col, CATEGORICAL_COLUMNS)])
        ridge = LinearRegression(
            labelCol="reported_score", regParam=RIDGE_PENALTY, solver="normal"
        )
        df = ridge.fit(df.where(is_train)).transform(df)
        predicted_score = F.round(
            _clip_to_unit_interval(F.col("prediction")), DECIMAL_PLACES
        )
    return df.select(*columns, predicted_score.alias("predicted_score"))


def predict_high_cost(
    members: DataFrame,
    claims: DataFrame,
    key: TokenKey,
    year: int,
    threshold: Decimal = HIGH_COST_THRESHOLD,
) -> DataFrame:
    """Predict each member's probability of spending at least ``threshold`` in ``year``.

    To avoid leakage, the logistic regression's features use only claims that were both filled
    and received before January 1 of that year. One in five members is held out.
    """
    amount = F.col("paid_amount")
    fill_date = F.col("claim_date")
    is_known = (F.year(fill_date) < year) & (F.year("received_at") < year)
    is_recent = is_known & (F.year(fill_date) == year - 1) & (F.quarter(fill_date) == 4)
    history_aggs = {
        "claims": F.count_if(is_known),
        "spend": F.sum(F.when(is_known, amount)),
        "largest": F.max(F.when(is_known, amount)),
        "recent_claims": F.count_if(is_recent),
        "recent_spend": F.sum(F.when(is_recent, amount)),
    }
    per_member = (
        filter_parseable_claims(claims)
        .groupBy("member_id")
        .agg(
            F.sum(F.when(F.year(fill_date) == year, amount)).alias("outcome"),
            *[agg.alias(name) for name, agg in history_aggs.items()],
        )
    )
    df = checkpoint(
        with_member_token(deduplicate_members(identified(members)), key)
        .join(per_member, "member_id", "left")
        .select(
            "row_no",
            "member_token",
            train_test_split("row_no").alias("split"),
            (or_zero("outcome") >= threshold).alias("high_cost"),
            _clip_to_unit_interval(parse_risk_score("risk_score")).alias("risk"),
            *CATEGORICAL_COLUMNS,
            *history_aggs,
        )
        .withColumn("label", F.col("high_cost").cast("double"))
    )
    is_train = F.col("split") == TRAIN
    (base_rate,) = df.where(is_train).agg(F.avg("label")).first()
    probability = F.lit(0.5 if base_rate is None else base_rate)
    if base_rate not in (None, 0, 1):
        usage_features = [*map(log_scale, history_aggs), or_zero("claims") == 0]
        risk_features = [F.col("risk"), F.col("risk") == 0]
        log_odds = [
            F.log(F.col(name) / (1 - F.col(name))) for name in CATEGORICAL_COLUMNS
        ]
        df = target_encode(df, CATEGORICAL_COLUMNS, "label")
        df = assemble_features(df, [*usage_features, *risk_features, *log_odds])
        # With so few features, Newton's method needs far fewer passes than gradient descent.
        logistic = GeneralizedLinearRegression(
            family="binomial", regParam=LOGISTIC_PENALTY, maxIter=NEWTON_STEPS
        )
        df = logistic.fit(df.where(is_train)).transform(df)
        probability = F.round("prediction", DECIMAL_PLACES)
    return df.select(
        "row_no", "member_token", "split", "high_cost", probability.alias("probability")
    )


def segment_members(
    members: DataFrame,
    claims: DataFrame,
    key: TokenKey,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster members by standardised risk, claim count and spend, numbered by ascending spend."""
    columns = ["row_no", "member_token", "risk_score", "claim_count", "total_spend"]
    profiles = with_member_token(build_member_profiles(members), key)
    df = checkpoint(with_member_spend(profiles, claims).select(*columns))
    features = [
        F.col("risk_score").cast("double"),
        log_scale("claim_count"),
        log_scale("total_spend"),
    ]
    stats = df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumn("segment", F.lit(0))

    scaled = assemble_features(
        df,
        [
            (feature - mean) / (stddev or 1.0)
            for feature, (mean, stddev) in zip(features, stats)
        ],
    )
    models = map_concurrently(
        df.sparkSession,
        lambda seed: KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(
            scaled
        ),
        SEGMENT_SEEDS,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment = F.lit([sorted(centroids).index(centroid) for centroid in centroids])[
        F.col("prediction")
    ]
    return best_model.transform(scaled).select(*columns, segment.alias("segment"))


def _clip_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value.cast("double"), F.lit(0.0)), F.lit(1.0))
