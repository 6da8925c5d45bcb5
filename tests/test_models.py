"""Tests for model accuracy on held-out data and for leakage of that data into training."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxveil.models import members as models
from rxveil.models.forecast import forecast_class_spend
from rxveil.models.intent import predict_intents
from rxveil.plans.defaults import DEMO_KEY
from rxveil.sources.tables import read_sources, read_table
from tests.support import make_input_table, query_rows, get_sample_data_dir

JULY = date(2025, 7, 1)


@pytest.fixture(scope="module")
def sources(spark):
    return read_sources(spark, get_sample_data_dir("sf0.01"))


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def replace_where(df, column, condition, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def test_intent_model_learns_from_training_labels_only(spark):
    questions_df, labels_df = (
        read_table(spark, get_sample_data_dir("sf0.01"), name)
        for name in ("questions", "question_reviews")
    )
    predictions = to_sorted_pandas(predict_intents(questions_df, labels_df))
    held_out = predictions[predictions.split == "test"].merge(
        to_sorted_pandas(labels_df)
    )
    assert len(predictions) == questions_df.count()
    assert (held_out.question_id % 5 == 0).all()
    assert (held_out.predicted_intent == held_out.reviewed_intent).mean() >= 0.9
    assert predictions.confidence.between(0, 1).all()

    mixed_case_df = questions_df.withColumn(
        "question", F.translate("question", "aeiost", "AEIOST")
    )
    is_held_out = (F.col("question_id") % 5 == 0) & (F.col("reviewed_intent") != "")
    corrupted_df = replace_where(labels_df, "reviewed_intent", is_held_out, "nonsense")
    pd.testing.assert_frame_equal(
        to_sorted_pandas(predict_intents(mixed_case_df, corrupted_df)), predictions
    )


@pytest.mark.parametrize(
    ("labelled", "intent"), [([], None), ([5], None), ([1, 5], "only")]
)
def test_intent_model_handles_few_or_no_labels(spark, labelled, intent):
    questions_df = make_input_table(
        spark, "questions", [{}, {"question": "spend"}, {}, {}, {}]
    )
    rows = [
        {"question_id": question_id, "reviewed_intent": "only"}
        for question_id in labelled
    ]
    predictions_df = predict_intents(
        questions_df, make_input_table(spark, "question_reviews", rows)
    )
    expected = (intent, None if intent is None else 1.0)
    assert (
        predictions_df.select("predicted_intent", "confidence").collect()
        == [expected] * 5
    )


def test_risk_imputation_beats_mean_baseline_without_leakage(sources):
    scores = to_sorted_pandas(
        models.impute_risk_scores(sources.members, sources.pharmacy_claims, DEMO_KEY)
    )
    reported = scores.reported_score.astype(float)
    is_test = scores.split == "test"
    baseline_mae = (
        (reported[is_test] - reported[scores.split == "train"].mean()).abs().mean()
    )
    assert (reported - scores.predicted_score)[
        is_test
    ].abs().mean() <= 0.7 * baseline_mae
    assert scores.predicted_score.between(0, 1).all()
    assert (reported.isna() == (scores.split == "missing")).all()

    corrupted_df = replace_where(
        sources.members, "risk_score", F.col("row_no") % 5 == 0, "0.999"
    )
    rerun_scores = to_sorted_pandas(
        models.impute_risk_scores(corrupted_df, sources.pharmacy_claims, DEMO_KEY)
    )
    np.testing.assert_allclose(
        rerun_scores.predicted_score, scores.predicted_score, atol=1e-9
    )


def test_high_cost_model_predicts_from_prior_year_without_leakage(sources):
    members_df, _, claims_df = sources
    predictions = to_sorted_pandas(
        models.predict_high_cost(members_df, claims_df, DEMO_KEY, 2025)
    )
    high_cost_sql = """
        SELECT member_token FROM kept_claims WHERE year(claim_date) = 2025 AND member_token NOTNULL
        GROUP BY 1 HAVING sum(paid_amount) >= 2000
    """
    expected = {
        row["member_token"]
        for row in query_rows(get_sample_data_dir("sf0.01"), high_cost_sql)
    }
    assert set(predictions.member_token[predictions.high_cost]) == expected
    test_set = predictions[predictions.split == "test"]
    positive_probs = test_set.probability[test_set.high_cost].values
    negative_probs = test_set.probability[~test_set.high_cost].values
    assert (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2 >= 0.85

    held_out = query_rows(
        get_sample_data_dir("sf0.01"),
        "SELECT member_id FROM named_members WHERE row_no % 5 = 0",
    )
    is_held_out = F.col("member_id").isin([row["member_id"] for row in held_out])
    corrupted_df = replace_where(
        claims_df, "paid_amount", is_held_out & (F.year("received_at") == 2025), "9999"
    )
    rerun_predictions = to_sorted_pandas(
        models.predict_high_cost(members_df, corrupted_df, DEMO_KEY, 2025)
    )
    np.testing.assert_allclose(
        rerun_predictions.probability, predictions.probability, atol=1e-6
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    members_df, _, claims_df = read_sources(spark, get_sample_data_dir(scale))
    segments = to_sorted_pandas(models.segment_members(members_df, claims_df, DEMO_KEY))
    spend = segments.total_spend.astype(float).clip(lower=0)
    features = np.c_[
        segments.risk_score.astype(float),
        np.log1p(segments.claim_count),
        np.log1p(spend),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), segments.segment].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95


@pytest.mark.parametrize("count", [1, 3, 12])
def test_member_models_handle_few_identical_members(spark, count):
    rows = [{"member_id": f"M{n}", "risk_score": "0.25"} for n in range(count)]
    model_args = (
        make_input_table(spark, "members", rows),
        make_input_table(spark, "pharmacy_claims", []),
        DEMO_KEY,
    )
    assert (
        list(to_sorted_pandas(models.impute_risk_scores(*model_args)).predicted_score)
        == [0.25] * count
    )
    assert (
        list(to_sorted_pandas(models.predict_high_cost(*model_args, 2025)).probability)
        == [0] * count
    )
    assert (
        list(to_sorted_pandas(models.segment_members(*model_args)).segment)
        == [0] * count
    )


def test_models_return_valid_results_for_edge_case_rows(spark, awkward_dir):
    members_df, _, claims_df = read_sources(spark, awkward_dir)
    model_args = (members_df, claims_df, DEMO_KEY)
    assert (
        to_sorted_pandas(models.impute_risk_scores(*model_args))
        .predicted_score.between(0, 1)
        .all()
    )
    assert (
        to_sorted_pandas(models.predict_high_cost(*model_args, 2025))
        .probability.between(0, 1)
        .all()
    )
    assert (
        to_sorted_pandas(models.segment_members(*model_args))
        .segment.between(0, 4)
        .all()
    )
    forecasts = to_sorted_pandas(forecast_class_spend(claims_df, members_df, JULY))
    drug_classes = query_rows(
        awkward_dir,
        "SELECT DISTINCT drug_class FROM kept_claims WHERE claim_date < '2025-07-01'",
    )
    assert len(forecasts) == 3 * len(drug_classes)
    assert forecasts.forecast_spend.between(0, 1e9).all()


def test_forecast_is_accurate_without_lookahead_bias(sources):
    members_df, _, claims_df = sources
    forecasts = to_sorted_pandas(forecast_class_spend(claims_df, members_df, JULY))
    actual_spend = forecasts.actual_spend.astype(float)
    assert sorted(set(forecasts.claim_month)) == ["2025-07", "2025-08", "2025-09"]
    assert (
        actual_spend - forecasts.forecast_spend
    ).abs().sum() <= 0.25 * actual_spend.abs().sum()

    history_df = claims_df.where(F.col("claim_date").try_cast("date") < F.lit(JULY))
    history_only_forecasts = to_sorted_pandas(
        forecast_class_spend(history_df, members_df, JULY)
    )
    np.testing.assert_allclose(
        history_only_forecasts.forecast_spend, forecasts.forecast_spend
    )
    assert not history_only_forecasts.actual_spend.any()


def test_forecast_is_robust_to_single_outlier_amount(spark, sources):
    members_df, _, claims_df = sources
    base_claim = {
        "member_id": "M00000001",
        "drug_class": "Thyroid",
        "claim_date": "2025-06-02",
    }
    outlier_df = make_input_table(
        spark, "pharmacy_claims", [base_claim | {"paid_amount": "99999999"}]
    )
    baseline = to_sorted_pandas(
        forecast_class_spend(claims_df, members_df, JULY)
    ).forecast_spend
    with_outlier = to_sorted_pandas(
        forecast_class_spend(claims_df.union(outlier_df), members_df, JULY)
    ).forecast_spend
    assert (with_outlier - baseline).abs().sum() <= 0.03 * baseline.sum()


def test_forecast_preserves_strong_per_class_trends(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(640)]
    trends = {
        "rising": lambda n: 100 + n,
        "flat": lambda n: 500,
        "refunds": lambda n: -5,
    }
    base_claim = {"member_id": "M1", "received_at": datetime(2025, 1, 1)}
    rows = [
        {
            **base_claim,
            "drug_class": name,
            "claim_date": str(day),
            "paid_amount": str(trend(offset)),
        }
        for name, trend in trends.items()
        for offset, day in enumerate(days)
    ]
    members_df = make_input_table(spark, "members", [{"member_id": "M1"}])
    claims_df = make_input_table(spark, "pharmacy_claims", rows)
    for row in forecast_class_spend(claims_df, members_df, JULY).collect():
        assert row.forecast_spend == pytest.approx(
            max(float(row.actual_spend), 0), rel=0.01
        )


def test_forecast_uses_48_months_of_history_and_ignores_outlier_dates(spark):
    def get_total_forecast(oldest_amount: int, *outlier_dates: str) -> float:
        days = [f"{month // 12}-{month % 12 + 1}-15" for month in range(24258, 24306)]
        amounts = dict.fromkeys([*days, *outlier_dates], 100) | {days[0]: oldest_amount}
        rows = [
            {"claim_date": day, "paid_amount": str(paid)}
            for day, paid in amounts.items()
        ]
        input_dfs = make_input_table(spark, "pharmacy_claims", rows), make_input_table(
            spark, "members", [{}]
        )
        return to_sorted_pandas(
            forecast_class_spend(*input_dfs, JULY)
        ).forecast_spend.sum()

    baseline = get_total_forecast(100)
    assert baseline == pytest.approx(300, rel=0.02)
    assert get_total_forecast(190) < baseline - 1
    assert get_total_forecast(100, "1900-01-01") == pytest.approx(baseline)


def test_forecast_decreases_gradually_with_claim_gap_length(spark):
    rows = [
        {
            "drug_class": f"{gap_months:02d}",
            "claim_date": f"{month // 12}-{month % 12 + 1}-15",
        }
        for gap_months in range(11)
        for month in range(24282, 24306)
        if not 24303 - gap_months <= month < 24303
    ]
    claims_df = make_input_table(
        spark, "pharmacy_claims", [row | {"paid_amount": "1000"} for row in rows]
    )
    forecasts = to_sorted_pandas(
        forecast_class_spend(claims_df, make_input_table(spark, "members", [{}]), JULY)
    )
    july_spend = forecasts[forecasts.claim_month == "2025-07"].forecast_spend.to_numpy()
    assert july_spend[0] == pytest.approx(1000, rel=0.05)
    assert (
        (0.85 < july_spend[1:] / july_spend[:-1]) & (july_spend[1:] < july_spend[:-1])
    ).all()


def test_rarest_of_100_diagnoses_affects_risk_and_cost_predictions(spark):
    conditions = [f"common {n % 99}" for n in range(1980)] + ["rarest"] * 15
    severe_flags = [name == "rarest" or name.endswith("7") for name in conditions]
    member_rows = [
        {
            "member_id": f"M{n}",
            "chronic_condition": name,
            "risk_score": "0.9" if is_severe else "0.2",
        }
        for n, (name, is_severe) in enumerate(zip(conditions, severe_flags))
    ]
    high_cost_claim = {"claim_date": "2025-05-01", "paid_amount": "5000"}
    claims = [
        high_cost_claim | member
        for member, is_severe in zip(member_rows, severe_flags)
        if is_severe
    ]
    members_df = make_input_table(spark, "members", member_rows)
    empty_claims_df, claims = (
        make_input_table(spark, "pharmacy_claims", rows) for rows in ([], claims)
    )

    scores = to_sorted_pandas(
        models.impute_risk_scores(members_df, empty_claims_df, DEMO_KEY)
    )
    assert scores.predicted_score[1980:].min() > 0.7 > 0.3 > scores.predicted_score[0]
    unscored_df = members_df.withColumn("risk_score", F.lit(""))
    predictions = to_sorted_pandas(
        models.predict_high_cost(unscored_df, claims, DEMO_KEY, 2025)
    )
    assert predictions.probability[1980:].min() > 0.5 > predictions.probability[0]
