"""Monthly spend forecasts per drug class, fitted in a single aggregation over all classes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.amounts import money_total, or_zero, ratio
from rxveil.functions.months import month_label, month_number, month_start
from rxveil.privacy.safe_layer import get_distinct_member_ids, get_valid_claims
from rxveil.sources.scratch import checkpoint, stage_as_parquet

# Half-life of the exponential decay applied to the weights of historical months.
HALF_LIFE_MONTHS = 24.0
# Minimum effective number of months needed to estimate a class-specific trend.
MIN_TREND_MONTHS = 6
# Prior standard deviation of a class's true monthly growth around the pooled growth rate.
GROWTH_SPREAD = 0.005
# Cap each month at this multiple of the class's upper quartile, so that a mistyped amount
# or a large batch of resubmitted rows does not distort the forecast.
SPIKE_FACTOR = 2
AMOUNT_COLUMNS = ("spend", "per_day")


def forecast_class_spend(
    claims: DataFrame,
    members: DataFrame,
    first_month: date,
    months: int = 3,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Return forecast and actual spend per forecast month for each class with prior claims.

    Level and growth come from a weighted least-squares fit to each class's monthly history of
    spend per day, starting at its first claim and with missing months filled with 0. Months are
    weighted by claim volume across all classes, halved every ``half_life`` months back. The empty
    decades that follow a mistyped year therefore carry no weight for any class.

    Classes with a few large claims have noisy trends, so growth is a credibility-weighted blend
    of the class-specific and pooled rates. Claims dated on or after ``first_month`` do not
    affect the forecast.
    """
    origin = month_number(F.lit(first_month))
    offset = F.col("offset")
    monthly = (
        get_valid_claims(claims, get_distinct_member_ids(members))
        .groupBy("drug_class", (month_number("claim_date") - origin).alias("offset"))
        .agg(F.sum("paid_amount").alias("spend"), F.count("*").alias("claims"))
        .withColumn(
            "per_day", F.col("spend").cast("double") / _days_in_month(origin + offset)
        )
    )
    monthly = stage_as_parquet(monthly, "months")
    filled = _fill_missing_months(_clip_spikes(monthly))
    weighted = filled.join(_month_weights(monthly, half_life), "offset", "left")
    trends = checkpoint(_fit_linear_trends(weighted, months))

    credibility = F.col("credibility")
    class_growth = F.col("growth")
    # Sum as decimals so the result does not depend on the order of the classes.
    weighted_sum, total_weight = (
        F.sum(c.cast("decimal(38,18)"))
        for c in (credibility * class_growth, credibility)
    )
    pooled_growth = trends.agg(or_zero(ratio(weighted_sum, total_weight))).scalar()
    growth = credibility * class_growth + (1 - credibility) * pooled_growth
    per_day = F.col("level") * (1 + growth * (offset - F.col("centre")))
    forecast = F.when(F.col("level") > 0, per_day * _days_in_month(origin + offset))
    return trends.select(
        "*", F.posexplode("actuals").alias("offset", "actual_spend")
    ).select(
        "drug_class",
        month_label(origin + offset).alias("claim_month"),
        "actual_spend",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_spend"),
    )


def _is_historical() -> Column:
    return F.col("offset") < 0


def _clip_spikes(monthly: DataFrame) -> DataFrame:
    upper_quartile = F.percentile(F.when(_is_historical(), F.abs("per_day")), 0.75)
    limit = SPIKE_FACTOR * upper_quartile.over(Window.partitionBy("drug_class"))
    return monthly.withColumn("per_day", F.greatest(F.least("per_day", limit), -limit))


def _fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Zero-fill gaps between a class's claims and the historical months after its last claim."""
    offset = F.col("offset")
    next_offset = F.lead(offset).over(Window.partitionBy("drug_class").orderBy(offset))
    fill_end = F.greatest(offset, F.least(next_offset - 1, F.lit(-1)))
    amounts = {
        name: or_zero(F.when(F.col("month") == offset, F.col(name)))
        for name in AMOUNT_COLUMNS
    }
    return (
        monthly.withColumn("last", fill_end)
        .withColumn("month", F.explode(F.sequence(offset, "last")))
        .withColumns({**amounts, "offset": F.col("month")})
    )


def _month_weights(monthly: DataFrame, half_life: float) -> DataFrame:
    history = monthly.where(_is_historical())
    age = history.agg(F.max("offset")).scalar() - F.col("offset")
    volumes = history.groupBy("offset").agg(F.sum("claims").alias("claims"))
    return volumes.select(
        "offset", (F.col("claims") * F.pow(2, -age / half_life)).alias("weight")
    )


def _fit_linear_trends(monthly: DataFrame, months: int) -> DataFrame:
    """Fit a weighted least-squares trend for each class with historical claims."""
    x = F.col("offset").cast("double")
    y = F.col("per_day")
    w = F.col("weight")
    moments = {"centre": x, "level": y, "xx": x * x, "xy": x * y, "yy": y * y}
    actuals = [
        money_total(F.when(F.col("offset") == offset, F.col("spend")))
        for offset in range(months)
    ]
    n, level, centre, slope = map(F.col, ("n", "level", "centre", "slope"))
    x_variance = F.col("xx") - centre**2
    residual_variance = F.greatest(
        F.col("yy") - level**2 - x_variance * slope**2, F.lit(0.0)
    )
    growth_variance = F.try_divide(residual_variance, (n - 2) * x_variance * level**2)
    has_trend = (F.round(n) >= MIN_TREND_MONTHS) & (level > 0)
    return (
        monthly.groupBy("drug_class")
        .agg(
            # Effective sample size: the equivalent number of equally weighted months.
            (F.sum(w) ** 2 / F.sum(w * w)).alias("n"),
            *[
                (F.sum(w * value) / F.sum(w)).alias(name)
                for name, value in moments.items()
            ],
            F.array(*actuals).alias("actuals"),
        )
        .where(n.isNotNull())
        .withColumn("slope", F.try_divide(F.col("xy") - centre * level, x_variance))
        .withColumn("growth", or_zero(F.when(has_trend, slope / level)))
        .withColumn(
            "credibility",
            or_zero(F.when(has_trend, 1 / (1 + growth_variance / GROWTH_SPREAD**2))),
        )
    )


def _days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month_start(month)))
