"""Generate clean synthetic sources, deterministic for a given seed regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.draws import DeterministicRandom
from rxveil.operators.ordering import NumberedTable, number_rows
from rxveil.privacy.safe_layer import get_distinct_member_ids
from rxveil.schemas import MONEY

DEFAULT_SEED = 42
CLAIMS_PER_MEMBER = 4
ROWS_PER_TASK = 2_000_000

# Fictitious names, so that generated rows cannot be mistaken for real people or businesses.
NAME_STEMS = (
    "Bram",
    "Corv",
    "Dail",
    "Emb",
    "Farn",
    "Gald",
    "Hesp",
    "Ivr",
    "Junn",
    "Korr",
    "Lorv",
)
GIVEN_ENDINGS = ("a", "el", "ia", "o", "ys")
FAMILY_ENDINGS = ("beck", "ington", "mont", "quist", "stead", "wold")
COUNTIES = ("Alder", "Birch", "Cedar", "Damson", "Elder", "Fir", "Ginkgo", "Hazel")
STATES = ("XA", "XB", "XC", "XD", "XE", "XF", "XG", "XH")
PHARMACIES = (
    "Brisk Rx",
    "Dosewell",
    "Mortar & Co",
    "Night Owl Drug",
    "Pillpost",
    "Tonic Corner",
)

# Distributions of the generated data: category weights and ranges for uniform sampling.
AGE_WEIGHTS = {"18-34": 18, "35-44": 20, "45-54": 22, "55-64": 20, "65+": 20}
CONDITION_WEIGHTS = {
    "None": 35,
    "Diabetes": 18,
    "Hypertension": 18,
    "COPD": 7,
    "Heart Failure": 7,
    "Depression": 10,
    "CKD": 5,
}
RISK_THOUSANDTHS = (50, 980)
DUBIOUS_SSNS = ("000-00-0000", "123", "INVALID", "999-99-9999")
DUBIOUS_SSN_PERCENT = 4
PLANS = (
    ("P100", "Gold PPO", "PPO"),
    ("P200", "Silver HMO", "HMO"),
    ("P300", "Care EPO", "EPO"),
    ("P400", "Medicare Advantage Plus", "MA"),
)
FIRST_EFFECTIVE_DATE = "2025-01-01"
EFFECTIVE_DAYS = (0, 420)
TERMINATED_PERCENT, COVERED_DAYS = 16, (30, 360)
FIRST_CLAIM_DATE = "2025-07-01"
CLAIM_DAYS = (0, 350)
BASE_CENTS = (1800, 26000)
STATUS_WEIGHTS = {"Paid": 88, "Rejected": 8, "Reversed": 4}
# Drug class -> (sampling weight, multiplier for the base amount).
DRUG_CLASSES = {
    "Diabetes": (24, "1.0"),
    "Cardiology": (20, "1.2"),
    "Oncology": (8, "8.5"),
    "Specialty": (16, "6.0"),
    "Respiratory": (14, "1.8"),
    "Behavioral Health": (18, "1.1"),
}


def generate_numbered_rows(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``row_no`` from 1 to ``count``, scaling the number of partitions with ``count``."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK
    )
    return spark.range(
        1, count + 1, numPartitions=max(1, min(target_partitions, count // 1000))
    ).toDF("row_no")


def generate_members(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate members with ids starting at M00001, fake contact details and weighted attributes."""
    rng = DeterministicRandom(seed, "row_no")

    def generate_name(label: str, endings: tuple[str, ...]) -> Column:
        return F.concat(
            rng.choice(label, NAME_STEMS), rng.choice(f"{label} ending", endings)
        )

    def generate_digit_groups(label: str, *lengths: int) -> list[Column]:
        return [rng.integer(f"{label} {n}", 10 ** (n - 1), 10**n - 1) for n in lengths]

    name_parts = [
        generate_name("given name", GIVEN_ENDINGS),
        generate_name("family name", FAMILY_ENDINGS),
    ]
    # No real SSN starts with a 9.
    ssn = F.concat_ws(
        "-", rng.integer("ssn area", 900, 998), *generate_digit_groups("ssn", 2, 4)
    )
    use_invalid_ssn = rng.chance("dubious", DUBIOUS_SSN_PERCENT)
    return generate_numbered_rows(spark, count).select(
        "row_no",
        F.format_string("M%05d", "row_no").alias("member_id"),
        F.concat_ws(" ", *name_parts).alias("member_name"),
        F.concat(
            F.lower(F.concat_ws(".", *name_parts)), "row_no", F.lit("@example.com")
        ).alias("email"),
        F.concat_ws("-", F.lit("555"), *generate_digit_groups("phone", 3, 4)).alias(
            "phone"
        ),
        F.when(use_invalid_ssn, rng.choice("ssn", DUBIOUS_SSNS))
        .otherwise(ssn)
        .alias("ssn"),
        rng.weighted("age_group", AGE_WEIGHTS).alias("age_group"),
        rng.choice("county", COUNTIES).alias("county"),
        rng.choice("state", STATES).alias("state"),
        F.format_string("0.%03d", rng.integer("risk", *RISK_THOUSANDTHS)).alias(
            "risk_score"
        ),
        rng.weighted("condition", CONDITION_WEIGHTS).alias("chronic_condition"),
    )


def build_roster(members: DataFrame) -> NumberedTable:
    """Return the distinct non-empty member ids, numbered in sorted order as ``member_no``."""
    return number_rows(
        get_distinct_member_ids(members).where("member_id != ''"),
        ["member_id"],
        "member_no",
    )


def generate_enrollment(ids: NumberedTable, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one enrollment per member in ``ids``, as returned by ``build_roster``."""
    rng = DeterministicRandom(seed, "member_id")
    start_date = rng.day_after(
        "start", F.lit(FIRST_EFFECTIVE_DATE).cast("date"), *EFFECTIVE_DAYS
    )
    end_date = rng.day_after("end", start_date, *COVERED_DAYS)
    is_terminated = rng.chance("terminated", TERMINATED_PERCENT)
    plan_id, plan_name, plan_type = (
        rng.choice("plan", values) for values in zip(*PLANS)
    )
    return ids.rows.select(
        F.col("member_no").alias("row_no"),
        F.format_string("E%06d", "member_no").alias("enrollment_id"),
        "member_id",
        plan_id.alias("plan_id"),
        plan_name.alias("plan_name"),
        plan_type.alias("plan_type"),
        F.when(is_terminated, "Terminated").otherwise("Active").alias("status"),
        start_date.cast("string").alias("effective_date"),
        F.when(is_terminated, end_date.cast("string"))
        .otherwise("")
        .alias("termination_date"),
    )


def generate_claims(
    ids: NumberedTable, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate claims for members sampled uniformly from ``ids``, scaling amounts by drug class."""
    rng = DeterministicRandom(seed, "row_no")
    weights = {name: weight for name, (weight, _) in DRUG_CLASSES.items()}
    drug_class = F.col("drug_class")
    cost_multiplier = F.coalesce(
        *[
            F.when(drug_class == name, Decimal(scale))
            for name, (_, scale) in DRUG_CLASSES.items()
        ]
    )
    amount = (
        rng.integer("amount", *BASE_CENTS).cast("int")
        * cost_multiplier
        * Decimal("0.01")
    )
    claim_date = rng.day_after("day", F.lit(FIRST_CLAIM_DATE).cast("date"), *CLAIM_DAYS)
    return (
        generate_numbered_rows(ids.rows.sparkSession, count)
        .withColumn("member_no", rng.integer("member", 1, max(ids.size, 1)))
        .join(ids.rows, "member_no")
        .withColumn("drug_class", rng.weighted("drug_class", weights))
        .select(
            "row_no",
            F.format_string("C%07d", "row_no").alias("claim_id"),
            "member_id",
            drug_class,
            rng.choice("pharmacy", PHARMACIES).alias("pharmacy_name"),
            claim_date.cast("string").alias("claim_date"),
            amount.cast(MONEY).cast("string").alias("paid_amount"),
            rng.weighted("status", STATUS_WEIGHTS).alias("claim_status"),
        )
    )
