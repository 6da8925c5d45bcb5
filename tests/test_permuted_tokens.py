"""Tests for collision-free tokenization using a keyed permutation. All salts are dummy values."""

import pytest
from pyspark.sql import functions as F

from rxveil.functions.feistel import permute, unpermute
from rxveil.functions.masking import TokenKey, tokenize_id
from tests.awkward import COLLIDING_IDS
from tests.support import evaluate_column_function, compute_expected_token


def test_permutation_is_bijective_and_depends_on_salt(spark):
    permuted_df = spark.range(1 << 12).select(
        [permute(F.col("id"), 12, salt) for salt in ("a", "b")]
    )
    outputs_a, outputs_b = zip(*permuted_df.collect())
    assert sorted(outputs_a) == sorted(outputs_b) == list(range(1 << 12))
    assert (
        sum(
            len({number, a, b}) < 3
            for number, (a, b) in enumerate(zip(outputs_a, outputs_b))
        )
        < 20
    )


@pytest.mark.parametrize("bits", [2, 48, 60])
def test_permutation_is_invertible_and_stays_in_range(spark, bits):
    numbers_df = spark.range(2000).select(
        F.pmod(F.xxhash64("id"), F.lit(1 << bits)).alias("number")
    )
    permuted_df = numbers_df.withColumn("image", permute(F.col("number"), bits, "a"))
    round_trip_df = permuted_df.select("*", unpermute(permuted_df.image, bits, "a"))
    for number, permuted, restored in round_trip_df.collect():
        assert restored == number and 0 <= permuted < 1 << bits


def test_permuted_tokens_stay_unique_where_hashed_tokens_collide(spark):
    member_ids_df = spark.range(100_000).select(
        F.format_string("M%05d", "id").alias("member_id")
    )
    keys = TokenKey("pinch", 5), TokenKey("pinch", 5, id_prefix="M")
    distinct_counts = [F.count_distinct(tokenize_id("member_id", key)) for key in keys]
    hashed_count, permuted_count = member_ids_df.agg(*distinct_counts).first()
    assert hashed_count < 96_000 and permuted_count == 100_000


def test_nonconforming_ids_get_full_digest_and_blank_ids_get_null(spark):
    key = TokenKey("test-salt", id_prefix="M")
    conforming_ids = [*COLLIDING_IDS, "M7", "M07", "M" + "9" * 14]
    nonconforming_ids = ["M", "m7", " M7", "M7\n", "M-7", "M٧", "M" + "9" * 15]
    tokens = evaluate_column_function(
        spark,
        lambda column: tokenize_id(column, key),
        [*conforming_ids, *nonconforming_ids, " ", None],
    )
    assert len(set(tokens[:5])) == 5 and set(map(len, tokens[:5])) == {len("tok_") + 12}
    assert tokens[5:] == [
        *(
            compute_expected_token(member_id, length=64)
            for member_id in nonconforming_ids
        ),
        None,
        None,
    ]
    assert key.check("x") != TokenKey("test-salt").check("x")
    with pytest.raises(ValueError, match="from 2 to 15"):
        TokenKey("test-salt", 32, id_prefix="M")
