"""Tests for column functions on hand-picked values. All names and numbers are synthetic."""

import pyarrow as pa
import pytest

from rxveil.functions import amounts
from rxveil.functions.masking import TokenKey
from tests.support import evaluate_column_function

NBSP = "\N{NO-BREAK SPACE}"


def test_formatters_round_binary_value_half_to_even(spark):
    values = [0.5, 1.5, 2.5, 0.125, 0.505, 0.515, 0.005, -20.4, 1234.5, 98765432.125]

    def format_values(formatter):
        return evaluate_column_function(spark, formatter, values + [None], pa.float64())

    assert format_values(amounts.format_dollars) == [
        f"${value:,.0f}" for value in values
    ] + [None]
    assert format_values(amounts.format_money) == [
        f"${value:,.2f}" for value in values
    ] + [None]
    assert format_values(amounts.format_risk) == [
        f"{value:.2f}" for value in values
    ] + [None]


def test_token_key_validates_arguments_and_hides_salt_in_repr():
    assert "hush" not in repr(TokenKey("hush"))
    with pytest.raises(ValueError, match="salt"):
        TokenKey("")
    with pytest.raises(ValueError, match="length"):
        TokenKey("hush", 65)
