"""Deterministic random values derived only from a seed, a label and the row key.

Unlike ``rand(seed)``, they are stable across repartitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, as_column


@dataclass(frozen=True)
class DeterministicRandom:
    """Random value generator for the row identified by ``key``. Labels give independent values."""

    seed: int
    key: ColumnOrName

    def integer(self, label: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from ``low`` to ``high`` inclusive."""
        hash_value = F.xxhash64(F.lit(f"{self.seed}:{label}"), self.key)
        return F.pmod(hash_value, F.lit(high - low + 1)) + low

    def chance(self, label: str, percent: int) -> Column:
        """Return true with probability ``percent / 100``."""
        return self.integer(label, 1, 100) <= percent

    def choice(self, label: str, options: Sequence[str | Column]) -> Column:
        """Select one of the options uniformly at random."""
        index = self.integer(label, 0, len(options) - 1).cast("int")
        return F.get(F.array(*map(F.lit, options)), index)

    def weighted(self, label: str, weights: Mapping[str, int]) -> Column:
        """Select a key of ``weights`` with probability proportional to its weight."""
        random_value = self.integer(label, 1, sum(weights.values()))
        branches, cumulative_weight = [], 0
        for option, weight in weights.items():
            cumulative_weight += weight
            branches.append(F.when(random_value <= cumulative_weight, option))
        return F.coalesce(*branches)

    def day_after(
        self, label: str, start: Column, min_days: int, max_days: int
    ) -> Column:
        """Return a random date from ``min_days`` to ``max_days`` days after ``start``."""
        return F.date_add(start, self.integer(label, min_days, max_days).cast("int"))

    def lot(self, label: str) -> Column:
        """Return a sampling sort key: the first eight hex digits of the MD5 of 'seed:label:key'.

        Any tool can recompute it, so a sample can be verified outside Spark.
        """
        hash_input = F.concat(
            F.lit(f"{self.seed}:{label}:"), as_column(self.key).cast("string")
        )
        return F.substring(F.md5(hash_input), 1, 8)
