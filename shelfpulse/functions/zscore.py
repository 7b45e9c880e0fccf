"""The price outlier test: more than so many standard deviations from the product's median.

Its thresholds compare exactly. A baseline is therefore kept in whole numbers of cents:

* ``price_count``, the number n of prices;
* ``twice_median``, the sum of the two middle prices;
* ``scatter``, n * sum(x^2) - sum(x)^2, which is n^2 times the population variance.
"""

import bisect
import functools
import itertools
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rint,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# Tested prices may have more than two decimals. They are compared exactly up to six.
_MICROS = 1_000_000
_MICROS_PER_HALF_CENT = 5_000
_MICROS_PER_CENT = 10_000

# Only a z-score this close to the limit needs exact arithmetic.
_BORDERLINE_TOLERANCE = 1e-6


def median_price() -> Column:
    """A baseline's median in whole currency, named ``median_price``."""
    return (col("twice_median") / 200).alias("median_price")


def std_price() -> Column:
    """A baseline's population standard deviation in whole currency, named ``std_price``."""
    return try_divide(sqrt("scatter"), col("price_count") * 100).alias("std_price")


def z_score(price: Column) -> Column:
    """How many standard deviations a price lies from the baseline's median, named ``z_score``."""
    return try_divide(F.abs(price - median_price()), std_price()).alias("z_score")


def compute_baseline(histogram: Mapping[int, int]) -> tuple[int, int, int]:
    """``price_count``, ``twice_median`` and ``scatter`` of counts by price in cents, inside a task."""
    prices = sorted(histogram.items())
    n = sum(histogram.values())
    if not n:
        return 0, 0, 0
    through = list(itertools.accumulate(count for _, count in prices))
    middle = sum(
        prices[bisect.bisect_left(through, rank)][0]
        for rank in ((n + 1) // 2, n // 2 + 1)
    )
    total = sum(x * count for x, count in prices)
    squares = sum(x * x * count for x, count in prices)
    return n, middle, n * squares - total * total


@dataclass(frozen=True)
class OutlierRule:
    """A price is an outlier if its baseline is testable and its z-score exceeds ``max_z``."""

    min_count: int = 3
    min_std: float = 0.05
    max_z: float = 3.0

    @functools.cached_property
    def _min_variance(self) -> Fraction:
        """In squared cents."""
        return (Fraction(str(self.min_std)) * 100) ** 2

    @functools.cached_property
    def _reach(self) -> Fraction:
        """What turns the scatter into the largest passing (distance in millionths * n)^2."""
        return (Fraction(str(self.max_z)) * _MICROS_PER_CENT) ** 2

    def testable(self) -> Column:
        """Whether a baseline has enough prices, varying enough, to judge by; never null."""
        n = col("price_count").cast(INTEGER_DECIMAL_TYPE)
        limit = self._min_variance
        varied = col("scatter") * limit.denominator > n * n * limit.numerator
        return coalesce((n >= self.min_count) & varied, lit(False))

    def flags(self, price: Column) -> Column:
        """Whether a double price is an outlier against the baseline columns of its row; never null."""
        micros = rint(price * _MICROS)
        distance = (micros - col("twice_median") * _MICROS_PER_HALF_CENT).try_cast(
            INTEGER_DECIMAL_TYPE
        )
        scaled = try_multiply(distance, "price_count")
        squared = try_multiply(
            try_multiply(scaled, scaled), lit(self._reach.denominator)
        )
        exact = squared > try_multiply("scatter", lit(self._reach.numerator))
        excess = z_score(price) - self.max_z
        close_call = (F.abs(excess) < _BORDERLINE_TOLERANCE) & (
            micros / _MICROS == price
        )
        return (
            coalesce(when(close_call, exact), excess > 0, lit(False)) & self.testable()
        )

    def against(
        self, price_count: int, twice_median: int, scatter: int
    ) -> Callable[[float], bool]:
        """The same test as ``flags``, as a function of the price for one baseline inside a task."""
        if (
            price_count < self.min_count
            or scatter <= self._min_variance * price_count**2
        ):
            return lambda price: False
        center = twice_median * _MICROS_PER_HALF_CENT
        squared_radius = self._reach * scatter / price_count**2
        whole_radius = math.isqrt(math.floor(squared_radius))

        def is_outlier(price: float) -> bool:
            micros = round(price * _MICROS)
            if micros / _MICROS == price:
                return abs(micros - center) > whole_radius
            return (price * _MICROS - center) ** 2 > squared_radius

        return is_outlier
