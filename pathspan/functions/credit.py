"""Position-based attribution model: splits a conversion's credit across the touches in its path.

A single touch gets full credit. Two touches split it in the ratio of the first and last weights.
In longer paths, the first and last get their weights and the rest split the middle weight equally.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathspan.schemas import SHARE


@dataclass(frozen=True)
class Weights:
    """Integer percentages of credit for the first touch, all middle touches and the last touch."""

    first: int = 30
    middle: int = 30
    last: int = 40

    def __post_init__(self) -> None:
        weights = (self.first, self.middle, self.last)
        if (
            not all(isinstance(w, int) and w >= 0 for w in weights)
            or sum(weights) != 100
        ):
            raise ValueError(
                f"weights must be whole percentages that total 100, not {weights}"
            )
        if self.middle == 100:
            raise ValueError(
                "a path of two touches needs a first or a last weight above 0"
            )

    def __str__(self) -> str:
        return f"{self.first}-{self.middle}-{self.last}"

    @classmethod
    def parse(cls, text: str) -> "Weights":
        """Parse weights from a string such as ``30-30-40``."""
        first, middle, last = (int(part) for part in text.split("-"))
        return cls(first, middle, last)


STANDARD_WEIGHTS = Weights()


def credit_fraction(
    path_length: Column,
    n_touches: Column,
    n_first: Column,
    n_last: Column,
    weights: Weights,
) -> tuple[Column, Column]:
    """Return the exact credit (numerator, denominator) for touches on paths of ``path_length``.

    Of the ``n_touches``, ``n_first`` are first touches and ``n_last`` are last. The numerator is
    linear in these counts, so they can describe one channel of one path or be sums over many paths.
    """
    endpoint_weight = n_first * weights.first + n_last * weights.last
    middle_length = (path_length - 2).cast("bigint")
    numerator = (
        F.when(path_length == 1, n_touches)
        .when(path_length == 2, endpoint_weight)
        .otherwise(
            endpoint_weight * middle_length
            + (n_touches - n_first - n_last) * weights.middle
        )
    )
    denominator = (
        F.when(path_length == 1, 1)
        .when(path_length == 2, weights.first + weights.last)
        .otherwise(middle_length * 100)
    )
    return numerator, denominator


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def unscaled_to_decimal(unscaled: Column, scale: int) -> Column:
    """Convert an unscaled integer to the decimal ``unscaled * 10**-scale``."""
    return unscaled.cast("decimal(13,0)") * F.expr(f"1E-{scale}BD")


def rounded_share(numerator: Column, denominator: Column, is_last: Column) -> Column:
    """Round a fraction to five decimal places: half up if ``is_last`` is 1, half down if 0."""
    dividend = numerator * (2 * 10**SHARE.scale) + denominator - 1 + is_last
    return unscaled_to_decimal(
        integer_divide(dividend, denominator * 2), SHARE.scale
    ).cast(SHARE)
