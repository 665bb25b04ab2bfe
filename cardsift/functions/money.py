"""Monetary arithmetic. Amounts are summed as whole cents in decimals, so totals are overflow-safe and deterministic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, when

# Limits cents to 26 digits, which leaves enough decimal precision to sum a trillion such amounts.
_MAX_CONVERTIBLE_AMOUNT = "1e23D"


def cents(amount: str = "amount") -> Column:
    """Convert to whole cents, rounding half away from zero. Excludes ``overflow_amount``; null if NaN or infinite."""
    bigint_cents = f"try_cast({amount} * 100 + signum({amount}) * 0.5D AS BIGINT)"
    decimal_cents = f"CAST({_clamp_amount(amount)} * 100 AS DECIMAL(28, 0))"
    return when(is_finite(amount), expr(f"coalesce({bigint_cents}, {decimal_cents})"))


def overflow_amount(amount: str = "amount") -> Column:
    """Return the part of a finite amount that is too large to convert to cents; 0 for any realistic payment."""
    return when(is_finite(amount), expr(f"{amount} - {_clamp_amount(amount)}"))


def cents_at_risk(amount: str = "amount") -> Column:
    """Return the loss in cents if the payment is fraudulent; 0 for refunds and null or non-finite amounts."""
    return greatest(cents(amount), lit(0))


def try_cast_cents(total: str) -> Column:
    """Cast a total to BIGINT for reporting. Overflow gives null for that row instead of failing the query."""
    return expr(f"try_cast({total} AS BIGINT)")


def mean_amount(total_cents: str, count: str, total_overflow: str = "0") -> Column:
    """Compute the mean with exact arithmetic, rounded half away from zero to the cent; null if ``count`` is 0."""
    abs_total = f"abs({total_cents})"
    divisor = f"nullif({count}, 0)"
    remainder = f"{abs_total} % {divisor}"
    rounded = f"double(({abs_total} - {remainder}) / {divisor}) + int(2 * ({remainder}) >= {count})"
    return expr(
        f"signum({total_cents}) * ({rounded}) / 100 + {total_overflow} / {divisor}"
    )


def is_finite(number: str) -> Column:
    """Check that the number is neither NaN nor infinite. Null input gives null."""
    return expr(f"abs({number}) < double('inf')")


def _clamp_amount(amount: str) -> str:
    return f"least(greatest({amount}, -{_MAX_CONVERTIBLE_AMOUNT}), {_MAX_CONVERTIBLE_AMOUNT})"
