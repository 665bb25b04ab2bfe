"""Feature encoders (signals) for the learned classifier. Knots and categories are fitted on training data only."""

import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from cardsift.functions.literals import sql_double, sql_text
from cardsift.operators.rows import top_n_per_group

# Risk is concentrated in the tails, so each successive knot halves the fraction of rows beyond it.
_TAIL_FRACTIONS = [0.5**exponent for exponent in range(1, 9)]
KNOT_QUANTILES = sorted(
    {*_TAIL_FRACTIONS, *(1 - fraction for fraction in _TAIL_FRACTIONS)}
)

# A value gets its own coefficient if it occurs in at least MIN_VALUE_ROWS rows and is among its feature's OWN_VALUES
# most frequent. All other values are hashed into buckets, and a bucket gets a coefficient if it meets the same minimum.
MIN_VALUE_ROWS = 5
OWN_VALUES = 250
TAIL_BUCKETS = 256
_BUCKET_SQL = f"crc32(binary({{}})) % {TAIL_BUCKETS}"


@dataclass(frozen=True)
class Curve:
    """A piecewise-linear numeric signal, constant beyond the outer knots. Missing values get their own coefficient."""

    reason: str
    feature: str
    knots: tuple[float, ...] = (0.0,)

    @property
    def observed(self) -> str:
        """The SQL expression for the signal's input value."""
        return f"nanvl(double({self.feature}), NULL)"

    def fitted(self, values: pa.Array) -> "Curve":
        """Return a copy with knots placed at quantiles of the finite training values."""
        numbers = values.to_numpy(zero_copy_only=False)
        finite = numbers[np.isfinite(numbers)]
        knots = (
            np.unique(np.quantile(finite, KNOT_QUANTILES, method="nearest")).tolist()
            if len(finite)
            else self.knots
        )
        return replace(self, knots=tuple(knots))

    def inputs(self, values: pa.Array) -> np.ndarray:
        """Encode values as a missing-value indicator followed by one 0-to-1 ramp per knot interval."""
        numbers = values.fill_null(-np.inf).to_numpy(zero_copy_only=False)
        ramps = (
            np.interp(numbers, interval, (0, 1)) for interval in pairwise(self.knots)
        )
        return np.column_stack(
            [values.is_null().to_numpy(zero_copy_only=False), *ramps]
        )

    def term(self, coefficients: Sequence[float]) -> str:
        """Return SQL for the weighted sum of ``inputs``, with one linear segment per knot interval."""
        missing_coefficient, *increments = coefficients
        cases = [f"WHEN {self.observed} IS NULL THEN {sql_double(missing_coefficient)}"]
        cases.append(f"WHEN {self.feature} < {sql_double(self.knots[0])} THEN 0")
        offset = 0.0
        for (low, high), increment in zip(
            pairwise(self.knots), increments, strict=True
        ):
            segment_sql = f"{sql_double(offset)} + {sql_double(increment / (high - low))} * ({self.feature} - {sql_double(low)})"
            cases.append(f"WHEN {self.feature} < {sql_double(high)} THEN {segment_sql}")
            offset += increment
        return f"CASE {' '.join(cases)} ELSE {sql_double(offset)} END"


@dataclass(frozen=True)
class CategoricalSignal:
    """A categorical signal. Frequent ``values`` each get a coefficient; other values share one per hash bucket."""

    reason: str
    expression: str
    values: tuple[str, ...] = ()
    buckets: tuple[int, ...] = ()

    @property
    def observed(self) -> str:
        """The SQL expression for the signal's input value."""
        return f"string({self.expression})"

    def inputs(self, values: pa.Array) -> np.ndarray:
        """One-hot encode values over the known categories, then the hash buckets. Nulls encode as all zeros."""
        index_by_category = {
            category: index for index, category in enumerate(self.values + self.buckets)
        }
        distinct_values = pc.unique(values).drop_null()
        indices = [
            index_by_category.get(value, index_by_category.get(_hash_bucket(value), -1))
            for value in distinct_values.to_pylist()
        ]
        index_per_row = np.array([*indices, -1])[
            pc.index_in(values, distinct_values).fill_null(-1).to_numpy()
        ]
        return index_per_row[:, None] == np.arange(len(index_by_category))

    def term(self, coefficients: Sequence[float]) -> str:
        """Return SQL for the weighted sum of ``inputs``."""

        def build_case_sql(
            operand: str, keys: Iterable, weights: Sequence[float], default: str
        ) -> str:
            cases = " ".join(
                map("WHEN {} THEN {}".format, keys, map(sql_double, weights))
            )
            return f"CASE {operand} {cases} ELSE {default} END" if cases else default

        bucket_case = build_case_sql(
            _BUCKET_SQL.format(self.observed),
            self.buckets,
            coefficients[len(self.values) :],
            "0D",
        )
        return build_case_sql(
            self.observed,
            map(sql_text, self.values),
            coefficients[: len(self.values)],
            bucket_case,
        )


Signal = Curve | CategoricalSignal

SIGNALS = (
    Curve("Amount in a risky range", "amount"),
    Curve("Many attempts within a day", "velocity_24h"),
    Curve("Account age typical of fraud", "customer_age_days"),
    CategoricalSignal("Risky merchant tier", "merchant_risk"),
    CategoricalSignal("Risky merchant category", "merchant_category"),
    CategoricalSignal("Risky merchant country", "merchant_country"),
    CategoricalSignal("Risky network country", "ip_country"),
    CategoricalSignal(
        "Merchant and network countries not known to match",
        "merchant_country != ip_country",
    ),
    CategoricalSignal("Device changed or unknown", "device_changed"),
    CategoricalSignal("Card not known to be present", "card_present"),
)


def fitted_choices(
    observed: DataFrame, choices: dict[str, CategoricalSignal]
) -> dict[str, CategoricalSignal]:
    """Fit each categorical signal's values and buckets on all rows of the ``observed`` column with the same name.

    Collects at most ``OWN_VALUES + TAIL_BUCKETS`` rows per signal to the driver, regardless of cardinality.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in choices)
    values_df = observed.selectExpr(
        f"stack({len(choices)}, {stack_args}) AS (signal, value)"
    ).dropna()
    bucketed_df = values_df.withColumn("bucket", expr(_BUCKET_SQL.format("value")))
    counts_df = bucketed_df.groupingSets(
        [["signal", "value"], ["signal", "bucket"]], "signal", "value", "bucket"
    ).count()
    frequent_df = counts_df.filter(col("count") >= MIN_VALUE_ROWS)
    top_df = top_n_per_group(
        frequent_df, ["signal", "bucket"], [desc("count"), "value"], OWN_VALUES, "rank"
    )

    top_values = {name: [] for name in choices}
    bucket_counts = {name: Counter() for name in choices}
    for name, value, bucket, count, _ in top_df.collect():
        if value is None:
            bucket_counts[name][bucket] += count
        else:
            top_values[name].append(value)
            bucket_counts[name][_hash_bucket(value)] -= count
    frequent_buckets = {
        name: [bucket for bucket, n_rows in counts.items() if n_rows >= MIN_VALUE_ROWS]
        for name, counts in bucket_counts.items()
    }
    return {
        name: replace(
            signal,
            values=tuple(sorted(top_values[name])),
            buckets=tuple(sorted(frequent_buckets[name])),
        )
        for name, signal in choices.items()
    }


def _hash_bucket(value: str) -> int:
    return zlib.crc32(value.encode()) % TAIL_BUCKETS
