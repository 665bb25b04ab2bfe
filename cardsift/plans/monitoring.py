"""Input monitoring jobs that help detect when fixed thresholds become stale."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import monitoring
from cardsift.operators.scoring import get_rule_alerts
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index against the first month; ``psi`` above 0.2 is major drift."""
    return monitoring.compute_population_stability(
        read_input(spark, data_dir, "card_transactions")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per country and category, to replace the global limit of 3000 with segment limits."""
    return monitoring.compute_amount_quantiles(
        read_input(spark, data_dir, "card_transactions")
    )


def approx_flagged_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct customers flagged by the rules per day and per trailing week.

    ``flagged_customer_sketches`` stores one compact sketch per day; these can be merged to estimate any date range.
    """
    sketches = monitoring.build_daily_customer_sketches(
        get_rule_alerts(read_input(spark, data_dir, "card_transactions"))
    )
    return monitoring.estimate_daily_and_weekly_customers(
        Outputs(spark, output_dir).store("flagged_customer_sketches", sketches)
    )


def approx_busiest_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0045
) -> DataFrame:
    """Find heavy-hitter customers, merchants and devices in the authorization log, for which the rules are unreliable.

    Allowing for sketch error, the default reports every key with at least 0.5% of the rows and none with under 0.4%.
    """
    return monitoring.find_heavy_hitters(
        read_input(spark, data_dir, "auth_events"), min_share
    )
