"""Explainable scoring: weighted rules that each give a reason when triggered."""

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardsift.functions.labels import MAX_SCORE
from cardsift.functions.literals import sql_text

REASON_SEPARATOR = " | "


@dataclass(frozen=True)
class Rule:
    """A weighted scoring rule. ``condition`` is a Spark SQL predicate; a null result does not trigger the rule."""

    name: str
    condition: str
    weight: int
    reason: str | None = None


@dataclass(frozen=True)
class RuleSet:
    """An ordered set of rules. Reasons are listed in rule order, and all generated expressions are row-level."""

    name: str
    rules: tuple[Rule, ...]

    def flags(self) -> list[Column]:
        """Return one non-null boolean column per rule, aliased to the rule name."""
        return [
            expr(f"coalesce({rule.condition}, false)").alias(rule.name)
            for rule in self.rules
        ]

    def score(self) -> Column:
        """Sum the weights of the triggered rules and clamp the result to [0, 100]."""
        total = _balanced_sum_sql(
            [f"if({rule.condition}, {rule.weight}L, 0L)" for rule in self.rules]
        )
        return expr(f"int(least(greatest({total}, 0), {MAX_SCORE}))")

    def reasons(self, separator: str = REASON_SEPARATOR, prefix: str = "") -> Column:
        """Concatenate the triggered rules' reasons; an empty string if there are none."""
        reason_exprs = [
            f"if({rule.condition}, {sql_text(prefix + rule.reason)}, NULL)"
            for rule in self._explained()
        ]
        return expr(f"concat_ws({', '.join([sql_text(separator), *reason_exprs])})")

    def bullets(self) -> Column:
        """Format the triggered rules' reasons as a bulleted list, one per line."""
        return self.reasons(separator="\n", prefix="- ")

    def without(self, name: str) -> "RuleSet":
        """Return a copy of the rule set without the named rule."""
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.name != name)
        )

    def packed(self, prefix: str) -> tuple[dict[str, Column], "RuleSet"]:
        """Return the flags packed into bitmask columns, and an equivalent rule set that reads those columns.

        Shuffling the bitmasks instead of the features costs eight bytes per 63 rules.
        """
        terms_by_column, rules = defaultdict(list), []
        for position, rule in enumerate(self.rules):
            column, mask = f"{prefix}_{position // 63}", f"{1 << position % 63}L"
            terms_by_column[column].append(f"if({rule.condition}, {mask}, 0L)")
            rules.append(replace(rule, condition=f"({column} & {mask}) != 0"))
        return {
            column: expr(" | ".join(terms)) for column, terms in terms_by_column.items()
        }, replace(self, rules=tuple(rules))

    def _explained(self) -> list[Rule]:
        return [rule for rule in self.rules if rule.reason is not None]


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced binary tree, which keeps the expression shallow for thousands of rules."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])} + {_balanced_sum_sql(terms[middle:])})"
    )


# Spark orders NaN above every number, so the amount rules have to exclude it.
OPERATIONAL_RULES = RuleSet(
    "operational",
    (
        # Production rules on transaction fields: name, condition, weight and reason.
        Rule(
            "high_amount",
            "amount > 3000 AND NOT isnan(amount)",
            25,
            "High transaction amount",
        ),
        Rule("high_velocity", "velocity_24h > 8", 30, "High transaction velocity"),
        Rule("device_changed", "device_changed", 15, "Device recently changed"),
        Rule(
            "country_mismatch",
            "merchant_country != ip_country",
            20,
            "Country mismatch detected",
        ),
        Rule("high_risk_merchant", "merchant_risk = 'HIGH'", 25, "High-risk merchant"),
        Rule("new_customer", "customer_age_days < 10", 20, "New customer account"),
        Rule("card_not_present", "NOT card_present", 10, "Card not present"),
    ),
)

BEHAVIORAL_RULES = RuleSet(
    "behavioral",
    (
        # Production rules on a transaction joined with its customer profile: name, condition, weight and reason.
        Rule(
            "high_amount_deviation",
            "amount > avg_amount * 3 AND NOT isnan(amount)",
            30,
            "Amount deviates from customer behavior",
        ),
        Rule(
            "country_deviation",
            "merchant_country != common_country",
            25,
            "Country differs from customer pattern",
        ),
        Rule(
            "category_deviation",
            "merchant_category != preferred_category",
            20,
            "Merchant category differs from customer pattern",
        ),
        Rule(
            "velocity_deviation",
            "velocity_24h > avg_velocity * 2",
            20,
            "Transaction velocity abnormal",
        ),
        Rule("device_risk", "device_changed", 15, "Device recently changed"),
        Rule("high_risk_merchant", "merchant_risk = 'HIGH'", 20, "High-risk merchant"),
    ),
)
