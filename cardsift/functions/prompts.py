"""Prompt templates for the three classifier versions, rendered in Spark. Prompts never include IDs or true labels."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from cardsift.functions.labels import FRAUD_THRESHOLD, MAX_SCORE, SUSPICIOUS_THRESHOLD
from cardsift.functions.rules import BEHAVIORAL_RULES, OPERATIONAL_RULES, RuleSet
from cardsift.sources.schemas import BEHAVIORAL_FEATURES, FEATURES, PROFILE_FIELDS

SCORE_HEADING = "Risk score: "
_THRESHOLDS_TEXT = (
    f"FRAUD starts at {FRAUD_THRESHOLD}, SUSPICIOUS at {SUSPICIOUS_THRESHOLD}."
)
_ANSWER_INSTRUCTION = "Answer with one bare word: LEGIT, SUSPICIOUS or FRAUD."

# SQL expressions that format each data type for the prompt. A null result is rendered as 'nan'.
_SQL_FORMATS_BY_TYPE = {
    "double": "replace(format_number(nanvl({0}, NULL), '0.00'), '∞', 'inf')",
    "boolean": "CASE {0} WHEN true THEN 'True' WHEN false THEN 'False' END",
    "bigint": "string({0})",
    "string": "{0}",
}


@dataclass(frozen=True)
class PromptTemplate:
    """A task instruction, the fields to include, and an optional rule set whose score and reasons guide the model."""

    task: str
    fields: tuple[str, ...]
    rules: RuleSet | None = None

    @property
    def needs_profile(self) -> bool:
        """Whether the prompt requires a customer profile."""
        return any(name in PROFILE_FIELDS for name in self.fields)

    @property
    def version(self) -> str:
        """A content hash that changes with the wording, the fields or the rules."""
        return hashlib.sha256(
            repr(
                (
                    self,
                    SCORE_HEADING,
                    _THRESHOLDS_TEXT,
                    _ANSWER_INSTRUCTION,
                    _SQL_FORMATS_BY_TYPE,
                )
            ).encode()
        ).hexdigest()[:12]

    def eligible(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that this template applies to."""
        return df.filter("has_profile") if self.needs_profile else df

    def facts(self) -> Column:
        """Render one ``name: value`` line per field."""
        field_types = FEATURES | PROFILE_FIELDS
        lines = [
            f"'{name}: ' || coalesce({_SQL_FORMATS_BY_TYPE[field_types[name]].format(name)}, 'nan')"
            for name in self.fields
        ]
        return expr(" || '\n' || ".join(lines))

    def bullets(self) -> Column:
        """Render the triggered rules' reasons, one per line, or an empty string if there are none."""
        return self.rules.bullets() if self.rules else lit("")

    def prompt(self) -> Column:
        """Render the full prompt."""
        return self.assemble(self.facts(), self.bullets())

    def assemble(self, facts: Column, bullets: Column) -> Column:
        """Build the prompt from rendered parts. The score precedes all row text, so input data cannot spoof it."""
        guidance = []
        if self.rules:
            guidance = [
                lit(SCORE_HEADING),
                self.rules.score().cast("string"),
                lit(f"/{MAX_SCORE}. {_THRESHOLDS_TEXT}\nReasons:\n"),
                bullets,
                lit("\nFacts:\n"),
            ]
        return concat(
            lit(f"{self.task}\n"), *guidance, facts, lit(f"\n{_ANSWER_INSTRUCTION}")
        )


MODEL_ONLY_TEMPLATE = PromptTemplate(
    "Screen this card payment for fraud.", tuple(FEATURES)
)
RULES_TEMPLATE = PromptTemplate(
    "Screen this card payment for fraud, guided by our rules.",
    tuple(FEATURES),
    OPERATIONAL_RULES,
)
PROFILE_TEMPLATE = PromptTemplate(
    "Screen this card payment for fraud, given the cardholder's habits.",
    (*BEHAVIORAL_FEATURES, *PROFILE_FIELDS),
    BEHAVIORAL_RULES,
)

TEMPLATES = {"v1": MODEL_ONLY_TEMPLATE, "v2": RULES_TEMPLATE, "v3": PROFILE_TEMPLATE}
