"""Named data quality rules for validating rows and splitting them into accepted and rejected sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    count,
    count_if,
    expr,
    split,
    transform,
    trim,
    when,
)

SEPARATOR = ";"


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    ``token`` is the code written to ``failure_reasons``, ``field`` names the column to audit, and
    ``fails_when`` is a SQL condition. A row passes if the condition is false or null.
    """

    token: str
    field: str
    fails_when: str

    @classmethod
    def not_null(cls, token: str, field: str) -> "Rule":
        """Reject rows whose ``field`` is null."""
        return cls(token, field, f"{field} IS NULL")

    @classmethod
    def not_blank(cls, token: str, field: str) -> "Rule":
        """Reject rows whose ``field`` is null, empty or only spaces."""
        return cls(token, field, f"coalesce(trim({field}), '') = ''")

    @property
    def passes_when(self) -> str:
        """The SQL condition under which a row passes; it never evaluates to null."""
        return f"({self.fails_when}) IS NOT TRUE"


def failure_reasons(rules: Sequence[Rule]) -> Column:
    """Concatenate the tokens of all failed rules in rule order; valid rows get an empty string."""
    return concat_ws(
        SEPARATOR, *[when(expr(rule.fails_when), rule.token) for rule in rules]
    )


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if a row passes every rule and false otherwise."""
    return expr(" AND ".join(rule.passes_when for rule in rules) or "true")


def split_failure_reasons(reasons: Column | str) -> Column:
    """Split a ``failure_reasons`` value into an array of distinct tokens."""
    tokens = transform(split(reasons, SEPARATOR), lambda token: trim(token))
    return array_distinct(array_remove(tokens, ""))


def expectation_counts(expectations: Mapping[str, str]) -> list[Column]:
    """Return aggregates for ``row_count`` and each expectation's pass count, aliased by name."""
    pass_counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in expectations.items()
    ]
    return [count("*").alias("row_count"), *pass_counts]
