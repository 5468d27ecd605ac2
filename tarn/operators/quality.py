"""Data-quality rules with warn, drop and fail actions.

A rule is a named boolean expression; a row violates it when the expression
is false or NULL. Rules are counted before any row is dropped, either by a
report of their own or by the job that writes the rows. A ``fail`` violation
stops the job before anything is published, and ``drop`` rules filter in the
same projection as the rest of the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


class ExpectationFailed(ValueError):
    """A rule with the fail action was violated; the update is aborted."""


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Callable[[], Column]
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action}")

    def holds(self) -> Column:
        return F.coalesce(self.condition(), F.lit(False))


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rule, action, violations) with every rule evaluated on every row."""
    counts = df.agg(*[F.count_if(~r.holds()).alias(f"r{i}") for i, r in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                               F.col(f"r{i}").cast("bigint").alias("violations"))
                      for i, r in enumerate(rules)])
    return counts.select(F.inline(pairs))


def violations(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Violation counts per rule name (one small row reaches the driver)."""
    return {r["rule"]: r["violations"] for r in rule_report(df, rules).collect()}


def raise_on_fail(counts: dict[str, int], rules: Sequence[Rule]) -> None:
    failed = {r.name: counts[r.name] for r in rules if r.action == "fail" and counts.get(r.name)}
    if failed:
        raise ExpectationFailed(f"rules with the fail action were violated: {failed}")


def expect_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop rows that violate any ``drop`` rule."""
    conds = [r.holds() for r in rules if r.action == "drop"]
    if not conds:
        return df
    keep = conds[0]
    for c in conds[1:]:
        keep = keep & c
    return df.where(keep)


def expect_fail(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count violations and raise if a ``fail`` rule is broken."""
    counts = violations(df, rules)
    raise_on_fail(counts, rules)
    return counts


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, dict[str, int]]:
    """Count all rules, fail if a fail rule is broken, then drop rows that
    break a drop rule. Returns the kept rows and the counts."""
    counts = expect_fail(df, rules)
    return expect_drop(df, rules), counts


class Counted:
    """Rows on their way to a table, with their violations counted on the way.

    ``rows`` are the input without those that break a ``drop`` rule. The job that
    writes them evaluates every rule in the same pass. A row that breaks a ``fail``
    rule stops that job, so it commits no file. ``violations`` holds the counts
    once the job is done."""

    def __init__(self, df: DataFrame, rules: Sequence[Rule]):
        self.rules = rules
        self._seen = Observation()
        for rule in rules:
            if rule.action == "fail":
                broken = F.raise_error(F.lit(f"rule with the fail action was violated: {rule.name}")).cast("boolean")
                df = df.where(F.when(rule.holds(), True).otherwise(broken))
        counts = [F.count_if(~rule.holds()).alias(rule.name) for rule in rules]
        self.rows = expect_drop(df.observe(self._seen, *counts) if rules else df, rules)

    @property
    def violations(self) -> dict[str, int]:
        return self._seen.get

    def report(self) -> DataFrame:
        """(rule, action, violations), as ``rule_report`` gives them."""
        found = [(rule.name, rule.action, self.violations[rule.name]) for rule in self.rules]
        return self.rows.sparkSession.createDataFrame(found, "rule string, action string, violations bigint")
