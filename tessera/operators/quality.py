"""Data-quality rules: named SQL predicates that rows must satisfy.

A rule set is a ``dict`` of rule name to SQL predicate. A row passes a rule only when
the predicate is true; a NULL result fails, as in an ``expect all or drop`` policy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = dict[str, str]


def rule_passes(predicate: str) -> Column:
    """True only where the predicate is true (NULL counts as failed)."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_rules_pass(rules: Rules) -> Column:
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (rule_passes(p) for p in rules.values()))


def expect_all_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows for which every rule is true; columns unchanged."""
    return df.where(all_rules_pass(rules)) if rules else df


def rule_metrics(df: DataFrame, rules: Rules, table_name: str) -> DataFrame:
    """One row per rule: ``table_name, rule_name, passed, failed``.

    All rules are counted in a single pass (one partial aggregation per task), then
    turned into rows with ``stack`` on the one-row result.
    """
    names = list(rules)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(rule_passes(rules[n])).alias(f"_p{i}") for i, n in enumerate(names)]
    totals = df.agg(*aggs)
    if not names:
        return totals.select(F.lit(table_name).alias("table_name"),
                             F.lit(None).cast("string").alias("rule_name"),
                             F.lit(0).cast("bigint").alias("passed"),
                             F.lit(0).cast("bigint").alias("failed")).limit(0)
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule_name"), F.col(f"_p{i}").alias("passed"),
                 (F.col("_rows") - F.col(f"_p{i}")).alias("failed"))
        for i, n in enumerate(names)]))
    return (totals.select(per_rule.alias("_r"))
            .select(F.lit(table_name).alias("table_name"), "_r.rule_name",
                    F.col("_r.passed").cast("bigint").alias("passed"),
                    F.col("_r.failed").cast("bigint").alias("failed")))


def failure_counters(rules: Rules) -> list[Column]:
    """Row and per-rule failure counters for ``DataFrame.observe``."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~rule_passes(p)).alias(f"failed:{n}") for n, p in rules.items()]
    return metrics


def observe_rules(df: DataFrame, rules: Rules, name: str) -> DataFrame:
    """Attach per-rule failure counters to a (batch or streaming) DataFrame.

    The counters are reported with each execution through the streaming query
    progress (``observedMetrics[name]``) or an ``Observation``, without a second pass.
    """
    return df.observe(name, *failure_counters(rules))
