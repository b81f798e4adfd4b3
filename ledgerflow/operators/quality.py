"""Quality-gate operators: verdicts, the gate itself, rejects and rule counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import rules as R


def with_rule(df: DataFrame, name: str, rules: Mapping[str, Callable[[], Column]] | None = None) -> DataFrame:
    """All rows of ``df`` plus one rule's verdict column named after the rule."""
    rules = R.DEFAULT_RULES if rules is None else rules
    return df.withColumn(name, rules[name]())


def quality_gate(df: DataFrame, rules: Mapping[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Keep rows whose every rule verdict is TRUE; the schema is unchanged."""
    return df.where(R.gate(rules))


def rejected_rows(df: DataFrame, rules: Mapping[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Rows the gate drops, each with ``failed_rules``: rules not TRUE, in rule order."""
    return df.where(~R.is_valid(rules)).withColumn("failed_rules", R.failed_rules(rules))


def _verdict_counts(name: str, verdict: Column) -> list[Column]:
    return [
        F.count_if(verdict).alias(f"{name}__true"),
        F.count_if(~verdict).alias(f"{name}__false"),
        F.count_if(verdict.isNull()).alias(f"{name}__null"),
    ]


def rule_failure_counts(df: DataFrame, rules: Mapping[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Per rule and for the whole gate: rows with a TRUE, FALSE and NULL verdict.

    One scan and one global aggregate; the single wide row is then unpivoted
    into one row per rule.
    """
    verdicts = R.rule_columns(rules)
    verdicts[R.GATE_NAME] = R.gate(rules)
    wide = df.agg(*[c for name, v in verdicts.items() for c in _verdict_counts(name, v)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule"),
                    F.col(f"{name}__true").alias("rows_true"),
                    F.col(f"{name}__false").alias("rows_false"),
                    F.col(f"{name}__null").alias("rows_null"),
                )
                for name in verdicts
            ]
        )
    )
    return wide.select(stacked)


def merchant_violation_counts(df: DataFrame) -> DataFrame:
    """Per merchant recipient (``M`` prefix, exact): rows, FALSE and NULL merchant verdicts.

    Grouping by recipient is a partial + final hash aggregate, so the busiest
    merchant is pre-aggregated in every task before the shuffle.
    """
    verdict = R.rule_merchant()
    return (
        df.where(F.col("nameDest").startswith("M"))
        .groupBy("nameDest")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~verdict).alias("violations"),
            F.count_if(verdict.isNull()).alias("unknown"),
        )
    )
