"""Rule-based quarantine: tag each row with the first rule it breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose ``broken`` predicate holds, NULL when none does.

    A predicate that evaluates to NULL counts as broken, so rules over missing values
    must not be written to mean "unknown, therefore fine".
    """
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(True))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """``(quarantined, clean)``: rows breaking a rule with their ``reason``, and the rest.

    Both come from one tagged plan, so every input row lands in exactly one output.
    """
    tagged = df.withColumn(reason, first_broken_rule(rules))
    quarantined = tagged.where(F.col(reason).isNotNull())
    clean = tagged.where(F.col(reason).isNull()).drop(reason)
    return quarantined, clean
