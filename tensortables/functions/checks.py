"""Expressions that report the first validation rule a row fails."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failed_rule(**rules: Column) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass.

    Each keyword maps a rejection reason to the condition a valid row must satisfy. Later
    conditions are evaluated only for rows that pass the earlier ones.
    """
    failures = (
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in rules.items()
    )
    return F.coalesce(*failures)


def status(reason: Column) -> Column:
    """Return the rejection reason, or 'ok' if it is null."""
    return F.coalesce(reason, F.lit("ok"))
