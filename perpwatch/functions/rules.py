"""Rule predicates and event text.

Operators a rule may use: ``>``, ``>=``, ``<``, ``<=``, ``abs>`` and ``pct_change>``.
Anything else, or a NULL value, never breaches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perpwatch.schemas import METRICS


def metric_value(metric: Column, prefix: str = "") -> Column:
    """The feature column a rule names, as double; an unknown name gives NULL."""
    expr = None
    for name in METRICS:
        branch = F.col(prefix + name).cast("double")
        expr = F.when(metric == name, branch) if expr is None else expr.when(metric == name, branch)
    return expr


def threshold_breach(op: Column, value: Column, threshold: Column) -> Column:
    return (F.when(op == ">", value > threshold)
            .when(op == ">=", value >= threshold)
            .when(op == "<", value < threshold)
            .when(op == "<=", value <= threshold))


def abs_breach(value: Column, threshold: Column) -> Column:
    return F.abs(value) > threshold


def pct_change_breach(value: Column, prev: Column, threshold: Column) -> Column:
    """|(value - prev) / prev| * 100 > threshold; false when prev is NULL or 0."""
    change = F.abs(F.try_divide(value - prev, prev)) * F.lit(100.0)
    return F.when(prev.isNull() | (prev == 0), F.lit(False)).otherwise(change > threshold)


def breach(op: Column, value: Column, prev: Column, threshold: Column) -> Column:
    """Whether a rule with operator ``op`` fires on ``value`` (and ``prev``)."""
    tested = (F.when(op == "abs>", abs_breach(value, threshold))
              .when(op == "pct_change>", pct_change_breach(value, prev, threshold))
              .otherwise(threshold_breach(op, value, threshold)))
    return F.coalesce(value.isNotNull() & tested, F.lit(False))


def json_string_array(labels: Column) -> Column:
    """JSON array text of string labels, items separated by ', ' (``[]`` when empty)."""
    def quoted(label: Column) -> Column:
        alone = F.to_json(F.array(label))
        return F.substring(alone, F.lit(2), F.length(alone) - 2)

    items = F.transform(F.coalesce(labels, F.array().cast("array<string>")), quoted)
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def plain_number(value: Column) -> Column:
    """The shortest decimal text that gives the number back, without an exponent: 25.0, 0.0001."""
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when(text.contains("E"), F.coalesce(F.regexp_replace(digits, r"\.$", ".0"), text)).otherwise(text)


def event_message(description: Column, metric: Column, value: Column, threshold: Column,
                  venue: Column, symbol: Column) -> Column:
    """'{description} | {metric}={value:.6f} thr={threshold} | {venue}:{symbol}'."""
    return F.format_string("%s | %s=%s thr=%s | %s:%s", description, metric,
                           F.format_string("%.6f", value), plain_number(threshold), venue, symbol)
