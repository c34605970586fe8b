"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but make downstream filters read it instead of re-evaluating ``expr``.

    Predicate pushdown inlines a projected expression into each filter, which would parse a payload
    once per reference. Wrapping the expression in a generator acts as an optimiser barrier.
    """
    return df.withColumn(name, explode(array(expr)))
