"""Optimizer barriers that block predicate pushdown or whole-stage codegen for expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lossrank.functions.text import inline_rows, quoted


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating each expression only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark does not
    push down filters on generator output, so the columns are produced by a generator.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in expressions]
    return df.selectExpr(*passthrough_cols, inline_rows([expressions]))


def compiled_apart(expression: str) -> str:
    """Wrap an expression in an identity lambda so its projection is compiled separately, into smaller methods.

    Whole-stage codegen emits one method per stage. If a projection makes it too large for the JVM to compile, the
    upstream scan and joins lose whole-stage codegen too. Spark never fuses a projection that contains a lambda.
    """
    return f"transform(array({expression}), _value -> _value)[0]"
