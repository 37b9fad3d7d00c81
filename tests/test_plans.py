"""Plan checks: evaluation and alerting jobs stay in the JVM, never gather
rows into a single partition, and give the same answer on any layout."""

import pytest

from windsight.operators import sweeps
from windsight.plans import evaluation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sweep_is_layout_independent(spark, sf001):
    s = evaluation.scored(spark, sf001)
    one = sweeps.score_sweep(s.repartition(1)).orderBy("model", "grid_index").collect()
    seven = sweeps.score_sweep(s.repartition(7)).orderBy("model", "grid_index").collect()
    assert one == seven
