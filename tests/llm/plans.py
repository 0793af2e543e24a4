"""Helpers for inspecting every physical plan an operator executes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from rowtide.session import materialize
from tests.support import get_physical_plan


@contextmanager
def recorded_plans(module: ModuleType) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame ``module`` materializes within the context."""
    plans = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "materialize", record_and_materialize)
        yield plans


@contextmanager
def recorded_counts(
    module: ModuleType, operator: str, metric: str
) -> Iterator[list[int]]:
    """Capture ``metric`` from each plan node that matches the ``operator`` regex.

    Covers the DataFrames that ``module`` materializes within the context.
    """
    metric_values = []

    def collect_metrics(plan: JavaObject) -> None:
        if re.search(operator, plan.simpleString(100)):
            metric_values.append(plan.metrics().apply(metric).value())
        if plan.nodeName() == "AdaptiveSparkPlan":
            collect_metrics(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            collect_metrics(plan.plan())
        for child_index in range(plan.children().size()):
            collect_metrics(plan.children().apply(child_index))

    def record_and_materialize(df: DataFrame) -> DataFrame:
        # Collect first: a write executes a copy of the plan, whose metrics are not accessible.
        df.collect()
        collect_metrics(df._jdf.queryExecution().executedPlan())
        return materialize(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "materialize", record_and_materialize)
        yield metric_values


def assert_no_python_udfs(plans: list[str], result_df: DataFrame) -> None:
    assert plans and not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result_df)])
    )
