"""Helpers for inspecting Spark physical plans."""

import re

from pyspark.sql import DataFrame

_ANTIPATTERNS = {
    "pairs all rows": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python by row or by group": r"BatchEvalPython|FlatMapGroups",
    "window over a whole table": r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)",
    "lookup that cannot be split": r"SortMergeJoin \[coalesce.*\n(?!.*- Sort .*\n.*- Exchange )",
}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, it reflects adaptive query execution (AQE)."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_antipatterns(plan: str) -> list[str]:
    return [name for name, pattern in _ANTIPATTERNS.items() if re.search(pattern, plan)]
