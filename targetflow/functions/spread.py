"""Tasks of bounded size for steps that hold the rows of a whole task, such as sorts and groupings by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a dozen columns that a task can sort or group within a few hundred MB.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``rows`` rows by ``keys`` into as many tasks as they need.

    The number of tasks is explicit, as adaptive execution would merge them by their compressed size.
    """
    return df.repartition(rows // rows_per_task + 1, *keys)
