"""The 13-period fiscal calendar: period labels, planning period, input window.

A fiscal code is ``YYYYPnn``; the planning period of a date is the code of the
period before its own (period 1 rolls back to period 13 of the year before).
The calendar holds one row per day, so a handful of years is a few thousand
rows; joins against it broadcast the labelled calendar and never shuffle the
large side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.functions.codes import fiscal_code, planning_code
from targetflow.functions.ranking import positions_within


class UnknownDateError(ValueError):
    """The requested date has no fiscal calendar row."""


def label_calendar(calendar: DataFrame) -> DataFrame:
    """date, fiscal_period, planning_period for every calendar row."""
    return calendar.select(
        "date",
        fiscal_code("p_year", "p_value").alias("fiscal_period"),
        planning_code("p_year", "p_value").alias("planning_period"),
    )


def label_by_day(df: DataFrame, day: F.Column, calendar: DataFrame,
                 columns: tuple[str, ...] = ("fiscal_period", "planning_period")) -> DataFrame:
    """Left-join the labels of ``day`` onto ``df``; unknown or NULL days get NULL labels.

    The calendar has one row per date: at most 366 rows per year it covers
    (a few thousand for a planning horizon, under four million for the whole
    range a date can hold), so it is broadcast without a count and the large
    side is neither shuffled nor multiplied.
    """
    labels = label_calendar(calendar).select(F.col("date").alias("_label_day"), *columns)
    return (df.withColumn("_day", day)
            .join(F.broadcast(labels), F.col("_day") == F.col("_label_day"), "left")
            .drop("_day", "_label_day"))


def resolve_as_of(calendar: DataFrame, as_of: dt.date) -> tuple[str | None, str | None]:
    """Fiscal and planning period codes of one date, as Python strings.

    Resolving eagerly turns the codes into literals, so later filters such as
    ``snapshot = planning_period`` reach the Parquet scan. Raises
    ``UnknownDateError`` when the date is not in the calendar.
    """
    row = (label_calendar(calendar).filter(F.col("date") == F.lit(as_of))
           .select("fiscal_period", "planning_period").limit(1).collect())
    if not row:
        raise UnknownDateError(f"date {as_of.isoformat()} is not in the fiscal calendar")
    return row[0]["fiscal_period"], row[0]["planning_period"]


def planning_period_as_of(calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: as_of, fiscal_period, planning_period; fails on an unknown date.

    A single aggregate over the (pushed-down) date filter: an unknown date
    leaves nothing to aggregate and the job raises instead of returning rows.
    """
    found = (label_calendar(calendar).filter(F.col("date") == F.lit(as_of))
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.max(F.struct("fiscal_period", "planning_period")).alias("_codes")))
    checked = F.when(F.col("_n") == 0, F.raise_error(F.lit(
        f"date {as_of.isoformat()} is not in the fiscal calendar"))).otherwise(F.col("_codes"))
    return found.select(F.lit(as_of).alias("as_of"),
                        checked["fiscal_period"].alias("fiscal_period"),
                        checked["planning_period"].alias("planning_period"))


def input_window_open(input_control: DataFrame, planning_period: str | None) -> DataFrame:
    """Whether the newest input control row names the planning period.

    The newest row is the greatest insert_dt; ties go to the greatest
    current_period with NULL lowest, which is exactly ``max(struct(...))``.
    An empty control table fails the job when the result is computed.
    """
    newest = (input_control.filter(F.col("insert_dt").isNotNull())
              .agg(F.max(F.struct("insert_dt", "current_period")).alias("_newest")))
    control = F.when(F.col("_newest").isNull(),
                     F.raise_error(F.lit("input_control has no row with an insert time"))
                     ).otherwise(F.col("_newest.current_period")).cast("string")
    planning = F.lit(planning_period).cast("string")
    return newest.select(control.alias("control_period"), planning.alias("planning_period"),
                         control.eqNullSafe(planning).alias("is_open"))


def input_window_history(input_control: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every control row against the planning period in force on its day."""
    labelled = label_by_day(input_control, F.to_date("insert_dt"), calendar, ("planning_period",))
    return labelled.select("current_period", "insert_dt", "planning_period",
                           (F.col("current_period") == F.col("planning_period")).alias("matches"))


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days missing between the first and last calendar date, bad period rows, repeated dates."""
    days = (calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            .filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    known = calendar.select(F.col("date").alias("day")).filter(F.col("day").isNotNull())
    missing = days.join(known, "day", "left_anti").withColumn("issue", F.lit("missing"))
    bad = (calendar.filter(F.col("p_year").isNull() | F.col("p_value").isNull()
                           | ~F.col("p_value").between(1, 13))
           .select(F.col("date").alias("day")).distinct().withColumn("issue", F.lit("bad_period")))
    repeated = (calendar.groupBy(F.col("date").alias("day")).count().filter("count > 1")
                .select("day", F.lit("duplicate").alias("issue")))
    return missing.unionByName(bad).unionByName(repeated)


def label_actions(action_log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every action row with the fiscal and planning period of its day; rows never drop."""
    labelled = label_by_day(action_log, F.to_date("create_dt"), calendar)
    return labelled.select("action_id", "pillar", "action", "create_dt",
                           "fiscal_period", "planning_period")


def input_window_spans(input_control: DataFrame) -> DataFrame:
    """Stretches of the control history during which the open period stayed the same.

    Control rows with a time are put in time order (ties by period, NULL
    first, so the row that wins a tie comes last). A span starts at a row whose
    period differs from the row before it (NULL counts as a value) and lasts
    until the next span starts: ``opened`` is its first row's time, ``closed``
    the next span's first time (NULL for the current span), ``control_rows``
    its number of rows. Global order comes from ``positions_within`` and the
    neighbours are found by equi-joins on positions, so no step gathers the
    history into one task.
    """
    order = [F.col("insert_dt").asc(), F.col("current_period").asc_nulls_first()]
    rows = positions_within(input_control.filter(F.col("insert_dt").isNotNull()), [], order)
    before = rows.select((F.col("position") + 1).alias("_pos"), F.col("current_period").alias("_prev"),
                         F.lit(True).alias("_has_prev"))
    flagged = rows.join(before, F.col("position") == F.col("_pos"), "left")
    starts = flagged.filter(F.col("_has_prev").isNull()
                            | ~F.col("current_period").eqNullSafe(F.col("_prev")))
    numbered = positions_within(starts.select("position", "current_period", "insert_dt"), [],
                                [F.col("position").asc()], name="span")
    following = numbered.select((F.col("span") - 1).alias("_span"), F.col("position").alias("_next_pos"),
                                F.col("insert_dt").alias("closed"))
    after_last = rows.count() + 1
    spans = numbered.join(following, F.col("span") == F.col("_span"), "left")
    return spans.select("current_period", F.col("insert_dt").alias("opened"), "closed",
                        (F.coalesce(F.col("_next_pos"), F.lit(after_last)) - F.col("position"))
                        .cast("long").alias("control_rows"))
