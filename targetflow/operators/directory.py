"""Which manager sees which account: planning (type 1), national (2) and report (3) views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetflow.operators.fiscal import label_by_day

PLANNING, NATIONAL, REPORT = 1, 2, 3


def manager_accounts(account_map: DataFrame, account_type: int, uid: str | None = None) -> DataFrame:
    """A manager's accounts of one type in display order; every manager when ``uid`` is None.

    Repeated rows stay repeated. Rows with a NULL manager only appear without ``uid``.
    """
    rows = account_map.filter(F.col("type") == account_type)
    if uid is not None:
        rows = rows.filter(F.col("ka_manager_uid") == F.lit(uid))
    return (rows.select("ka_manager_uid", "ka_name", "tab_name", "index")
            .orderBy(F.col("ka_manager_uid").asc_nulls_first(), F.col("index").asc_nulls_first()))


def account_directory(account_map: DataFrame) -> DataFrame:
    """Per (manager, type 1-3): the list of (ka_name, tab_name, index) sorted by index, name, tab."""
    entry = F.struct(F.col("index"), F.col("ka_name"), F.col("tab_name"))
    grouped = (account_map.filter(F.col("type").isin(PLANNING, NATIONAL, REPORT))
               .groupBy("ka_manager_uid", "type")
               .agg(F.sort_array(F.collect_list(entry)).alias("_sorted")))
    reshaped = F.transform("_sorted", lambda e: F.struct(
        e["ka_name"].alias("ka_name"), e["tab_name"].alias("tab_name"), e["index"].alias("index")))
    return grouped.select("ka_manager_uid", "type", reshaped.alias("accounts"))


def planning_accounts(account_map: DataFrame, keep_null: bool = True) -> DataFrame:
    """Distinct type-1 account names as ``pillar``; names compare exactly."""
    names = account_map.filter(F.col("type") == PLANNING).select(F.col("ka_name").alias("pillar"))
    if not keep_null:
        names = names.filter(F.col("pillar").isNotNull())
    return names.distinct()


def idle_accounts(account_map: DataFrame, action_log: DataFrame, calendar: DataFrame,
                  fiscal_period: str | None) -> DataFrame:
    """Planning accounts with no action in ``fiscal_period``, with their last action ever.

    One pass over the action log: each row is labelled with its period
    (broadcast calendar) and reduced per pillar to its latest time and whether
    any action fell in the period.
    """
    labelled = label_by_day(action_log.select("pillar", "create_dt"), F.to_date("create_dt"),
                            calendar, ("fiscal_period",))
    activity = (labelled.filter(F.col("pillar").isNotNull())
                .groupBy("pillar")
                .agg(F.max("create_dt").alias("last_action"),
                     F.max(F.coalesce(F.col("fiscal_period") == F.lit(fiscal_period), F.lit(False)))
                     .alias("_active")))
    accounts = planning_accounts(account_map, keep_null=False)
    return (accounts.join(activity, "pillar", "left")
            .filter(~F.coalesce(F.col("_active"), F.lit(False)))
            .select("pillar", F.lit(fiscal_period).cast("string").alias("fiscal_period"),
                    "last_action"))
