"""Validation of uploads and checks that explain what promotion will do with the data.

Validation assigns each row the first reason that rejects it (NULL when the row
is accepted); loaders then split rows on that column. Checks summarise landing,
price and share rows that would be dropped, multiplied or left without volume.
All of them are single-pass aggregations that Spark combines map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetflow.functions.codes import (
    SHARE_PERIOD_PATTERN, PERIOD_PATTERN, is_period_code, lower_in, lower_is, share_period_code,
)
from targetflow.functions.joins import broadcast_if_small
from targetflow.functions.spread import spread
from targetflow.operators.fiscal import label_by_day
from targetflow.operators.targets import (
    PASSTHROUGH_TYPES, PRICE_KEYS, PRICED_TYPES, SHARED_CUSTOMER, SPLIT_PILLAR, is_future,
    shared_customer_rows, shares_for,
)
from targetflow.sources.tables import TARGET_COLUMNS

MONEY_SUM = "decimal(38,8)"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.cast("string")


def landing_reject_reason() -> Column:
    """missing_key, bad_snapshot, bad_target_period or period_mismatch; NULL when valid."""
    tp = F.col("target_period")
    year_matches = F.col("year") == F.substring(tp, 1, 4).cast("int")
    period_matches = F.col("period") == F.concat(F.lit("P"), F.substring(tp, 6, 2))
    return _first_reason(
        (F.col("pillar").isNull() | F.col("customer").isNull() | F.col("snapshot").isNull(),
         "missing_key"),
        (~is_period_code("snapshot"), "bad_snapshot"),
        (~is_period_code(tp), "bad_target_period"),
        (~F.coalesce(year_matches & period_matches, F.lit(False)), "period_mismatch"),
    )


def price_reject_reason() -> Column:
    """missing_key, bad_period or bad_price; a zero price is valid."""
    return _first_reason(
        (_any_null(PRICE_KEYS), "missing_key"),
        (~is_period_code("period", PERIOD_PATTERN), "bad_period"),
        (F.col("price").isNull() | (F.col("price") < 0), "bad_price"),
    )


def share_reject_reason() -> Column:
    """missing_key, bad_period, bad_snapshot or bad_percent (not a fraction from 0 to 1)."""
    return _first_reason(
        (F.col("customer").isNull() | F.col("period").isNull() | F.col("snapshot").isNull(),
         "missing_key"),
        (~is_period_code("period", SHARE_PERIOD_PATTERN), "bad_period"),
        (~is_period_code("snapshot"), "bad_snapshot"),
        (F.col("percent").isNull() | (F.col("percent") < 0) | (F.col("percent") > 1),
         "bad_percent"),
    )


def with_reason(df: DataFrame, reason: Column, name: str = "reject_reason") -> DataFrame:
    return df.withColumn(name, reason)


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL) that occur twice or more.

    Hardly any rows are equal, so a task holds nearly all of its rows; their number is bounded.
    """
    # Grouping normalises fractions first, so a deal by them would be shuffled again.
    keys = [c for c, kind in df.dtypes if kind not in ("double", "float")]
    return (spread(df, *keys, rows=df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .filter(F.col(name) > 1))


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Price keys with two or more rows, with their distinct and extreme prices."""
    keyed = prices.filter(~_any_null(PRICE_KEYS))
    return (keyed.groupBy(*PRICE_KEYS)
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.count_distinct("price").alias("distinct_prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .filter(F.col("price_rows") >= 2))


def future_priced_rows(landing: DataFrame, shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Future sellable and finished-goods rows of any pillar that promotion prices."""
    return landing.filter(lower_in("product_type", list(PRICED_TYPES))
                          & is_future("snapshot")
                          & F.col("customer").isNotNull()
                          & (F.col("customer") != F.lit(shared_customer)))


def price_key_stats(prices: DataFrame) -> DataFrame:
    """One row per price key: how many rows, how many usable non-zero, zero and non-NULL prices.

    Reducing prices to one row per key first means the join below never
    multiplies landing rows, and the reduction is combined map-side.
    """
    return (prices.groupBy(*PRICE_KEYS)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count(F.when(F.col("price") != 0, F.lit(1))).alias("_nonzero"),
                 F.count(F.when(F.col("price") == 0, F.lit(1))).alias("_zero"),
                 F.count("price").alias("_nonnull"))
            .select(*[F.col(k).alias(f"_s_{k}") for k in PRICE_KEYS],
                    "_rows", "_nonzero", "_zero", "_nonnull"))


def _with_price_stats(rows: DataFrame, prices: DataFrame) -> DataFrame:
    cond = [F.col(k) == F.col(f"_s_{k}") for k in PRICE_KEYS]
    return rows.join(price_key_stats(prices), cond, "left")


def price_coverage(landing: DataFrame, prices: DataFrame,
                   shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Per (pillar, snapshot): landing rows that find a price, only a zero price, none, several."""
    rows = future_priced_rows(landing, shared_customer).filter(
        F.col("pillar").isNotNull() & F.col("snapshot").isNotNull())
    joined = _with_price_stats(rows.select("pillar", "snapshot", *PRICE_KEYS), prices)
    nonzero = F.coalesce(F.col("_nonzero"), F.lit(0)) > 0
    zero_only = ~nonzero & (F.coalesce(F.col("_zero"), F.lit(0)) > 0)
    return (joined.groupBy("pillar", "snapshot")
            .agg(F.count(F.lit(1)).alias("target_rows"),
                 _count_if(nonzero).alias("priced_rows"),
                 _count_if(zero_only).alias("zero_price_rows"),
                 _count_if(~nonzero & ~zero_only).alias("unpriced_rows"),
                 _count_if(F.coalesce(F.col("_rows"), F.lit(0)) >= 2).alias("multi_price_rows")))


def unpriced_targets(landing: DataFrame, prices: DataFrame,
                     shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Future priced-type rows with no matching price, or only NULL prices, per key."""
    rows = future_priced_rows(landing, shared_customer)
    joined = _with_price_stats(rows.select("pillar", "snapshot", *PRICE_KEYS, "gsv"), prices)
    return (joined.filter(F.coalesce(F.col("_nonnull"), F.lit(0)) == 0)
            .groupBy("pillar", "snapshot", *PRICE_KEYS)
            .agg(F.count(F.lit(1)).alias("landing_rows"), F.sum("gsv").alias("gsv")))


def missing_customer_shares(landing: DataFrame, shares: DataFrame,
                            split_pillar: str = SPLIT_PILLAR,
                            shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Future (snapshot, period code) groups of the shared customer with no usable share."""
    rows = (landing.filter((F.col("pillar") == F.lit(split_pillar))
                           & (F.col("customer") == F.lit(shared_customer))
                           & F.col("snapshot").isNotNull() & is_future("snapshot"))
            .select("snapshot", share_period_code("period", "year").alias("period_code"), "gsv"))
    usable = (shares.filter((F.col("customer") == F.lit(shared_customer))
                            & F.col("percent").isNotNull())
              .select(F.col("snapshot").alias("_snap"), F.col("period").alias("_code")))
    cond = (F.col("snapshot") == F.col("_snap")) & (F.col("period_code") == F.col("_code"))
    return (rows.join(broadcast_if_small(usable), cond, "left_anti")
            .groupBy("snapshot", "period_code")
            .agg(F.count(F.lit(1)).alias("landing_rows"), F.sum("gsv").alias("gsv")))


def split_gsv_check(landing: DataFrame, shares: DataFrame, snapshot: str,
                    split_pillar: str = SPLIT_PILLAR,
                    shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Per (target period, share code) of the split: rows, matched shares, gsv kept and moved.

    Within a group every landing row meets the same share rows (same snapshot
    and code), so landing totals, share statistics and the split sums are three
    small aggregates joined on the group key.
    """
    rows = (shared_customer_rows(landing, snapshot, split_pillar, shared_customer)
            .select("target_period", share_period_code("period", "year").alias("period_code"),
                    "gsv"))
    share_rows = shares_for(shares, snapshot, shared_customer)
    landing_side = rows.groupBy("target_period", "period_code").agg(
        F.count(F.lit(1)).alias("landing_rows"), F.sum("gsv").cast("decimal(38,2)").alias("gsv"))
    share_stats = share_rows.groupBy("_share_period").agg(
        F.count(F.lit(1)).alias("share_rows"), F.count("percent").alias("_percents"),
        F.max(F.coalesce((F.col("percent") < 0) | (F.col("percent") > 1), F.lit(False)))
        .alias("_out_of_range"))
    split_sums = (rows.join(broadcast_if_small(share_rows),
                            F.col("period_code") == F.col("_share_period"), "inner")
                  .groupBy(F.col("target_period").alias("_tp"), F.col("period_code").alias("_pc"))
                  .agg(F.sum(F.col("gsv") * F.col("percent")).cast(MONEY_SUM).alias("kept_gsv"),
                       F.sum(F.col("gsv") * (F.lit(1) - F.col("percent"))).cast(MONEY_SUM)
                       .alias("rest_gsv")))
    out = (landing_side
           .join(share_stats, landing_side["period_code"].eqNullSafe(share_stats["_share_period"])
                 & landing_side["period_code"].isNotNull(), "left")
           .join(split_sums, landing_side["target_period"].eqNullSafe(F.col("_tp"))
                 & landing_side["period_code"].eqNullSafe(F.col("_pc")), "left"))
    shares_n = F.coalesce(F.col("share_rows"), F.lit(0)).cast("long")
    problem = (F.when(F.coalesce(F.col("_percents"), F.lit(0)) == 0, F.lit("no_share"))
               .when(shares_n >= 2, F.lit("several_shares"))
               .when(F.col("_out_of_range"), F.lit("percent_out_of_range")))
    return out.select("target_period", "period_code", "landing_rows",
                      shares_n.alias("share_rows"), "gsv", "kept_gsv", "rest_gsv",
                      problem.alias("problem"))


def promotion_reconciliation(landing: DataFrame, published: DataFrame, pillar: str,
                             snapshot: str) -> DataFrame:
    """Per lower-cased product type: gsv uploaded for the slice against gsv published in it."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return (df.groupBy(F.lower("product_type").alias(f"_{prefix}_type"))
                .agg(F.count(F.lit(1)).alias(f"{prefix}_rows"),
                     F.sum("gsv").cast(MONEY_SUM).alias(f"{prefix}_gsv")))

    up = side(landing.filter((F.col("pillar") == F.lit(pillar))
                             & (F.col("snapshot") == F.lit(snapshot))
                             & (F.col("target_period") > F.lit(snapshot))), "landing")
    pub = side(published.filter((F.col("pillar") == F.lit(pillar))
                                & (F.col("snapshot") == F.lit(snapshot))), "published")
    joined = up.join(pub, F.col("_landing_type").eqNullSafe(F.col("_published_type")), "full")
    zero = F.lit(0).cast(MONEY_SUM)
    landing_gsv = F.coalesce(F.col("landing_gsv"), zero)
    published_gsv = F.coalesce(F.col("published_gsv"), zero)
    return joined.select(
        F.coalesce("_landing_type", "_published_type").alias("product_type"),
        F.coalesce(F.col("landing_rows"), F.lit(0)).cast("long").alias("landing_rows"),
        landing_gsv.alias("landing_gsv"),
        F.coalesce(F.col("published_rows"), F.lit(0)).cast("long").alias("published_rows"),
        published_gsv.alias("published_gsv"),
        (published_gsv - landing_gsv).cast(MONEY_SUM).alias("difference"))


def dropped_landing_rows(landing: DataFrame, pillar: str, snapshot: str,
                         split_pillar: str = SPLIT_PILLAR,
                         shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Rows of the slice that promotion leaves out, with the first reason that applies.

    The split carries the future rows of the shared customer in its own pillar, of any product type.
    """
    carried_types = list(PRICED_TYPES) + list(PASSTHROUGH_TYPES)
    shared = F.coalesce(F.col("customer") == F.lit(shared_customer), F.lit(False))
    split_carries = F.lit(pillar == split_pillar) & shared
    carried_type = F.coalesce(lower_in("product_type", carried_types), F.lit(False))
    reason = _first_reason(
        (~F.coalesce(F.col("target_period") > F.lit(snapshot), F.lit(False)), "not_future"),
        (F.col("customer").isNull(), "no_customer"),
        (F.lit(pillar != split_pillar) & shared, "split_customer"),
        (~split_carries & ~carried_type, "other_type"),
    )
    rows = landing.filter((F.col("pillar") == F.lit(pillar)) & (F.col("snapshot") == F.lit(snapshot)))
    return (rows.select(*TARGET_COLUMNS, reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_active_runs(run_log: DataFrame) -> DataFrame:
    """(pillar, uid, snapshot) keys holding two or more running rows."""
    return (run_log.filter(lower_is("status", "running"))
            .groupBy("pillar", "uid", "snapshot")
            .agg(F.count(F.lit(1)).alias("running_rows"), F.min("insert_dt").alias("first_dt"),
                 F.max("insert_dt").alias("last_dt"))
            .filter(F.col("running_rows") >= 2))


def late_landing_uploads(landing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (pillar, snapshot), rows uploaded after the planning cycle had moved past the snapshot.

    A row's upload cycle is the planning period of its insert day; it is late
    when that cycle is later than the row's snapshot. Rows whose insert day is
    unknown to the calendar are not judged. Only groups with late rows appear.
    """
    rows = label_by_day(landing.filter(F.col("snapshot").isNotNull())
                        .select("pillar", "snapshot", "gsv", "insert_time"),
                        F.to_date("insert_time"), calendar, ("planning_period",))
    late = F.coalesce(F.col("planning_period") > F.col("snapshot"), F.lit(False))
    return (rows.groupBy("pillar", "snapshot")
            .agg(F.count(F.lit(1)).alias("rows"), _count_if(late).alias("late_rows"),
                 F.sum(F.when(late, F.col("gsv"))).alias("late_gsv"),
                 F.max(F.when(late, F.col("planning_period"))).alias("latest_upload_cycle"),
                 F.max(F.when(late, F.col("insert_time"))).alias("last_late_insert"))
            .filter(F.col("late_rows") > 0))


def customer_share_history(shares: DataFrame) -> DataFrame:
    """Each share key's percent next to the same customer and period in the snapshot before.

    A key held by several rows with different percents has no single percent
    (NULL) and is counted in share_rows. The window runs per (customer, period)
    over snapshots only, a handful of rows per planning year.
    """
    keyed = (shares.filter(F.col("customer").isNotNull() & F.col("period").isNotNull()
                           & F.col("snapshot").isNotNull())
             .groupBy("customer", "period", "snapshot")
             .agg(F.count(F.lit(1)).alias("share_rows"),
                  F.count_distinct("percent").alias("_n"), F.min("percent").alias("_p")))
    percent = F.when(F.col("_n") == 1, F.col("_p")).alias("percent")
    with_pct = keyed.select("customer", "period", "snapshot", "share_rows", percent)
    before = Window.partitionBy("customer", "period").orderBy("snapshot")
    return with_pct.select(
        "customer", "period", "snapshot", "share_rows", "percent",
        F.lag("snapshot").over(before).alias("previous_snapshot"),
        F.lag("percent").over(before).alias("previous_percent"),
    ).withColumn("change", F.col("percent") - F.col("previous_percent"))


def missing_price_proposals(landing: DataFrame, prices: DataFrame, split_pillar: str = SPLIT_PILLAR,
                            shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """A price for every future target key without one: the latest earlier price above 0.

    Earlier prices are those of the same customer and category. A category has
    at most one price candidate per fiscal period, so the join of missing keys
    with them grows with the number of periods, not with the number of rows.
    """
    shared = (F.col("pillar") == F.lit(split_pillar)) & (F.col("customer") == F.lit(shared_customer))
    ordinary = (F.col("customer") != F.lit(shared_customer)) & lower_in("product_type", PRICED_TYPES)
    wanted = (landing.filter((F.col("target_period") > F.col("snapshot")) & (shared | ordinary))
              .dropna(subset=PRICE_KEYS).groupBy(*PRICE_KEYS)
              .agg(F.count(F.lit(1)).alias("target_rows")))
    missing = (_with_price_stats(wanted, prices)
               .filter(F.coalesce(F.col("_nonnull"), F.lit(0)) == 0)
               .select(*PRICE_KEYS, F.coalesce("_rows", F.lit(0)).cast("long").alias("null_price_rows"),
                       "target_rows"))
    known = (prices.filter(F.col("price") > 0)
             .groupBy(F.col("customer").alias("_customer"), F.col("category_code").alias("_category"),
                      F.col("year").alias("source_year"), F.col("period").alias("source_period"))
             .agg(F.max("price").alias("price")))
    earlier = ((F.col("customer") == F.col("_customer")) & (F.col("category_code") == F.col("_category"))
               & ((F.col("source_year") < F.col("year"))
                  | ((F.col("source_year") == F.col("year")) & (F.col("source_period") < F.col("period")))))
    source = F.when(F.col("source_year").isNotNull(), F.struct("source_year", "source_period", "price"))
    return (missing.join(known, earlier, "left").groupBy(*PRICE_KEYS, "null_price_rows", "target_rows")
            .agg(F.max(source).alias("_latest"))
            .select(*PRICE_KEYS, "_latest.price", "_latest.source_year", "_latest.source_period",
                    "null_price_rows", "target_rows"))
