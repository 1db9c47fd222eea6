"""Promotion of uploaded (landing) targets into the published table.

A landing row is *in scope* for pillar P and snapshot S when its pillar and
snapshot equal P and S exactly, its target period lies after S (string order
of ``YYYYPnn`` codes), and its customer is set and is not the shared customer.
Promotion then

* prices sellable and finished-goods rows: volume = gsv / price (0 for a zero
  price, NULL when no price matched),
* passes auxiliary ('ancp') rows through with their uploaded volume,
* for the VET pillar, splits every future row of the shared customer into the
  part it keeps (``percent``) and the rest booked to its 100% counterpart,
* replaces the (pillar, snapshot) slice of the published table with the result.

Scale notes. Landing and price tables grow with the data; one customer's shares
stay small. A promotion reads landing once: ordinary rows and the shared
customer's rows take part in the same left equi-join with prices and the same
join with the shares, and each row is then emitted once or as two parts. Filters
on pillar and snapshot reach the Parquet scan. A price table that a count proves
small is broadcast, so landing rows, a hot customer's included, are priced where
they are read; a larger one is sort-merge joined, with skewed keys split at run time.
Repeated price or share keys multiply rows on purpose: that is the defined result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetflow.functions.codes import lower_in, share_period_code
from targetflow.functions.joins import broadcast_if_small
from targetflow.sources.tables import MONEY_OUT, TARGET_COLUMNS

# Business constants of the promotion; every operator takes them as parameters.
SPLIT_PILLAR = "VET"
SHARED_CUSTOMER = "VET_EVET"
REMAINDER_CUSTOMER = "VET_EVET 100%"
PRICED_TYPES = ("sellable", "fg")
PASSTHROUGH_TYPES = ("ancp",)
PRICE_KEYS = ["customer", "category_code", "year", "period"]


def is_future(snapshot: Column | str) -> Column:
    """target_period lies after the snapshot (NULL on either side counts as not future)."""
    snap = F.col(snapshot) if isinstance(snapshot, str) else snapshot
    return F.coalesce(F.col("target_period") > snap, F.lit(False))


def in_scope(landing: DataFrame, pillar: str, snapshot: str,
             shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    return landing.filter(
        (F.col("pillar") == F.lit(pillar)) & (F.col("snapshot") == F.lit(snapshot))
        & (F.col("target_period") > F.lit(snapshot))
        & F.col("customer").isNotNull() & (F.col("customer") != F.lit(shared_customer)))


def _price_volume(gsv: Column, price: Column) -> Column:
    """0 for a zero price, else gsv / price in doubles (NULL if either is NULL)."""
    return (F.when(price == 0, F.lit(0.0))
            .otherwise(gsv.cast("double") / price.cast("double")))


def _published_columns(df: DataFrame, overrides: dict[str, Column] | None = None) -> DataFrame:
    overrides = overrides or {}
    cols = []
    for c in TARGET_COLUMNS:
        expr = overrides.get(c, F.col(c))
        if c == "gsv":
            expr = expr.cast(MONEY_OUT)
        cols.append(expr.alias(c))
    return df.select(*cols)


def _price_side(prices: DataFrame) -> DataFrame:
    return prices.select(*[F.col(k).alias(f"_p_{k}") for k in PRICE_KEYS], "price")


def _join_prices(rows: DataFrame, prices: DataFrame, extra: Column | None = None) -> DataFrame:
    """Left join on the four price keys; NULL keys never match, repeated keys repeat rows."""
    cond = [F.col(k) == F.col(f"_p_{k}") for k in PRICE_KEYS] + ([extra] if extra is not None else [])
    return rows.join(broadcast_if_small(_price_side(prices)), cond, "left")


def price_rows(rows: DataFrame, prices: DataFrame,
               priced_types: Sequence[str] = PRICED_TYPES) -> DataFrame:
    """Sellable and finished-goods rows with volume derived from their price."""
    typed = rows.filter(lower_in("product_type", list(priced_types)))
    joined = _join_prices(typed, prices)
    return _published_columns(joined, {"volume": _price_volume(F.col("gsv"), F.col("price"))})


def passthrough_rows(rows: DataFrame,
                     passthrough_types: Sequence[str] = PASSTHROUGH_TYPES) -> DataFrame:
    """Auxiliary rows, volume kept as uploaded."""
    return _published_columns(rows.filter(lower_in("product_type", list(passthrough_types))))


def priced_targets(landing: DataFrame, prices: DataFrame, pillar: str, snapshot: str,
                   shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    return price_rows(in_scope(landing, pillar, snapshot, shared_customer), prices)


def passthrough_targets(landing: DataFrame, pillar: str, snapshot: str,
                        shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    return passthrough_rows(in_scope(landing, pillar, snapshot, shared_customer))


def shared_customer_rows(landing: DataFrame, snapshot: str, split_pillar: str = SPLIT_PILLAR,
                         shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Future rows of the shared customer under the split pillar, any product type."""
    return landing.filter(
        (F.col("pillar") == F.lit(split_pillar)) & (F.col("customer") == F.lit(shared_customer))
        & (F.col("snapshot") == F.lit(snapshot)) & (F.col("target_period") > F.lit(snapshot)))


def shares_for(shares: DataFrame, snapshot: str, shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Share rows of the shared customer for one snapshot, keyed by the ``PnnYyy`` code.

    After the filter there is about one row per period code of the planning
    horizon, so Spark's size-checked broadcast normally applies.
    """
    return shares.filter((F.col("customer") == F.lit(shared_customer))
                         & (F.col("snapshot") == F.lit(snapshot))
                         ).select(F.col("period").alias("_share_period"), "percent")


def promotable(landing: DataFrame, pillar: str | None = None, snapshot: str | None = None,
               split_pillar: str = SPLIT_PILLAR, shared_customer: str = SHARED_CUSTOMER) -> DataFrame:
    """Landing rows that promotion carries, of one pillar and snapshot or of all of them."""
    shared = (F.col("pillar") == F.lit(split_pillar)) & (F.col("customer") == F.lit(shared_customer))
    ordinary = ((F.col("customer") != F.lit(shared_customer))
                & lower_in("product_type", [*PRICED_TYPES, *PASSTHROUGH_TYPES]))
    rows = landing.filter(F.col("pillar").isNotNull() & (F.col("target_period") > F.col("snapshot"))
                          & (shared | ordinary))
    if pillar is not None:
        rows = rows.filter(F.col("pillar") == F.lit(pillar))
    if snapshot is not None:
        rows = rows.filter(F.col("snapshot") == F.lit(snapshot))
    return rows


def promoted_rows(rows: DataFrame, prices: DataFrame, shares: DataFrame,
                  shared_customer: str = SHARED_CUSTOMER,
                  remainder_customer: str = REMAINDER_CUSTOMER) -> DataFrame:
    """The published form of ``promotable`` rows, from one pass over them.

    A row of the shared customer gives two rows per matching price and share:
    the kept part ``gsv * percent`` and the remainder ``gsv * (1 - percent)``,
    exact decimals that sum to the original gsv. Any other row gives one row
    per matching price; auxiliary rows match no price and keep their volume.
    """
    shared = F.col("customer") == F.lit(shared_customer)
    rows = rows.withColumn("_shared", shared).withColumn(
        "_priced", shared | F.coalesce(lower_in("product_type", PRICED_TYPES), F.lit(False)))
    rows = _join_prices(rows, prices, F.col("_priced"))
    own_shares = shares.filter(F.col("customer") == F.lit(shared_customer)).select(
        F.col("snapshot").alias("_share_snapshot"), F.col("period").alias("_share_period"), "percent")
    rows = rows.join(broadcast_if_small(own_shares),
                     F.col("_shared") & (F.col("snapshot") == F.col("_share_snapshot"))
                     & (share_period_code("period", "year") == F.col("_share_period")), "left")
    unit = F.col("gsv").cast("double") / F.col("price").cast("double")

    def part(customer: Column, gsv: Column, volume: Column) -> Column:
        return F.struct(customer.alias("_customer"), gsv.cast(MONEY_OUT).alias("_gsv"),
                        volume.alias("_volume"))

    def half(customer: str, fraction: Column) -> Column:
        volume = F.when(F.col("price") == 0, F.lit(0.0)).otherwise(unit * fraction.cast("double"))
        return part(F.lit(customer), F.col("gsv") * fraction, volume)

    whole = part(F.col("customer"), F.col("gsv"),
                 F.when(F.col("_priced"), _price_volume(F.col("gsv"), F.col("price")))
                 .otherwise(F.col("volume")))
    halves = F.array(half(shared_customer, F.col("percent")),
                     half(remainder_customer, F.lit(1) - F.col("percent")))
    parts = rows.select("*", F.inline(F.when(F.col("_shared"), halves).otherwise(F.array(whole))))
    return _published_columns(parts, {"customer": F.col("_customer"), "gsv": F.col("_gsv"),
                                      "volume": F.col("_volume")})


def split_customer_share(landing: DataFrame, prices: DataFrame, shares: DataFrame, snapshot: str,
                         split_pillar: str = SPLIT_PILLAR, shared_customer: str = SHARED_CUSTOMER,
                         remainder_customer: str = REMAINDER_CUSTOMER) -> DataFrame:
    """The shared customer's future rows, each as its kept part and its remainder."""
    rows = shared_customer_rows(landing, snapshot, split_pillar, shared_customer)
    return promoted_rows(rows, prices, shares, shared_customer, remainder_customer)


def replaced_rows(landing: DataFrame, prices: DataFrame, shares: DataFrame, pillar: str | None = None,
                  snapshot: str | None = None, split_pillar: str = SPLIT_PILLAR,
                  shared_customer: str = SHARED_CUSTOMER,
                  remainder_customer: str = REMAINDER_CUSTOMER) -> DataFrame:
    """The new rows of one (pillar, snapshot) slice, or of every slice where one is not given."""
    rows = promotable(landing, pillar, snapshot, split_pillar, shared_customer)
    return promoted_rows(rows, prices, shares, shared_customer, remainder_customer)


def outside_slice(published: DataFrame, **slice_values: str) -> DataFrame:
    """Published rows not in the slice; a NULL in a slice column keeps the row."""
    hit = F.lit(True)
    for column, value in slice_values.items():
        hit = hit & (F.col(column) == F.lit(value))
    return published.filter(~F.coalesce(hit, F.lit(False)))


def promote_pillar(published: DataFrame, landing: DataFrame, prices: DataFrame, shares: DataFrame,
                   pillar: str, snapshot: str, **constants: str) -> DataFrame:
    """The whole new published table after replacing the (pillar, snapshot) slice.

    The slice is emptied even when nothing replaces it, since the scope comes
    from the request, not from the new rows. Rerunning gives the same table.
    """
    kept = _published_columns(outside_slice(published, pillar=pillar, snapshot=snapshot))
    return kept.unionByName(replaced_rows(landing, prices, shares, pillar, snapshot, **constants))


def promote_customer(published: DataFrame, landing: DataFrame, pillar: str, customer: str,
                     snapshot: str) -> DataFrame:
    """Replace one customer's (pillar, customer, snapshot) slice with its future landing rows.

    No pricing, type filter or customer exclusion: rows are copied as uploaded.
    """
    kept = _published_columns(outside_slice(published, pillar=pillar, customer=customer,
                                            snapshot=snapshot))
    new = landing.filter((F.col("pillar") == F.lit(pillar)) & (F.col("customer") == F.lit(customer))
                         & (F.col("snapshot") == F.lit(snapshot))
                         & (F.col("target_period") > F.lit(snapshot)))
    return kept.unionByName(_published_columns(new))


def promoted_pillars(landing: DataFrame, snapshot: str) -> DataFrame:
    """Distinct non-NULL pillars with landing rows for the snapshot (a small set)."""
    return (landing.filter((F.col("snapshot") == F.lit(snapshot)) & F.col("pillar").isNotNull())
            .select("pillar").distinct())


def promote_all_pillars(published: DataFrame, landing: DataFrame, prices: DataFrame,
                        shares: DataFrame, snapshot: str, **constants: str) -> DataFrame:
    """Promote every pillar that uploaded for the snapshot; same as promoting them one by one.

    The split rows carry the split pillar, which always has landing rows when
    it has split rows, so they belong to a promoted slice by construction.
    """
    pillars = promoted_pillars(landing, snapshot)
    in_snapshot = published.filter(F.col("snapshot") == F.lit(snapshot))
    others = published.filter(~F.coalesce(F.col("snapshot") == F.lit(snapshot), F.lit(False)))
    kept = others.unionByName(in_snapshot.join(broadcast_if_small(pillars), "pillar", "left_anti"))
    return _published_columns(kept).unionByName(
        replaced_rows(landing, prices, shares, snapshot=snapshot, **constants))


def uploaded_slices(landing: DataFrame) -> DataFrame:
    """Distinct (pillar, snapshot) pairs of the landing table, without NULLs."""
    return landing.select("pillar", "snapshot").dropna().distinct()


def republish(published: DataFrame, landing: DataFrame, prices: DataFrame, shares: DataFrame,
              **constants: str) -> DataFrame:
    """The published table after promoting every uploaded slice of every snapshot anew."""
    slices = broadcast_if_small(uploaded_slices(landing))
    kept = published.join(slices, ["pillar", "snapshot"], "left_anti")
    return _published_columns(kept).unionByName(
        replaced_rows(landing, prices, shares, **constants))


def slice_changes(slices: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, gsv and volume of each slice in two versions of the published table."""
    def totals(published: DataFrame, name: str) -> DataFrame:
        return published.groupBy("pillar", "snapshot").agg(
            F.count(F.lit(1)).alias(f"{name}_rows"),
            F.sum("gsv").cast("decimal(38,8)").alias(f"{name}_gsv"),
            F.sum("volume").alias(f"{name}_volume"))

    joined = (slices.join(totals(before, "old"), ["pillar", "snapshot"], "left")
              .join(totals(after, "new"), ["pillar", "snapshot"], "left").fillna(0, ["old_rows", "new_rows"]))
    return joined.select("pillar", "snapshot", "old_rows", "new_rows", "old_gsv", "new_gsv",
                         "old_volume", "new_volume")


CUSTOMER_SLICE = ["pillar", "customer", "snapshot"]


def customer_rows(landing: DataFrame, batch: DataFrame) -> DataFrame:
    """Future landing rows of a batch of (pillar, customer, snapshot), as they are published."""
    future = landing.filter(F.col("target_period") > F.col("snapshot"))
    return _published_columns(future.join(batch, CUSTOMER_SLICE, "left_semi"))


def customer_changes(batch: DataFrame, published: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per (pillar, customer, snapshot) of the batch: rows it replaces, new rows and their gsv."""
    removed = published.groupBy(*CUSTOMER_SLICE).agg(F.count(F.lit(1)).alias("removed_rows"))
    written = new_rows.groupBy(*CUSTOMER_SLICE).agg(
        F.count(F.lit(1)).alias("written_rows"), F.sum("gsv").cast("decimal(38,2)").alias("gsv"))
    return (batch.join(removed, CUSTOMER_SLICE, "left").join(written, CUSTOMER_SLICE, "left")
            .fillna(0, ["removed_rows", "written_rows"])
            .select(*CUSTOMER_SLICE, "removed_rows", "written_rows", "gsv"))
