"""Load corrected prices and shares, and publish anew only the slices they touch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetflow.functions.joins import broadcast_if_small
from targetflow.operators import corrections as C
from targetflow.operators import quality
from targetflow.operators.targets import PRICE_KEYS
from targetflow.plans.jobs import published_folder, read_published
from targetflow.session import fresh_folder
from targetflow.sources.store import append_rows, write_table
from targetflow.sources.tables import SCHEMAS, Tables, conform
from targetflow.streaming.publish import SLICE, publish_slices

VERSION = "version long, folder string"


def current_tables(spark: SparkSession, base_dir: str, root: str) -> tuple[int, DataFrame, DataFrame]:
    """Number of corrections loaded below ``root`` so far, and the price and share tables after them."""
    try:
        latest = spark.read.schema(VERSION).parquet(f"{root}/versions").orderBy(F.desc("version")).first()
    except AnalysisException:
        latest = None
    if latest is None:
        t = Tables(spark, base_dir)
        return 0, t.product_prices, t.customer_shares
    prices, shares = (conform(spark.read.parquet(f"{latest.folder}/{name}"), name)
                      for name in ("product_prices", "customer_shares"))
    return latest.version, prices, shares


def _totals(published: DataFrame, slices: DataFrame, name: str) -> DataFrame:
    return (published.join(broadcast_if_small(slices.select(*SLICE)), SLICE, "left_semi").groupBy(*SLICE)
            .agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum("volume").alias(f"{name}_volume")))


def republish_corrections(spark: SparkSession, base_dir: str, prices: DataFrame | None = None,
                          shares: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Correct prices and shares and publish the slices that depend on them; one row per such slice.

    ``prices`` (by default those proposed for targets without one) and ``shares`` (by default none)
    hold one row per key, without NULLs. ``root`` keeps the corrected tables and the published table;
    given again, the job goes on from them. The corrected tables take effect last, once every slice
    is published: a job that was stopped finds the same slices again and publishes all of them.
    """
    root, staged = root or fresh_folder(spark, "corrections"), fresh_folder(spark, "correction")
    landing = Tables(spark, base_dir).landing_targets
    published = published_folder(spark, base_dir, root)
    version, old_prices, old_shares = current_tables(spark, base_dir, root)
    if prices is None:
        prices = quality.missing_price_proposals(landing, old_prices).filter(F.col("price").isNotNull())
    if shares is None:
        shares = spark.createDataFrame([], SCHEMAS["customer_shares"])

    def stage(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{staged}/{name}"))

    prices, shares = stage(conform(prices, "product_prices"), "prices"), stage(conform(shares, "customer_shares"), "shares")
    changed = (stage(C.changed_keys(old_prices, prices, PRICE_KEYS, "price"), "changed_prices"),
               stage(C.changed_keys(old_shares, shares, C.SHARE_KEYS, "percent"), "changed_shares"))
    slices = stage(C.affected_slices(landing, *changed), "slices")
    before = stage(_totals(read_published(spark, published), slices, "old"), "before")
    if not all(keys.isEmpty() for keys in changed):
        new_prices = stage(C.corrected(old_prices, prices, PRICE_KEYS), "product_prices")
        new_shares = stage(C.corrected(old_shares, shares, C.SHARE_KEYS), "customer_shares")
        publish_slices(spark, landing, slices, conform(new_prices, "product_prices"),
                       conform(new_shares, "customer_shares"), published)
    after = stage(_totals(read_published(spark, published), slices, "new"), "after")
    if not all(keys.isEmpty() for keys in changed):
        append_rows(spark.createDataFrame([(version + 1, staged)], VERSION), f"{root}/versions")
    return (slices.join(before, SLICE, "left").join(after, SLICE, "left").fillna(0, ["old_rows", "new_rows"])
            .select("pillar", "snapshot", "corrected_rows", "old_rows", "new_rows", "old_volume", "new_volume"))
