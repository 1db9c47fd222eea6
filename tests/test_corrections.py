from collections import Counter
from decimal import Decimal

import pytest

from targetflow.operators import targets
from targetflow.plans import corrections, jobs
from targetflow.sources.tables import SCHEMAS, read_table
from tests.compare import data_dir
from tests.rows import frame, price, share, target


def tables(spark, folder, **rows):
    for name in ("landing_targets", "published_targets", "product_prices", "customer_shares"):
        frame(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return folder


def looked_up(row):
    """The price key that promotion looks up for a landing row, or None."""
    if row.pillar is None or row.snapshot is None or not (row.target_period or "") > row.snapshot:
        return None
    shared = row.customer == "VET_EVET"
    if shared and row.pillar != "VET" or not shared and (row.product_type or "").lower() not in ("sellable", "fg"):
        return None
    return row.customer, row.category_code, row.year, row.period


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_proposed_prices_republish_the_slices_that_use_them(spark, folder, scratch):
    base = data_dir(folder)
    found = corrections.republish_corrections(spark, base, root=scratch).collect()
    keys = {(r.customer, r.category_code, r.year, r.period): r.price
            for r in jobs.propose_missing_prices(spark, base).collect() if r.price is not None}
    landing, published, prices, shares = (read_table(spark, base, n) for n in (
        "landing_targets", "published_targets", "product_prices", "customer_shares"))
    uses = Counter((r.pillar, r.snapshot) for r in landing.collect() if looked_up(r) in keys)
    assert {(r.pillar, r.snapshot): r.corrected_rows for r in found} == uses and uses
    kept = [tuple(r) for r in prices.collect() if tuple(r)[:4] not in keys]
    new_prices = spark.createDataFrame(kept + [(*k, v) for k, v in keys.items()], SCHEMAS["product_prices"])
    everything = targets.republish(published, landing, new_prices, shares)
    expected = {(r.pillar, r.snapshot): r for r in targets.slice_changes(
        targets.uploaded_slices(landing), published, everything).collect()}
    for r in found:
        e = expected[r.pillar, r.snapshot]
        assert (r.old_rows, r.new_rows) == (e.old_rows, e.new_rows)
        assert r.old_volume == pytest.approx(e.old_volume) and r.new_volume == pytest.approx(e.new_volume)
    assert corrections.republish_corrections(spark, base, root=scratch).count() == 0


def test_only_slices_with_changed_keys_are_published(spark, scratch):
    landing = [target(), target(snapshot="2026P04"), target(customer="VET_C2"), target(pillar="D2C", customer="D2C_C1"),
               target(customer="VET_EVET", snapshot="2026P02"), target(product_type="ancp", snapshot="2026P01")]
    base = tables(spark, f"{scratch}/tables", landing_targets=landing, customer_shares=[share(snapshot="2026P02")],
                  published_targets=[target(pillar="D2C", gsv="7.00", volume=3.0), target(pillar=None, volume=1.0)],
                  product_prices=[price(), price("D2C_C1"), price("VET_EVET")])
    prices = frame(spark, "product_prices", [price(value="5.00"), price("D2C_C1")])
    shares = frame(spark, "customer_shares", [share(snapshot="2026P02", percent="0.500000")])
    root = f"{scratch}/out"
    found = corrections.republish_corrections(spark, base, prices, shares, root)
    assert sorted(map(tuple, found.collect())) == [
        ("VET", "2026P02", 1, 0, 2, None, 25.0), ("VET", "2026P03", 1, 0, 2, None, 20.0), ("VET", "2026P04", 1, 0, 1, None, 20.0)]
    table = jobs.read_published(spark, jobs.published_folder(spark, base, root))
    assert table.filter("pillar = 'D2C' OR pillar IS NULL").count() == 2  # neither slice was touched
    halves = table.filter("snapshot = '2026P02'").select("gsv").collect()
    assert [r.gsv for r in halves] == [Decimal(50), Decimal(50)]
    assert corrections.republish_corrections(spark, base, prices, shares, root).count() == 0


def test_a_stopped_job_publishes_every_slice_when_run_again(spark, scratch, monkeypatch):
    base = tables(spark, f"{scratch}/tables", landing_targets=[target(), target(snapshot="2026P04")], product_prices=[price()])
    prices, root, whole = frame(spark, "product_prices", [price(value="5.00")]), f"{scratch}/out", corrections.publish_slices

    def stop_half_way(spark, landing, slices, *rest):
        whole(spark, landing, slices.filter("snapshot = '2026P03'"), *rest)
        raise RuntimeError("executor lost")
    monkeypatch.setattr(corrections, "publish_slices", stop_half_way)
    with pytest.raises(RuntimeError, match="executor lost"):
        corrections.republish_corrections(spark, base, prices, root=root)
    monkeypatch.setattr(corrections, "publish_slices", whole)
    again = corrections.republish_corrections(spark, base, prices, root=root)
    assert sorted((r.snapshot, r.new_volume) for r in again.collect()) == [("2026P03", 20.0), ("2026P04", 20.0)]
