"""Forecast files of a planning cycle, and what a generation that stops half-way leaves behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from targetflow.plans import forecasts
from targetflow.sources.store import write_table
from targetflow.sources.tables import Tables, table_path
from tests.compare import diff
from tests.rows import frame, same_rows, target

AS_OF = dt.date(2026, 12, 31)  # planning period 2026P12
# The files' paths are new with every generation, so they are left out.
FORECAST_FILES = """
SELECT pillar, snapshot, 2026 AS p_year, 'P12' AS p_period, count(*) AS rows, CAST(sum(gsv) AS DECIMAL(38, 8)) AS gsv
FROM published_targets WHERE snapshot = '2026P12' GROUP BY pillar, snapshot
"""


@pytest.fixture()
def tables(spark, scratch):
    """Three pillars, one of them with an odd name, an earlier run and an earlier file."""
    base = f"{scratch}/tables"
    published = [target(pillar=p, customer=c, gsv=g, snapshot=s) for p, c, g, s in [
        ("VET", "a", "1.00", "2026P12"), ("VET", "a", "1.00", "2026P12"), ("VET", "b", None, "2026P12"),
        ("a/b=é ", "c", "2.50", "2026P12"), ("D2C", "d", None, "2026P12"), ("D2C", "d", "9.00", "2026P11")]]
    run = (7, "VET", "ann", "running", None, "2026P12", dt.datetime(2026, 12, 1))
    file = ("VET", 2026, "P11", "old.parquet", dt.datetime(2026, 12, 1))
    calendar = [(AS_OF, 2026, 13), (dt.date(2026, 1, 1), 2026, None), (dt.date(2027, 1, 1), 2030, 2)]
    for name, rows in {"published_targets": published, "run_log": [run], "generated_files": [file], "fiscal_calendar": calendar}.items():
        write_table(frame(spark, name, rows), table_path(base, name))
    return base


def generate(spark, base, **options):
    return forecasts.generate_forecast_files(spark, base, uid="ann", as_of=options.pop("as_of", AS_OF), output_dir=base, **options)


def states(spark, base):
    return sorted((r.pillar, r.status, r.status_code) for r in Tables(spark, base).run_log.filter("run_id > 7").collect())


def test_files_catalogue_and_runs(spark, tables):
    out = generate(spark, tables).collect()
    assert sorted((r.pillar, r.snapshot, r.p_year, r.p_period, r.rows, r.gsv and float(r.gsv)) for r in out) == [
        ("D2C", "2026P12", 2026, "P12", 1, None), ("VET", "2026P12", 2026, "P12", 3, 2.0), ("a/b=é ", "2026P12", 2026, "P12", 1, 2.5)]
    t = Tables(spark, tables)
    for row in out:
        own = t.published_targets.filter((F.col("pillar") == row.pillar) & (F.col("snapshot") == "2026P12"))
        assert same_rows(spark.read.parquet(row.p_file).select(*own.columns), own)
    assert {r.p_file for r in t.generated_files.collect()} == {"old.parquet"} | {r.p_file for r in out}
    assert states(spark, tables) == [(p, "completed", "200") for p in ("D2C", "VET", "a/b=é ")]
    assert t.run_log.filter("run_id = 7 AND status = 'running'").count() == 1
    # Another generation adds files and runs of its own.
    assert not {r.p_file for r in generate(spark, tables).collect()} & {r.p_file for r in out}
    assert len(states(spark, tables)) == 6 and Tables(spark, tables).generated_files.count() == 7


def test_failed_pillars_have_failed_runs_and_no_file(spark, tables, monkeypatch):
    whole = forecasts.write_files

    def stops(published, snapshot, folder):
        """One pillar is written, another one in part."""
        whole(published.filter("pillar = 'D2C' OR customer = 'b'"), snapshot, folder)
        raise RuntimeError("disk full")
    monkeypatch.setattr(forecasts, "write_files", stops)
    with pytest.raises(RuntimeError, match="disk full"):
        generate(spark, tables)
    assert states(spark, tables) == [("D2C", "completed", "200"), ("VET", "failed", "500"), ("a/b=é ", "failed", "500")]
    assert sorted(r.pillar for r in Tables(spark, tables).generated_files.collect()) == ["D2C", "VET"]


def test_a_lost_application_is_finished_later(spark, tables, monkeypatch):
    finish, seen = forecasts.finish_generation, []
    monkeypatch.setattr(forecasts, "finish_generation", lambda *args: seen.append(args))
    generate(spark, tables)
    assert [s for _, s, _ in states(spark, tables)] == ["running"] * 3
    for _ in range(2):
        assert finish(*seen[0]).count() == 3
        assert [s for _, s, _ in states(spark, tables)] == ["completed"] * 3
        assert Tables(spark, tables).generated_files.count() == 4


def test_nothing_to_generate(spark, tables):
    with pytest.raises(ValueError, match="no planning period"):
        generate(spark, tables, as_of=dt.date(2026, 1, 1))
    with pytest.raises(ValueError, match="not in the fiscal calendar"):
        generate(spark, tables, as_of=dt.date(1999, 1, 1))
    assert generate(spark, tables, as_of=dt.date(2027, 1, 1)).collect() == []
    assert states(spark, tables) == [] and Tables(spark, tables).generated_files.count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_match_the_published_table(spark, small_dir, folder):
    base = small_dir.replace("sf0.001", folder)
    out = forecasts.generate_forecast_files(spark, base, as_of=AS_OF)
    assert out.columns == ["pillar", "snapshot", "p_year", "p_period", "p_file", "rows", "gsv"]
    assert diff(out.drop("p_file"), FORECAST_FILES, base) is None
