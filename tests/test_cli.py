import datetime as dt

from targetflow import cli


def test_parse_job_parameters(small_dir):
    known, fn, kwargs = cli.parse(["submit_and_check", small_dir, "--pillars", "VET,D2C",
                                   "--as_of", "2026-06-01"])
    assert fn.__name__ == "submit_and_check"
    assert kwargs == {"pillars": ["VET", "D2C"], "as_of": dt.date(2026, 6, 1)}


def test_parameters_take_their_types(small_dir):
    _, _, kwargs = cli.parse(["top_customers_by_gsv", small_dir, "--k", "3"])
    assert kwargs == {"k": 3}
    _, _, kwargs = cli.parse(["generate_forecast_files", small_dir, "--uid", "7", "--time", "2026-06-01T10:00:00"])
    assert kwargs == {"uid": "7", "time": dt.datetime(2026, 6, 1, 10)}
    _, _, kwargs = cli.parse(["stream_overdue_runs", small_dir, "--limit", "1.5"])
    assert kwargs == {"limit": dt.timedelta(minutes=90)}
    assert cli.parse(["republish_corrections", small_dir])[1] is cli.corrections.republish_corrections


def test_run_job_to_folder(spark, small_dir, scratch):
    cli.main(["priced_targets", small_dir, "--pillar", "VET", "--snapshot", "2026P12",
              "--out", f"{scratch}/priced"])
    written = spark.read.parquet(f"{scratch}/priced")
    assert written.columns[0] == "pillar"
