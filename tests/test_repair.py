from targetflow.plans import jobs
from targetflow.sources.tables import read_table
from tests.rows import same_rows


def test_a_second_run_removes_nothing_and_the_archive_holds_the_rest(spark, odd_dir, scratch):
    first = jobs.retire_replaced_targets(spark, odd_dir, f"{scratch}/first").collect()
    again = jobs.retire_replaced_targets(spark, f"{scratch}/first", f"{scratch}/second").collect()
    assert sum(r.replaced_rows + r.repeated_rows for r in first) > 0
    assert all(r.old_rows == r.replaced_rows + r.repeated_rows + r.new_rows for r in first)
    assert all(r.replaced_rows == r.repeated_rows == 0 and r.old_gsv == r.new_gsv for r in again)
    removed = spark.read.parquet(f"{scratch}/first/removed").selectExpr("sum(replaced + repeated)").first()[0]
    kept = read_table(spark, f"{scratch}/first", "landing_targets").count()
    assert removed + kept == read_table(spark, odd_dir, "landing_targets").count()


def test_restoring_submissions_twice_changes_nothing(spark, odd_dir, scratch):
    jobs.restore_submissions(spark, odd_dir, f"{scratch}/submissions.parquet")
    for name in ("action_log", "fiscal_calendar"):
        read_table(spark, odd_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    again = jobs.restore_submissions(spark, scratch)
    assert again.filter("state IN ('added', 'set')").count() == 0
    assert same_rows(again.select("pillar", "is_submit", "snapshot"), read_table(spark, scratch, "submissions"))
