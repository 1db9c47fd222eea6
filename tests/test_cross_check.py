"""Every job against its DuckDB statement, on the small tables and on the odd ones.

The odd tables carry NULLs, repeated rows and repeated keys; the statements are
written in a different shape from the Spark plans (self-joins, NOT EXISTS,
UNION ALL, row ids), so agreement checks the semantics, not the code.
"""

import pytest

from targetflow.plans import jobs, sql, streams
from tests.compare import data_dir, diff

NAMES = sql.names()


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, folder):
    base = data_dir(folder)
    problem = diff(_job(name)(spark, base), sql.render(name), base)
    assert problem is None, problem


def test_every_statement_has_a_job():
    for name in NAMES:
        assert _job(name) is not None
