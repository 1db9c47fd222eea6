"""DuckDB statements that state what each job returns, used to cross-check the jobs.

Each ``<job>.sql`` reads the tables as views named after them. Parameters are
``${name}`` placeholders filled from the job's defaults (or given values).
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template

from targetflow.plans import defaults as D

DEFAULTS = {
    "snapshot": D.SNAPSHOT, "pillar": D.PILLAR, "label": D.FILE_LABEL,
    "snapshot_a": D.PREVIOUS_SNAPSHOT, "snapshot_b": D.SNAPSHOT,
}
# Jobs whose default pillar differs from the promotion default.
JOB_DEFAULTS = {
    "promote_customer": {"pillar": D.CUSTOMER_PILLAR, "customer": D.CUSTOMER},
}


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def render(name: str, **params) -> str:
    values = {"as_of": dt.date.today(), **DEFAULTS, **JOB_DEFAULTS.get(name, {}), **params}
    values = {k: v.isoformat() if isinstance(v, dt.date) else v for k, v in values.items()}
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return Template(text).substitute(values)
