"""Column expressions for period codes and skew-safe ranking helpers."""

from targetflow.functions.codes import (
    fiscal_code, is_period_code, lower_is, lower_in, planning_code, share_period_code,
)
from targetflow.functions.ranking import latest_by, positions_within

__all__ = [
    "fiscal_code", "is_period_code", "latest_by", "lower_in", "lower_is", "planning_code",
    "positions_within", "share_period_code",
]
