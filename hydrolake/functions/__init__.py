"""Column expressions shared by the jobs: time buckets, quality masks, ratios, states."""

from hydrolake.functions.expressions import (
    channel_capacity,
    classify_situation,
    completeness_flag,
    datum_mismatch,
    hour_floor,
    on_hour_grid,
    on_quarter_hour_grid,
    quality_mask,
    seconds_between,
)

__all__ = [
    "channel_capacity",
    "classify_situation",
    "completeness_flag",
    "datum_mismatch",
    "hour_floor",
    "on_hour_grid",
    "on_quarter_hour_grid",
    "quality_mask",
    "seconds_between",
]
