"""Task parameters shared by the jobs.

The defaults describe the early-warning task: predict SpO2 below 98 within the
next five minutes from the last minute of heart rate and SpO2, and tune the
alert threshold to a target recall.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TaskParams:
    spo2_threshold: float = 98.0  # an event is SpO2 strictly below this
    horizon_ms: float = 300_000.0  # look-ahead horizon, 5 minutes
    window_ms: float = 60_000.0  # trailing feature window, 60 seconds
    target_recall: float = 0.80
    resample_below_ms: float = 500.0  # cadence under this is resampled ...
    resample_bin_ms: float = 1000.0  # ... into bins of this width
    min_window_rows: int = 3  # lower bound of w and short_w
    min_horizon_rows: int = 1  # lower bound of h


DEFAULT = TaskParams()

# Names of the thirteen trailing-window features, in model order.
FULL13 = [
    "HR_mean", "HR_std", "HR_min", "HR_max", "HR_slope",
    "SpO2_mean", "SpO2_std", "SpO2_min", "SpO2_max", "SpO2_slope",
    "SpO2_diff_5", "SpO2_min_short", "SpO2_slope_short",
]

# Named feature subsets used by experiments.
FEATURE_SETS = {
    "full13": FULL13,
    "long10": [
        "HR_mean", "HR_std", "HR_min", "HR_max", "HR_slope",
        "SpO2_mean", "SpO2_std", "SpO2_min", "SpO2_max", "SpO2_slope",
    ],
    "basic4": ["HR_mean", "HR_std", "SpO2_mean", "SpO2_std"],
    "fast7": [
        "HR_mean", "HR_std", "SpO2_mean", "SpO2_std",
        "SpO2_diff_5", "SpO2_min_short", "SpO2_slope_short",
    ],
}

# The two deployed models whose scores are logged, and their cascade roles.
GATE_MODEL = "ew_gbt"
CONFIRM_MODEL = "ew_logit"
