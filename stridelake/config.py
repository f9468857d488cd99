"""Configurable rules and default settings shared by all jobs."""

from dataclasses import dataclass, field

# Valid day types in the nutrition log.
RUN_DAY_TYPES = ("Run Only", "Lift + Run")
NO_RUN_DAY_TYPES = ("Rest", "Lift Only")
DAY_TYPES = ("Rest", "Run Only", "Lift Only", "Lift + Run")

# Track and road distances, in metres, that a measured rep is snapped to.
STANDARD_DISTANCES_M = (
    200,
    300,
    400,
    500,
    600,
    800,
    1000,
    1200,
    1500,
    1609,
    2000,
    3000,
    5000,
)

# Minimum and maximum heart rate expected from a working monitor, in beats per minute.
PLAUSIBLE_HR = (40, 220)

# Upper bounds of heart-rate zones 1 to 4, as a percentage of maximum heart rate.
ZONE_BOUNDS_PCT = (60, 70, 80, 90)

DEFAULT_HR_MAX = 190
DEFAULT_FRESHNESS_DAYS = 7


@dataclass(frozen=True)
class RepRules:
    """Thresholds for detecting hard reps in an interval session."""

    # Half-width of the centred moving average used to smooth speed.
    smooth_half_window_s: int = 6

    # A run's easy and fast speeds are quantiles of its smoothed speed while moving.
    moving_speed_m_s: float = 1.0
    easy_quantile: float = 0.25
    fast_quantile: float = 0.90
    min_contrast: float = 1.25

    # Fast samples at most this far apart are merged into one effort.
    merge_gap_s: int = 8

    # An effort's core speed excludes both ends; the surrounding speed is measured at an offset from the effort.
    core_trim_s: int = 10
    beside_from_s: int = 12
    beside_to_s: int = 40
    edge_search_s: int = 16

    # Minimums for an effort to qualify as a rep, and for a run to qualify as a workout.
    min_rep_s: float = 30
    min_rep_m: float = 100
    min_speed_vs_usual: float = 1.10
    min_reps: int = 2

    # GPS distance on a track is off by a few percent, so close matches snap to the standard distance.
    standard_distances_m: tuple[int, ...] = STANDARD_DISTANCES_M
    snap_ratio: float = 1.1


@dataclass(frozen=True)
class Settings:
    """Build configuration."""

    hr_max: int = DEFAULT_HR_MAX
    freshness_warn_days: int = DEFAULT_FRESHNESS_DAYS
    reps: RepRules = field(default_factory=RepRules)

    def __post_init__(self) -> None:
        if self.hr_max <= 0:
            raise ValueError(f"hr_max must be positive, got {self.hr_max}")
        if self.freshness_warn_days < 0:
            raise ValueError(
                f"freshness_warn_days must not be negative, got {self.freshness_warn_days}"
            )
