"""Validation and event detection thresholds. The defaults suit major currency pairs quoted to five decimals."""

from dataclasses import dataclass

POINTS_PER_UNIT = 100_000
PIPS_PER_UNIT = 10_000


@dataclass(frozen=True)
class QuoteLimits:
    """Validation limits. All bounds are inclusive."""

    min_price: float = 0.5
    max_price: float = 2.5
    elevated_spread: float = 0.005
    max_spread: float = 0.02
    max_repeated_timestamps: int = 100
    max_missing_hours: int = 6
    friday_close_hour: int = 21


@dataclass(frozen=True)
class EventThresholds:
    """Thresholds that a per-second bar must exceed to trigger a market event."""

    price_jump: float = 0.0005
    feed_gap_seconds: int = 300
    wide_spread: float = 0.005


DEFAULT_LIMITS = QuoteLimits()
DEFAULT_THRESHOLDS = EventThresholds()
