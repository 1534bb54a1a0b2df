"""Calibration factors and valid ranges per reading type."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TypeProfile:
    """Calibration is `value * multiplier + offset`. Uncalibrated values from `low` to `high` inclusive are valid."""

    multiplier: float = 1.0
    offset: float = 0.0
    low: float | None = None
    high: float | None = None


# Reading types missing from a profile are neither calibrated nor range-checked.
Profile = Mapping[str, TypeProfile]

# The factors and ranges that jobs apply by default.
DEFAULT_PROFILE: Profile = {
    "temperature": TypeProfile(1.02, -0.5, low=15, high=40),
    "humidity": TypeProfile(0.98, 0.3, low=10, high=90),
}

# Alternative factors and ranges that also cover soil and light sensors.
EXTENDED_PROFILE: Profile = {
    "temperature": TypeProfile(1.02, 0.5, low=10, high=50),
    "humidity": TypeProfile(0.98, 1.0, low=20, high=90),
    "soil_moisture": TypeProfile(1.0, 0.0, low=0, high=100),
    "light_intensity": TypeProfile(1.1, 0.0, low=100, high=2000),
}

PROFILES: Mapping[str, Profile] = {
    "default": DEFAULT_PROFILE,
    "extended": EXTENDED_PROFILE,
}
