"""Comfort thresholds for the seven KPIs, and plausibility bounds for readings."""

from typing import NamedTuple

BUILT_IN_PROFILE = "trapezoid"
PRESSURE_DELTA = "surface_pressure_delta"


class ComfortCurve(NamedTuple):
    """The (start, end) bounds of a KPI's slopes and peak. A half trapezoid omits one slope."""

    pos_slope: tuple[int, int] | None
    peak: tuple[int, int]
    neg_slope: tuple[int, int] | None

    def bounds(self, segments: tuple[str, ...] | None = None) -> dict[str, int]:
        """Return ``<segment>_start`` and ``<segment>_end`` for each defined segment.

        Defaults to all segments, from left to right.
        """
        return {
            f"{segment}_{side}": bound
            for segment in segments or self._fields
            for side, bound in zip(("start", "end"), getattr(self, segment) or ())
        }


# The curves of the built-in profile, in °C, hPa, hPa, index points, %, % and km/h.
CURVES = {
    "apparent_temperature": ComfortCurve((10, 15), (15, 22), (22, 26)),
    "surface_pressure": ComfortCurve((1010, 1020), (1020, 1030), None),
    PRESSURE_DELTA: ComfortCurve((-5, 3), (3, 5), None),
    "european_aqi": ComfortCurve(None, (0, 25), (25, 100)),
    "cloud_cover": ComfortCurve(None, (0, 50), (50, 90)),
    "relative_humidity_2m": ComfortCurve((30, 40), (40, 60), (60, 80)),
    "wind_speed_10m": ComfortCurve((0, 12), (12, 19), (19, 39)),
}

METRICS = tuple(CURVES)
SCORE_COLUMNS = tuple(f"{metric}_score" for metric in METRICS)

# Optimal range (inclusive) of each directly measured KPI.
OPTIMAL_RANGES = {
    metric: curve.peak for metric, curve in CURVES.items() if metric != PRESSURE_DELTA
}

# Physically plausible ranges (inclusive), in °C, hPa and km/h.
REALISTIC_RANGES = {
    "apparent_temperature": (-20.0, 45.0),
    "surface_pressure": (954.4, 1060.8),
    "wind_speed_10m": (0.0, 118.0),
}

# Maximum plausible absolute pressure change in hPa, keyed by elapsed hours.
REALISTIC_PRESSURE_CHANGE = {1: 5.0, 24: 40.0}
