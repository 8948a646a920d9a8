"""Business constants of the cleaning rules, kept in one place.

The outlier thresholds and the fallback values for missing dates and
countries are parameters rather than literals scattered through the
jobs, so a team can tune them without touching the transformations.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds and defaults used while staging the funnel extracts.

    count_limit: a raw count above this value is treated as an outlier and
        replaced by 0 (the value itself is kept when equal to the limit).
    mean_factor: a raw count above ``mean_factor`` times the whole-extract
        mean of its column is an outlier.
    default_date: day given to a web row whose date cannot be read or
        inferred from its campaign's leads.
    default_country: country given to a web row whose country is blank and
        cannot be inferred.
    """

    count_limit: int = 100
    mean_factor: float = 1.5
    default_date: str = "1970-01-01"
    default_country: str = "unknown"


DEFAULT_RULES = CleaningRules()
