"""Column expressions shared by the operators and jobs."""

from chartwise.functions.scalar import (
    categorize, composite_key, label_matches, nan_to_null, safe_divide,
)
from chartwise.functions.text import REPO_URL_PATTERN, repo_url_matches
from chartwise.functions.time import (
    age_at, day_index, elapsed_hours, hour_bucket, hour_index, shift_hours,
)

__all__ = [
    "categorize", "composite_key", "label_matches", "nan_to_null", "safe_divide",
    "REPO_URL_PATTERN", "repo_url_matches",
    "age_at", "day_index", "elapsed_hours", "hour_bucket", "hour_index", "shift_hours",
]
