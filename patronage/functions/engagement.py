"""Engagement features for churn analysis, derived from daily active users, feature adoption and the interaction log."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.labels import bin_labels, flag
from patronage.functions.text import trim

USERS = "daily_active_users"
ADOPTION = "feature_adoption_pct"

# Adoption bins in percent, low-usage thresholds, and engagement score weights.
ADOPTION_EDGES = (0, 25, 50, 75, 100)
ADOPTION_LEVELS = ("Low", "Medium", "High", "Very High")
LOW_ADOPTION_PCT = 30
LOW_DAILY_USERS = 20
ADOPTION_WEIGHT = 0.6
USERS_WEIGHT = 0.4


def adoption_level() -> Column:
    """Bin feature adoption into levels, returning null for values outside ``(0, 100]``."""
    return bin_labels(F.col(ADOPTION), ADOPTION_EDGES, ADOPTION_LEVELS)


def low_usage_flag() -> Column:
    """Return the heuristic churn flag: 1 if daily users or adoption is below its threshold, otherwise 0."""
    return flag((F.col(USERS) < LOW_DAILY_USERS) | (F.col(ADOPTION) < LOW_ADOPTION_PCT))


def is_support_ticket() -> Column:
    """Whether an event is a support ticket, however its type is padded or capitalized."""
    return F.lower(trim(F.col("event_type"))) == "support_ticket"


def build_engagement_features(
    available_columns: Collection[str], peak_users: Column
) -> dict[str, Column]:
    """Return the derived features, keyed by name, whose inputs are all in ``available_columns``."""
    users, adoption = F.col(USERS), F.col(ADOPTION)
    features = {
        "activity_ratio": ({USERS}, F.try_divide(users, peak_users)),
        "feature_adoption_level": ({ADOPTION}, adoption_level()),
        "engagement_score": (
            {USERS, ADOPTION},
            ADOPTION_WEIGHT * adoption + USERS_WEIGHT * users,
        ),
        "adoption_x_activity": ({USERS, ADOPTION}, adoption * users),
        "low_adoption_flag": ({ADOPTION}, flag(adoption < LOW_ADOPTION_PCT)),
    }
    return {
        name: expr
        for name, (inputs, expr) in features.items()
        if inputs.issubset(available_columns)
    }
