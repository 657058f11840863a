"""Feature encodings for ages, activity levels, interests and tags."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from clipwise.functions.arrays import coalesce_empty

# Inclusive (min, max) age range of each age group.
AGE_GROUPS = {
    "<18": (1, 18),
    "18-25": (19, 25),
    "25-35": (26, 35),
    "35-50": (36, 50),
    "50+": (51, 100),
}

# Ordinal encoding of the activity levels.
ACTIVITY_CODES = {"low": 0.0, "medium": 1.0, "high": 2.0, "very_high": 3.0}

UNKNOWN_CODE = -1.0

# Placeholder label for a missing group in reports.
NO_GROUP = "(none)"

# A term is a sequence of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def age_group(age_col: str = "age") -> Column:
    """Return the age group label, or null for ages outside 1 to 100."""
    return coalesce(
        *(
            when(col(age_col).between(*bounds), label)
            for label, bounds in AGE_GROUPS.items()
        )
    )


def encode_activity_level(
    level_col: str = "activity_level", codes: Mapping[str, float] = ACTIVITY_CODES
) -> Column:
    return coalesce(
        *(when(col(level_col) == name, code) for name, code in codes.items()),
        lit(UNKNOWN_CODE),
    )


def multi_hot_interests(
    top_interests: Sequence[str], interests_col: str = "interests"
) -> Column:
    """Multi-hot encode an array of interests, with one 0/1 element per entry of ``top_interests``."""
    interests = array_compact(coalesce_empty(interests_col))
    return array(
        *(array_contains(interests, interest) for interest in top_interests)
    ).cast("array<int>")


def interest_column_name(interest: str, index: int) -> str:
    """Return the column name for an interest, such as ``interest_chess``.

    Empty or reserved names, and names that need sanitizing, are suffixed with ``index`` to avoid collisions.
    """
    sanitized = re.sub("[^a-z0-9]", "", interest.lower())
    is_safe_name = sanitized == interest and sanitized not in ("", "flags")
    return f"interest_{sanitized}" if is_safe_name else f"interest_{sanitized}_{index}"


def join_tags(tags_col: str = "tags") -> Column:
    """Concatenate the non-null tags into a space-separated string."""
    return concat_ws(" ", tags_col)


def tokenize_tags(tags_col: str = "tags") -> Column:
    """Split an array of tags into lowercase terms, keeping duplicates and stop words."""
    return regexp_extract_all(lower(join_tags(tags_col)), lit(TERM_PATTERN), 0)
