"""Business rules for classifying and normalizing learning system fields."""

from __future__ import annotations

from hubsync.functions.sql import first_matching_label
from hubsync.functions.text import has_word

# Course name substrings that determine the category; the first matching entry takes precedence.
CATEGORY_MARKERS = {"MEDICAL": "-Med-", "MANAGEMENT": "-Mgt-"}

# Words in a grade item's name that determine its stage: pre, pré (NFC or NFD) and post.
STAGE_PATTERNS = {"PRE_TEST": r"[Pp]r(?:e|\x{e9}|e\x{301})", "POST_TEST": "[Pp]ost"}

PROFILE_LABEL_LENGTH = 100


def course_category(course_name: str) -> str:
    """Classify a course name as MEDICAL, MANAGEMENT or null, ignoring ASCII case only."""
    return first_matching_label(
        {
            category: f"{course_name} RLIKE '(?i){marker}'"
            for category, marker in CATEGORY_MARKERS.items()
        }
    )


def course_stage(item_name: str) -> str:
    """Classify a grade item name as PRE_TEST, POST_TEST or null."""
    return first_matching_label(
        {
            stage: has_word(item_name, pattern)
            for stage, pattern in STAGE_PATTERNS.items()
        }
    )


def clean_profile_label(text: str) -> str:
    """Truncate a profile field to the snapshot column's width, mapping 'unassigned' to null."""
    return f"substring(nullif({text}, 'unassigned'), 1, {PROFILE_LABEL_LENGTH})"


def percentage(grade: str, max_grade: str) -> str:
    """Convert a grade to a percentage rounded to two decimals, or null if it is not finite."""
    percent = f"({grade} / nullif({max_grade}, 0) * 100)"
    return f"IF(abs({percent}) < double('inf'), round({percent}, 2), NULL)"


def completion_status(state: str) -> str:
    """Map a completion state to the hub's option code: '0' if incomplete or null, else '1'."""
    return f"IF({state} <> 0, '1', '0')"
