"""Strict string matching and parsing. Malformed input, including padded strings, parses to null."""

from __future__ import annotations

import string

DIGITS_PATTERN = "[0-9]{1,18}"
INTEGER_PATTERN = f"-?{DIGITS_PATTERN}"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"

_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}_]"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches; unlike ``$``, this rejects a trailing newline."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def has_word(text: str, pattern: str) -> str:
    """Check for a whole-word match, with no adjacent letter, combining mark, digit or underscore."""
    return f"({text} RLIKE r'(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})')"


def as_integer(text: str) -> str:
    """Parse an optional minus sign and up to 18 ASCII digits as a bigint."""
    return f"IF({is_full_match(text, INTEGER_PATTERN)}, CAST({text} AS BIGINT), NULL)"


def as_number(text: str) -> str:
    """Parse an integer string with an optional fractional part as a double."""
    return f"IF({is_full_match(text, NUMBER_PATTERN)}, CAST({text} AS DOUBLE), NULL)"


def parse_unsigned(text: str) -> str:
    """Parse an ASCII digit string of any length as a bigint, returning null on overflow."""
    return f"IF({is_full_match(text, '[0-9]+')}, try_cast({text} AS BIGINT), NULL)"


def as_flag(text: str) -> str:
    """Return true for exactly 'true' and false for any other string."""
    return f"({text} = 'true')"


def normalize_name(text: str) -> str:
    """Trim spaces and lowercase ASCII letters, preserving accents. Empty names become null."""
    normalized = f"translate(trim({text}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"nullif({normalized}, '')"
