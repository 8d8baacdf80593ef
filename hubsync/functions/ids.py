"""Deterministic hub ids derived from business keys.

A record gets the same id across task retries, resumed runs and later runs, so resending it
updates it instead of creating a duplicate, and ids never have to be requested from the hub.
"""

from __future__ import annotations

from hubsync.functions.sql import literal
from hubsync.functions.text import is_full_match

_HUB_ID_PATTERN = "[A-Za-z][A-Za-z0-9]{10}"

# Id prefixes reserved for record types with one record per user; hashed ids never use them.
USER_RECORD_PREFIXES = {"entity": "Y", "enrollment": "Z"}
_HASHED_ID_PATTERN = "[A-Xa-z][A-Za-z0-9]{10}"


def is_hub_id(text: str) -> str:
    """Check whether the string is a letter followed by ten letters or digits."""
    return is_full_match(text, _HUB_ID_PATTERN)


def business_key(*parts: str) -> str:
    """Join the parts with '|', escaping them so that different parts produce different keys."""
    escaped = (
        rf"coalesce(replace(replace(CAST({part} AS STRING), '\\', '\\\\'), '|', '\\|'), '\\N')"
        for part in parts
    )
    return f"concat_ws('|', {', '.join(escaped)})"


def stable_id(record_type: str, *key_parts: str) -> str:
    """Derive a deterministic id from a record type and its business key.

    The id is the first pattern match in the key's Base64 SHA-256 digest with punctuation removed,
    which is uniformly distributed over about 2^65 ids.
    """
    digest = f"base64(unhex(sha2(concat({literal(record_type)}, ':', {business_key(*key_parts)}), 256)))"
    return f"regexp_extract(replace(replace({digest}, '+'), '/'), '{_HASHED_ID_PATTERN}', 0)"


def user_record_id(record_type: str, user_id: str) -> str:
    """Derive the id of a user's single record of the given type.

    The user id is encoded in base 36, so ids of different users cannot collide.
    Only user ids that are negative or above roughly 10^15 fall back to hashing.
    """
    encoded_id = f"concat('{USER_RECORD_PREFIXES[record_type]}', lpad(conv({user_id}, 10, 36), 10, '0'))"
    return f"IF({user_id} BETWEEN 0 AND {36**10 - 1}, {encoded_id}, {stable_id(record_type, user_id)})"
