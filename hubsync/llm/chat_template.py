"""Chat template for rendering conversation turns as text and parsing them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    url_decode,
    url_encode,
    zip_with,
)

ESCAPE = "\\"

# Characters that can appear in a URL-encoded role.
_ROLE_CHARACTER = r"[A-Za-z0-9.*_+%-]"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Text is escaped so it cannot inject or terminate a turn: backslashes are doubled, and a
    backslash is inserted after the first character of any embedded marker. Roles are URL-encoded.
    With ``learn_closing``, the loss mask also covers the closing marker of an assistant response.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"
    learn_closing: bool = False

    def __post_init__(self) -> None:
        for marker in (self.opening, self.closing):
            overlaps = any(
                marker.endswith(marker[:size]) for size in range(1, len(marker))
            )
            if len(marker) < 2 or ESCAPE in marker or overlaps:
                raise ValueError(
                    f"The marker {marker!r} must have two or more characters and no backslash,"
                    " and must not end as it begins."
                )
        if not self.separator or re.match(_ROLE_CHARACTER, self.separator):
            raise ValueError(
                f"The separator {self.separator!r} could be part of a role."
            )

    def header(self, role: Column) -> Column:
        """Return the turn header: opening marker, URL-encoded role and separator."""
        return concat(lit(self.opening), url_encode(role), lit(self.separator))

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn, escaping its text."""
        escaped = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
        for marker in (self.opening, self.closing):
            escaped = replace(
                escaped, lit(marker), lit(marker[0] + ESCAPE + marker[1:])
            )
        return concat(self.header(role), escaped, lit(f"{self.closing}\n"))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered turns into an array of structs with the original ``role`` and ``text``."""
        delimiters = map(re.escape, (self.opening, self.separator, self.closing))
        turn_pattern = lit("(?s){}(.*?){}(.*?){}\n".format(*delimiters))

        def decode_turn(role: Column, text: Column) -> Column:
            return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

        roles, texts = (
            regexp_extract_all(rendered, turn_pattern, group) for group in (1, 2)
        )
        return zip_with(roles, texts, decode_turn)


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``ChatTemplate.render``."""
    return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")
