"""File formats with read and write options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Format:
    """A Spark data source and its options."""

    name: str
    write: Mapping[str, str] = field(default_factory=dict)
    read: Mapping[str, str] = field(default_factory=dict)


_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = Format("parquet")
ZSTD_PARQUET = Format("parquet", {"compression": "zstd"})

# Null is written as an empty field and the empty string as "". Spark's reader distinguishes them
# only if nullValue is a sentinel that never occurs in the data.
CSV = Format(
    "csv",
    _CSV_OPTIONS,
    {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)

# JSON Lines, with null fields either omitted or included.
JSON = Format("json", _TIMESTAMP_OPTIONS, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"})
JSON_WITH_NULLS = Format("json", {**JSON.write, "ignoreNullFields": "false"}, JSON.read)
GZIPPED_JSON = Format("json", {**JSON.write, "compression": "gzip"}, JSON.read)
