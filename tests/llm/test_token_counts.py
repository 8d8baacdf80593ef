"""Test token counts from flat binary files against their source documents."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

import numpy as np
import pytest

from hubsync.llm.token_counts import count_tokens

SEPARATOR_TOKEN_ID = 0x0102


@pytest.fixture(params=["plain", "mounted"])
def folder(request, spark, tmp_path) -> str:
    """Return the temp directory as a local path or a ViewFS URI that only Spark can resolve."""
    if request.param == "plain":
        return str(tmp_path)
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./tokens"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/tokens"


@pytest.mark.parametrize("id_bytes, block_tokens", [(2, 64), (4, 2**20)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, folder, id_bytes, block_tokens
):
    files = {
        "ended.bin": [0, 0, 61, 64, 63, 1000, 5, 5, 0],
        "sub folder/öffen%.bin": [63, 200],
    }
    expected = []
    (tmp_path / "sub folder").mkdir()
    (tmp_path / "empty.bin").touch()
    for name, lengths in files.items():
        token_ids = []
        for doc_index, length in enumerate(lengths):
            terminated = name == "ended.bin" or doc_index + 1 < len(lengths)
            expected.append(
                (name.split("/")[-1], doc_index, len(token_ids), length, terminated)
            )
            # Two adjacent IDs look like a separator if read at an odd byte offset.
            token_ids += [0x0201] * length + [SEPARATOR_TOKEN_ID] * terminated
        (tmp_path / name).write_bytes(
            np.array(token_ids, f"<u{id_bytes}").tobytes() + b"\x02"
        )

    actual = count_tokens(
        spark, folder, SEPARATOR_TOKEN_ID, id_bytes, block_tokens
    ).collect()
    assert (
        sorted((unquote(row.file).split("/")[-1], *row[1:]) for row in actual)
        == expected
    )


def test_empty_directory_returns_no_rows(spark, folder):
    assert count_tokens(spark, folder, SEPARATOR_TOKEN_ID).count() == 0
