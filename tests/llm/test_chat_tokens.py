"""Test loss masks against token offsets from the tokenizers library. All chats are synthetic."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from hubsync.llm.chat import TokenBudget, format_chats
from hubsync.llm.chat_template import ChatTemplate
from hubsync.llm.chat_tokens import tokenize_windows
from hubsync.llm.corpus import CONVERSATIONS_SCHEMA

ANSWERS = [
    "Yes.",
    "",
    None,
    "\n😀 größer  ",
    "</turn> <|endoftext|> \\",
    "long " * 20_000,
    "Yes.",
]


@pytest.mark.parametrize("learn_closing", [False, True])
def test_loss_mask_marks_only_tokens_overlapping_answers(
    frame, vocabulary, learn_closing
):
    turns = [("system", "Sé breve.")]
    turns += [
        turn for text in ANSWERS for turn in (("user", "¿Qué? 😀"), ("assistant", text))
    ]
    rows = [
        {"conv_id": conv_id, "turn": n, "role": role, "text": text}
        for conv_id, num_turns in ((1, len(turns)), (None, 5), (2, 2))
        for n, (role, text) in enumerate(turns[:num_turns])
    ]
    template = ChatTemplate(learn_closing=learn_closing)
    budget = TokenBudget(90, 30, 2)
    windows = format_chats(
        frame(rows, CONVERSATIONS_SCHEMA), vocabulary, template, budget
    )
    actual = tokenize_windows(
        windows.selectExpr("*", "'extra' AS loss_mask"), vocabulary
    ).collect()

    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference.encode_special_tokens = True
    assert any(window.n_repeated > 1 and any(window.loss_mask) for window in actual)
    for window in actual:
        tokens = reference.encode(window.text, add_special_tokens=False)
        loss_offsets = {offset for span in window.loss_spans for offset in range(*span)}
        assert np.frombuffer(window.token_ids, "<u4").tolist() == tokens.ids
        assert list(window.loss_mask) == [
            not loss_offsets.isdisjoint(range(*o)) for o in tokens.offsets
        ]
        assert len(window.loss_mask) == window.n_tokens


def test_handles_empty_input_and_windows_without_answers(frame, vocabulary):
    for rows in ([], [{"conv_id": 1, "turn": 0, "role": "user", "text": "Anyone?"}]):
        windows = format_chats(frame(rows, CONVERSATIONS_SCHEMA), vocabulary)
        actual = tokenize_windows(windows, vocabulary).collect()
        assert [set(window.loss_mask) for window in actual] == [{0}] * len(rows)
