"""Shared tokenizer fixture."""

import pytest

from frontage.llm.pieces import TokenizerFile
from frontage.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> TokenizerFile:
    return TokenizerFile.named(request.param)
