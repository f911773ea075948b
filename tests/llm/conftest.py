import pytest

from foldspar.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def rank_file():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def definition_file():
    return tokenizer_file("byte_bpe_50k.json")
