import os

import pytest
from tokenizers import Tokenizer

from playtally.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def large_crawl() -> str:
    """Return the path to a test dataset with 10,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID (2)."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
