import os

import pytest

from curbline.llm.queries import RANKS_FILE, TOKENIZER_FILE
from curbline.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ranks_file(tokenizer_file) -> str:
    return vocabulary_path(RANKS_FILE)
