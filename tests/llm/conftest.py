import pytest
from tokenizers import Tokenizer

from regionfeed.llm.queries import TOKENIZER
from regionfeed.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
