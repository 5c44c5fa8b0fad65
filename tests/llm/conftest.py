import pytest
from tokenizers import Tokenizer

from tablemimic.llm.queries import BYTE_VOCABULARY
from tablemimic.llm.tokens import DocumentEncoder, get_vocabulary_path


@pytest.fixture(scope="session")
def encoder():
    return DocumentEncoder(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that runs ``tokenizers`` on the full text and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_VOCABULARY)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
