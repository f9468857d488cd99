import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stridelake.llm.queries import training_vocabulary


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def generated(data_root) -> list[tuple]:
    """Return the smallest generated corpus as (doc_id, text) rows."""
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary():
    return training_vocabulary()


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a reference encoder that tokenizes a full text with `tokenizers` and appends the end token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
