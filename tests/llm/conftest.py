"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.llm.jobs import TOKENIZER_FILE

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "salt row identity digest shard copies size number least elected fingerprint content prompt "
    "start weight draw limit guess serial first_copy lot rows run spacing a.b"
).split()


@pytest.fixture
def clashing():
    """Add columns whose names could collide with an operator's internal columns."""
    return lambda df: df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture
def documents(frame, clashing):
    """Create a documents DataFrame with conflicting columns from (doc_id, text) pairs."""
    return lambda rows: clashing(frame("doc_id long, text string", *rows))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Encode text to token IDs by calling the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
