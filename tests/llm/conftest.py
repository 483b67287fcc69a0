import os
from collections.abc import Callable
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import TOKENIZER_FILE, load_corpus_tokenizer
from tallyhouse.llm.tokenizer import Tokenizer
from tests.llm.support import (
    Document,
    frame,
    make_edge_case_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[Document]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_rows: list[Document]) -> DataFrame:
    return with_clashing_columns(frame(spark, odd_rows))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return frame(spark, [])


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession, tokenizer_folder: Path) -> Tokenizer:
    return load_corpus_tokenizer(spark, str(tokenizer_folder))


@pytest.fixture(scope="session")
def library_ids(tokenizer_folder: Path) -> Callable[[str | None], list[int]]:
    """A reference encoder that returns the token ids for a full text directly from the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_folder / TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
