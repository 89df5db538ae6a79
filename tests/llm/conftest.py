import os

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.queries import TOKENIZER_FILE
from tests.support import configured


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
