import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                        StructField("word", StringType()), StructField("n_tokens", StringType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) rows, with further columns named like those of results."""
    return lambda rows: spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


#: Made-up texts: null, empty, repeated rows, shared ids, odd white space, special tokens, a long text.
ODD_ROWS = [(1, None), (2, ""), (3, "one two  three\n\nfour <|endoftext|> five"), (3, "one two  three\n\nfour <|endoftext|> five"),
            (None, "no id"), (4, " \t lead and tail \x1c "), (5, "漢字 naïve Σ don't 12 "), (3, "same id, other text"),
            (6, "word " * 5000), (7, "x" * 5000)]


@pytest.fixture(scope="session")
def odd_rows():
    return ODD_ROWS
