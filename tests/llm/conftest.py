import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                     StructField("source", StringType()), StructField("n_chars", LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table like ``documents`` from (doc_id, text) pairs."""
    def build(rows, lang="en"):
        return spark.createDataFrame([(i, t, lang, "src", len(t or "")) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Write tables to a folder of <table>.parquet, as the named jobs read them."""
    def write(**tables):
        folder = tmp_path_factory.mktemp("tables")
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write


# Odd texts every operator has to take: missing, empty, blank, very long, repeated, without letters.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "word " * 30_000), (5, "same text here"), (6, "same text here"),
       (6, "same text here"), (None, "no id at all"), (None, None), (7, "Ünïcödé ÀÉ 漢字"), (8, "12 34 !!")]


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(ODD)
