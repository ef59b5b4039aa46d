import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("score", T.StringType()),
                          T.StructField("mark", T.StringType()), T.StructField("kept", T.StringType()),
                          T.StructField("spans", T.StringType()), T.StructField("text_hash", T.StringType())])


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from ``(doc_id, text)`` pairs, with extra columns named like the operators' own."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "s", "m", "k", "p", "h") for i, t in rows], DOCUMENTS)
