"""The split rule against a plain statement of it, on generated strings."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.functions import split_fields


def expected_fields(text: str, sep: str) -> list[str]:
    """Cut at every separator, then drop trailing empty fields (an empty text keeps its one field)."""
    if text == "":
        return [""]
    fields = text.split(sep)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


TEXTS = st.lists(st.text(alphabet=" \t,ab\r\né", max_size=12), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_split_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    for sep in (" ", "\t", ","):
        got = [r["f"] for r in df.select(split_fields(F.col("value"), sep).alias("f")).collect()]
        assert got == [expected_fields(t, sep) for t in texts]
