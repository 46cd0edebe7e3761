"""Results do not depend on the session time zone."""

import pytest

from compare import diff


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_dates(new_york):
    from pyspark.sql import functions as F

    from logtide.operators.windows import utc_date

    row = new_york.sql("SELECT timestamp'2024-01-02 03:00:00+00:00' AS t").select(utc_date(F.col("t")).alias("d")).first()
    assert str(row["d"]) == "2024-01-02"
