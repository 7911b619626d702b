from pyspark.sql import functions as F

from tidemark.functions.dates import timestamp_text
from tidemark.sources.lines import split_fields


def test_long_quoted_field_is_one_field(spark):
    line = '1|"' + 'a|""b' * 40_000 + '"|x'
    assert spark.createDataFrame([(line,)], "line string").select(F.size(split_fields(F.col("line"))).alias("n")).first().n == 3


def test_zoneless_time_is_written_as_it_is(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-01-01 14:05:06.12')) AS t")
        found = [r.t for r in times.select(timestamp_text(F.col("t")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2024-03-10 02:30:00.000000", "2024-01-01 14:05:06.120000"]
