import datetime

from pyspark.sql import functions as F

from quarry.functions.time import epoch_local_date, epoch_text, format_epoch, local_text_to_epoch, \
    parse_time


def test_fixed_offset_and_named_zone(spark):
    # 1988-07-01 00:00 UTC: Shanghai kept daylight saving that summer (UTC+9).
    t = int(datetime.datetime(1988, 7, 1, tzinfo=datetime.timezone.utc).timestamp())
    df = spark.createDataFrame([(t,), (None,)], "t long")
    row = df.select(epoch_text("t").alias("fixed"), format_epoch("t", "Asia/Shanghai").alias("zone"),
                    epoch_text("t", suffix="+08:00").alias("suffixed"),
                    epoch_local_date("t").alias("day")).first()
    assert row["fixed"] == "1988-07-01 08:00:00"
    assert row["zone"] == "1988-07-01 09:00:00"
    assert row["suffixed"] == "1988-07-01 08:00:00 +08:00"
    assert row["day"] == datetime.date(1988, 7, 1)
    assert df.select(epoch_text("t")).collect()[1][0] is None


def test_parse_back(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("junk",)], "s string")
    got = df.select(local_text_to_epoch("s").alias("a"),
                    parse_time(F.col("s"), "yyyy-MM-dd HH:mm:ss", "UTC").alias("b")).collect()
    base = int(datetime.datetime(2024, 1, 2, 3, 4, 5, tzinfo=datetime.timezone.utc).timestamp())
    assert (got[0]["a"], got[0]["b"]) == (base - 8 * 3600, base)
    assert (got[1]["a"], got[1]["b"]) == (None, None)
