from pyspark.sql import functions as F

from outagelink.functions.text import clean_address, clean_message, form_encode


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


def test_clean_address(spark):
    assert _one(spark, clean_address, "12 O'Neil St #4-B.") == "12 ONeil St 4B."
    assert _one(spark, clean_address, "Cañon 1/2") == "Caon 12"
    assert _one(spark, clean_address, "a\nb\tc") == "a\nbc"


def test_clean_address_is_idempotent(spark):
    df = spark.createDataFrame([("12 O'Neil St #4-B. é x",), (None,)], "v string")
    once = df.select(clean_address("v").alias("v"))
    twice = once.select(clean_address("v").alias("v"))
    assert once.collect() == twice.collect()


def test_clean_message(spark):
    assert _one(spark, clean_message, "a\\u00a0b") == "a b"
    assert _one(spark, clean_message, "a b") == "ab"
    assert _one(spark, clean_message, "t\tx\x7fé") == "t\tx"
    assert _one(spark, clean_message, "We've\r\n\x0b\x0cdone") == "We've\r\n\x0b\x0cdone"


def test_form_encode(spark):
    assert _one(spark, form_encode, "12 O'Neil St #4-B ñ*._~") == "12+O%27Neil+St+%234-B+%C3%B1*._%7E"
