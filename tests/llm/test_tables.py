"""The filter that keeps rows without a partner out of a join."""

from pyspark.sql import functions as F

from featurepanel.llm.tables import key_filter


def test_key_filter_loses_no_key(spark):
    hashed = spark.range(4000).select("id", F.xxhash64("id").alias("h"))
    for log_bits, most in ((26, 5), (8, 4000)):
        let_through = key_filter(hashed.where("id < 500"), "h", log_bits)
        found = {r.id for r in hashed.where(let_through(F.col("h"))).collect()}
        assert found >= set(range(500)) and len(found) <= 500 + most
    none = key_filter(hashed.where("false"), "h")
    assert hashed.where(none(F.col("h"))).count() == 0
    assert spark.createDataFrame([(None,)], "h long").where(let_through(F.col("h"))).count() == 0
