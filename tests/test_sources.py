import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from featurepanel.sources import (
    dataset_path,
    empty_table,
    entity_range,
    literal_select,
    local_table,
    new_workspace,
    preview,
    query,
    read_dataset,
    shared_root,
    to_pandas,
    write_dataset,
)
from featurepanel.sources.tables import ResultTooLarge


def test_dataset_path():
    assert dataset_path("gs://bucket", "enjoy") == "gs://bucket/data/enjoy.parquet"
    assert dataset_path("file:///x/", "enjoy", "pq") == "file:///x/data/enjoy.pq"
    with pytest.raises(ValueError):
        dataset_path("/x", "a/b")


def test_round_trip_single_file_and_modes(spark):
    root = tempfile.mkdtemp(prefix="ds-", dir="/tmp")
    df = spark.createDataFrame([(1, "a", float("nan")), (2, None, 1.5), (2, None, 1.5)], "k bigint, s string, x double")
    path = write_dataset(df.repartition(4), root, "t", single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
    back = read_dataset(spark, root, "t")
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    write_dataset(df, root, "t", mode="append")
    write_dataset(df, root, "t", mode="ignore")
    assert read_dataset(spark, root, "t").count() == 6
    with pytest.raises(AnalysisException):
        write_dataset(df, root, "t", mode="error")
    assert read_dataset(spark, root, "t").count() == 6
    write_dataset(df, root, "fresh", mode="ignore")
    assert read_dataset(spark, root, "fresh").count() == 3
    with pytest.raises(ValueError):
        write_dataset(df, root, "t", mode="upsert")


def test_file_uri_root(spark):
    root = "file://" + tempfile.mkdtemp(prefix="bucket-", dir="/tmp")
    df = spark.createDataFrame([(1,)], "k bigint")
    write_dataset(df, root, "x")
    assert read_dataset(spark, root, "x").collect()[0].k == 1


def test_tables(spark):
    assert literal_select(spark, hello="spark").collect()[0].hello == "spark"
    empty = empty_table(spark, "id string, name int, attr_one double, attr_two double")
    assert empty.count() == 0 and [f.dataType.simpleString() for f in empty.schema] == ["string", "int", "double", "double"]
    assert all(f.nullable for f in empty.schema)
    lookup = local_table(spark, [("consumer", "bronze")], "segment string, tier string")
    assert lookup.collect()[0].tier == "bronze"
    ids = entity_range(spark, 5, 2).collect()
    assert [(r.id, r.gid) for r in ids] == [(i, str(i)) for i in range(5)]
    assert entity_range(spark, 0).count() == 0


def test_query_and_preview(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (5,), (4,), (6,)], "k bigint")
    out = query(spark, "SELECT k FROM t WHERE k > 2", {"t": df})
    assert sorted(r.k for r in out.collect()) == [3, 4, 5, 6]
    assert [r.k for r in preview(df, 5, order=["k"]).collect()] == [1, 2, 3, 4, 5]
    assert preview(df.limit(2), 5).count() == 2


def test_to_pandas_refuses_large_results(spark):
    df = spark.range(10)
    assert len(to_pandas(df, 10)) == 10
    with pytest.raises(ResultTooLarge):
        to_pandas(df, 9)


def test_workspace(spark):
    root = shared_root(spark)
    a, b = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert a != b and a.startswith(root)


def test_audit_and_store(spark):
    from featurepanel.operators.workflow import audit_and_store

    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id bigint")
    right = spark.createDataFrame([(1, 3.0), (2, None)], "id bigint, f_0 double")
    root = "file://" + tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    out = audit_and_store(left, right, "id", "f_0", root, "enjoy")
    assert [tuple(r) for r in out.collect()] == [(2, 1, 1, 2, 2)]
    assert read_dataset(spark, root, "enjoy").count() == 1


def test_run_microbatch(spark):
    from pyspark.sql import functions as F

    from featurepanel.streaming import file_stream, run_microbatch

    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    spark.createDataFrame([(1,), (2,)], "k bigint").write.mode("overwrite").parquet(src + "/a")
    out, ckpt = src + "_out", src + "_ckpt"
    stream = file_stream(spark, src + "/a", "k bigint")
    run_microbatch(stream, lambda d: d.withColumn("k2", F.col("k") * 2), out, ckpt)
    run_microbatch(file_stream(spark, src + "/a", "k bigint"), lambda d: d.withColumn("k2", F.col("k") * 2), out, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, 2), (2, 4)]
