"""Whitening against exact fractions and numpy, on vectors made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurepanel.llm import jobs, whitening

VECTORS = "vec_id long, embedding array<double>, n long"


def wide_table(seed=4, rows=300, width=6):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(rows, width)) @ rng.normal(size=(width, width)) + rng.normal(size=width)
    table = [(i, row.tolist(), 0) for i, row in enumerate(mixed)]
    # A third of the rows repeat one vector.
    return table + [(1000 + i, table[0][1], 0) for i in range(150)]


def test_whitened_embeddings_equal_numpy(spark, tmp_path):
    rows = wide_table()
    odd = [(2000, None, 0), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (2002, [float("nan")] * 6, 0), (2003, [float("inf")] * 6, 0), (None, rows[1][1], 0), (1, rows[1][1], 0)]
    spark.createDataFrame(rows + odd, VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 4 * (len(rows) + 2)

    x = np.array([[int(np.floor(256 * v)) for v in row] for _, row, _ in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(found.n) == {n}
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(1, 5):
        own = found[(found.component == k) & found.vec_id.notna()].drop_duplicates("vec_id").set_index("vec_id").loc[[r[0] for r in rows]]
        want = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own.whitened, want, atol=1e-9) or np.allclose(own.whitened, -want, atol=1e-9)
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert own.explained.iloc[0] == pytest.approx(values[-k] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_covariances_stay_exact_beside_huge_values(spark):
    rows = [[1, 2, 3], [2, 2, 5], [10**15, 7, 3], [10**15 + 1, 1, 1]]
    model = whitening.fit_whitening(spark.createDataFrame([(r,) for r in rows + rows], "vector array<long>"), 3)
    columns = list(zip(*rows))
    means = [Fraction(sum(c), 4) for c in columns]
    first = sum((v - means[0]) ** 2 for v in columns[0]) / 4
    assert model.n == 4 and model.variances[0] == pytest.approx(float(first), rel=1e-14)
    centred = np.array([[v - c for v in column] for column, c in zip(columns, [0, 1, 2])]).T
    totals = whitening.square_totals(centred)
    assert totals[0, 0] == sum(v**2 for v in columns[0]) and totals[1, 2] == sum((a + b - 3) ** 2 for a, b in zip(columns[1], columns[2]))


def test_vectors_without_variance_or_of_unequal_length(spark, tmp_path):
    same = spark.createDataFrame([(1, [5]), (2, [5, 0]), (3, None)], "vec_id long, vector array<long>")
    model = whitening.fit_whitening(same, 4)
    assert model.n == 1 and model.identity_error is None
    found = same.select("vec_id", whitening.whitened(F.col("vector"), model).alias("w")).collect()
    assert [r.w and (r.w.components, r.w.deviation) for r in sorted(found)] == [([None, None], 0), ([None, None], 0), None]
    assert whitening.fit_whitening(same.where("vec_id = 3")) is None
    spark.createDataFrame([], VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_deviation_is_null_beyond_64_bits(spark):
    table = spark.createDataFrame([([0],), ([2**40],), ([7],)], "vector array<long>")
    model = whitening.fit_whitening(table, 1)
    found = [r.d for r in table.select(whitening.whitened(F.col("vector"), model)["deviation"].alias("d")).collect()]
    assert found == [None, None, None]
