"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied with each other. Two kinds of product
alternate instead: X times a direction gives one number per row, and X transposed
times these numbers gives a direction again. Both happen in one pass, and only sums
with one entry per dimension come back. The numbers per row are not stored: every
left vector is X times a known direction, so it is made orthogonal to all earlier
ones by changing that direction. After as many passes as there are dimensions, the
singular values and right vectors of the small bidiagonal matrix give the
components of the covariance and the deviation along each.

Entries are first rounded down to multiples of 1 / ``STEPS``, as whole numbers, so
that counts, sums and distances from the mean are exact. Rows are packed into
blocks in the shared checkpoint folder, which all passes read.

Rows whose vector is missing, holds a missing, non-finite or absurdly large entry,
or has another number of entries than the longest vector are left out. Repeated
rows count each time. Directions without deviation can't be whitened and give no
rows, so equal vectors, a single one or an empty table give an empty result. Extra
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import materialize
from epiframe.tables import read_table

COMPONENTS = 32
STEPS = 64
OFFSET = 1_000_000
#: Entries beyond this are as useless as infinite ones.
LARGEST = 1e12
#: Singular values below this part of the greatest are rounding errors.
NOTHING = 1e-7
SEED = 7

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double")


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the rounded entries ``x`` of every usable row."""
    entries = F.col("embedding").cast("array<double>")
    # NaN is greater than every number
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    whole = F.when(finite, F.transform(entries, lambda c: F.floor(STEPS * c) + OFFSET))
    rows = embeddings.select(F.col("vec_id").cast("long"), whole.alias("x")).where("x is not null")
    return rows.where(F.size("x") == (rows.agg(F.max(F.size("x"))).first()[0] or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all equally long, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pack_rows(rows: DataFrame) -> DataFrame:
    """Blocks of many rows: their ids and their entries, one after another."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0).to_numpy().tobytes()], pa.binary()),
                     pa.array([matrix(batch.column(1)).astype("<i8").tobytes()], pa.binary())],
                    ["ids", "x"])
    return rows.mapInArrow(pack, "ids binary, x binary")


def add_up(blocks: DataFrame, measure) -> np.ndarray:
    """The sum of the arrays that ``measure`` makes of all blocks' entries. Each task
    adds up its own first."""
    def partial(batches):
        total = None
        for batch in batches:
            for x in batch.column(0):
                part = measure(np.frombuffer(x.as_py(), "<i8"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(total, pa.float64())],
                ["place", "part"])
    summed = (blocks.select("x").mapInArrow(partial, "place int, part double")
              .groupBy("place").agg(F.sum("part")).collect())
    return np.array([part for _, part in sorted(summed)])


def make_orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        for other in others:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(blocks: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows, greatest first, and the right vectors."""
    size = len(sums)

    def product(direction: np.ndarray) -> tuple[np.ndarray, float]:
        """X transposed times X ``direction``, and the squared length of the latter."""
        def measure(x):
            centred = (n * x.reshape(-1, size) - sums) / n
            along = centred @ direction
            return np.append(along @ centred, along @ along)
        found = add_up(blocks, measure)
        return found[:-1], found[-1]

    draw = np.random.default_rng(SEED)
    right, left, images = [], [], []  # left vectors as X times a direction; images: X' times them
    small = np.zeros((size, size))
    follow = draw.standard_normal(size)
    for step in range(size):
        follow = make_orthogonal(follow, right)
        right.append(follow / np.linalg.norm(follow))
        direction = right[-1]
        image, squared = product(direction)
        for _ in range(2):
            for other, (vector, its_image) in enumerate(zip(left, images)):
                shared = vector @ image
                direction, image = direction - shared * vector, image - shared * its_image
                small[other, step] += shared
        length = np.sqrt(max(direction @ image, 0.0))
        if length > 1e-12 * np.sqrt(squared):
            small[step, step] = length
            left.append(direction / length)
            images.append(image / length)
        else:  # nothing new on the left
            left.append(np.zeros(size))
            images.append(np.zeros(size))
        follow = make_orthogonal(images[-1], right)
        if np.linalg.norm(follow) <= 1e-9 * np.linalg.norm(images[-1]):
            follow = draw.standard_normal(size)  # a closed subspace: go on outside it
    _, deviations, turned = np.linalg.svd(small)
    return deviations, turned @ np.array(right)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``embeddings`` and component: the row's exact squared
    distance from the mean (times the squared number of rows; NULL where that passes
    the range of a long), its coordinate along
    the component in deviations, the part of all variance that the component explains,
    and ``identity_error``, how far the coordinates' covariance is from the identity."""
    spark = embeddings.sparkSession
    rows = whole_numbers(embeddings)
    counted = rows.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(
        F.count("entry"), F.sum("entry")).collect()
    if not counted:
        return spark.createDataFrame([], f"{RESULT}, identity_error double")
    n, sums = counted[0][1], np.array([total for _, _, total in sorted(counted)])
    size = len(sums)
    blocks = materialize(pack_rows(rows))
    deviations, vectors = bidiagonalise(blocks, n, sums)
    count = min(components, int((deviations > NOTHING * deviations[0]).sum()))
    if not count:
        return spark.createDataFrame([], f"{RESULT}, identity_error double")
    variances = deviations ** 2 / n
    explained = variances[:count] / variances.sum()
    scaled = vectors[:count].T / np.sqrt(variances[:count])

    def coordinates(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = n * x.reshape(-1, size) - sums
        return apart, (apart / n) @ scaled

    def products(x: np.ndarray) -> np.ndarray:
        whitened = coordinates(x)[1]
        return np.append((whitened.T @ whitened).ravel(), whitened.sum(axis=0))

    def spell_out(batches):
        for batch in batches:
            for ids, x in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(ids.as_py(), "<i8")
                apart, whitened = coordinates(np.frombuffer(x.as_py(), "<i8"))
                squared = (apart ** 2).sum(axis=1)
                too_great = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, count)),
                     pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids))),
                     pa.array(np.full(len(ids) * count, n)),
                     pa.array(np.repeat(squared, count), mask=np.repeat(too_great, count)),
                     pa.array(whitened.ravel()), pa.array(np.tile(explained, len(ids)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    found = add_up(blocks, products)
    mean = found[count * count:] / n
    covariance = found[:count * count].reshape(count, count) / n - np.outer(mean, mean)
    error = float(np.abs(covariance - np.eye(count)).max())
    return blocks.mapInArrow(spell_out, RESULT).withColumn("identity_error", F.lit(error))


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    return whiten(read_table(spark, root, "embeddings"))
