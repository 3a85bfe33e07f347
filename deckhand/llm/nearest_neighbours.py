"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A hash rotates a vector at random and takes the signed axis nearest to it. The
rotation is three rounds of random signs and a fast Hadamard transform. Each of
`TABLES` hashes puts every vector into one bucket; a query looks into the
`PROBES` buckets of each table whose axes are nearest to it. Queries and vectors
that meet in a bucket are compared exactly, in double precision, block by
block; only each query's best few leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckhand.llm.tables import broadcast_if_small
from deckhand.llm.words import mix
from deckhand.session import checkpoint, read_table, ship_deckhand

TABLES = 16
PROBES = 8
BLOCK_ROWS = 20_000  # vectors compared with a query at once; larger buckets are split
ROUNDS = 3


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of the rows, padded with zeros to a power of two."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for step in range(ROUNDS):
        draws = mix(np.arange(width, dtype=np.uint64) + np.uint64((table * ROUNDS + step + 1) << 32))
        x = x * np.where(draws >> np.uint64(63), 1.0, -1.0)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The buckets of each row: its `probes` nearest signed axes in each table, as one number each."""
    out = []
    for table in range(tables):
        turned = rotate(x, table)
        signed = np.hstack([turned, -turned])
        axes = np.argpartition(-signed, min(probes, signed.shape[1]) - 1, axis=1)[:, :probes]
        out.append((x.shape[1] * tables + table) * 65536 + axes)
    return np.hstack(out)


def _buckets(tables: int, probes: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def hashed(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(vectors.value_lengths())
        out = np.empty(len(vectors), object)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(at), size)
            out[at] = list(nearest_axes(x, tables, probes))
        return pa.array(list(out), pa.list_(pa.int64()))

    return hashed


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.astype(float).reshape(len(column), -1)


def _compare(neighbours: int):
    def best(block: pa.Table) -> pa.Table:
        """The nearest vectors of a block for each of its queries, ties included."""
        asks = block.column("is_query").to_numpy()
        ids, x = block.column("id").to_numpy(), _matrix(block.column("vector"))
        length = np.sqrt((x * x).sum(axis=1))
        q, v = np.flatnonzero(asks), np.flatnonzero(~asks)
        found: list[list[np.ndarray]] = [[], [], []]
        unit = x[v] / length[v][:, None]
        for part in np.array_split(q, len(q) // 256 + 1) if len(v) else []:
            near = (x[part] / length[part][:, None]) @ unit.T
            near[ids[part][:, None] == ids[v]] = -np.inf
            k = min(neighbours, len(v))
            edge = -np.partition(-near, k - 1, axis=1)[:, k - 1]
            row, at = np.nonzero((near >= edge[:, None] - 1e-12) & np.isfinite(near))
            a, b = part[row], v[at]
            # Row by row, so that equal vectors get equal scores in every block.
            score = (x[a] * x[b]).sum(axis=1) / (length[a] * length[b])
            for column, values in zip(found, (ids[a], ids[b], score)):
                column.append(values)
        kinds = (ids.dtype, ids.dtype, np.float64)
        columns = [np.concatenate(c) if c else np.zeros(0, kind) for c, kind in zip(found, kinds)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return best


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """The nearest other rows found for each query row: `(query_id, rank, id, score)`, rank from 1.

    `is_query` marks the rows to search for, which are candidates too; ids are
    whole numbers. Ties go to the smaller id. Rows without a usable vector or
    without an id take no part, and vectors of different lengths never meet. Of
    equal vectors only the smallest ids can be among the nearest, so just these
    are searched. A query that meets fewer rows than asked for in its buckets is
    compared with all rows, in blocks.
    """
    ship_deckhand(vectors.sparkSession)
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = rows.withColumn("place", place).filter(F.col("place") <= neighbours + 1)
    stored = candidates.select("id", "vector", F.lit(False).alias("is_query"), F.explode(_buckets(tables, 1)("vector")).alias("bucket"))
    asked = rows.filter("is_query").select("id", "vector", "is_query", F.explode(_buckets(tables, probes)("vector")).alias("bucket"))
    # One row per signed axis and table, whatever the number of vectors.
    sizes = checkpoint(stored.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    sizes = broadcast_if_small(sizes)
    stored = stored.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asked = asked.join(sizes, "bucket").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compare = lambda rows: rows.groupBy("bucket", "block").applyInArrow(_compare(neighbours), "query_id long, id long, score double")
    met = checkpoint(compare(stored.unionByName(asked)).distinct())
    enough = met.groupBy("query_id").count().filter(F.col("count") >= neighbours).select(F.col("query_id").alias("id"))
    short = checkpoint(rows.filter("is_query").join(enough, "id", "left_anti"))
    if not short.isEmpty():
        # Vectors of one length make a bucket, in as many blocks as all rows ask for.
        blocks = math.ceil(candidates.count() / BLOCK_ROWS)
        bucket = (-F.size("vector")).cast(stored.schema["bucket"].dataType).alias("bucket")
        every = candidates.select("id", "vector", F.lit(False).alias("is_query"), bucket, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
        again = short.select("id", "vector", "is_query", bucket, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        met = met.unionByName(compare(every.unionByName(again)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = met.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
