"""Exact top-k search by inner product, as a Voronoi join.

A bounded sample of vectors serves as pivots. Every vector belongs to the cell of its nearest pivot, and each
cell is summarised by its size and radius. A query's scores against the pivots, which are rows themselves, bound its k-th best score from
below. A cell's pivot and radius bound what its members can score from above. So a query is sent only to the cells
that may hold a better row, and solved there. Crowded cells, and the queries sent to them, are dealt out in blocks of bounded size.

Components are rounded down to multiples of 1/256. Vectors that are null or hold null or non-finite components take no part, nor do
rows without id. Shorter vectors count as filled up with zeros. Sums are exact as long as they stay below 2**53.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.llm.tables import stored, table

PIVOTS = 200
SCALE = 256
#: Rows of a cell, and queries, that meet in one group.
BLOCK = 20_000


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) with whole numbers, for the rows that take part."""
    values = F.col(vector).cast("array<double>")
    whole = F.transform(values, lambda x: F.floor(x * SCALE).cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & values.isNotNull() & finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def assigned(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each row with its nearest pivot's number and its distance to it."""

    def nearest(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"].to_numpy(zero_copy_only=False), pivots.shape[1])
            square = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
            cell = square.argmin(1)
            radius = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield batch.append_column("cell", pa.array(cell, pa.int32())).append_column("radius", pa.array(radius))

    return rows.mapInArrow(nearest, "vec_id long, vector array<double>, cell int, radius double")


def top_scores(rows: DataFrame, is_query, k: int, vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows with the highest inner product for each row that
    ``is_query`` holds for; ties go to the smaller vec_id."""
    spark = rows.sparkSession
    known = usable(rows, vector)
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()  # at most PIVOTS rows
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = known.agg(F.max(F.size("vector"))).first()[0]
    pivots = _matrix(sample["vector"], width)
    data = stored(assigned(known, pivots).withColumn("row", F.monotonically_increasing_id()), "vector-cells")
    cells = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius")).toPandas()  # at most PIVOTS rows
    cells["blocks"] = -(-cells["n"] // BLOCK)
    queries = data.where(is_query)
    query_blocks = max(1, -(-queries.count() // BLOCK))

    def send(batches):
        own, reach = cells["cell"].to_numpy(), cells["radius"].to_numpy()
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _matrix(batch["vector"].to_numpy(zero_copy_only=False), width)
            scores = q @ pivots.T
            # One pivot may be the query itself, so the (k + 1)-th best score is sure to be reached by k others.
            least = np.sort(scores, axis=1)[:, -k - 1] if len(pivots) > k else np.full(len(q), -np.inf)
            length = np.linalg.norm(q, axis=1)[:, None]
            most = scores[:, own] + length * reach
            slack = 1e-9 * length * (np.linalg.norm(pivots[own], axis=1) + reach) + 1e-3  # for rounding, whatever the signs
            row, at = np.nonzero(most + slack >= least[:, None])
            sent = np.repeat(np.arange(len(row)), cells["blocks"].to_numpy()[at])
            block = np.arange(len(sent)) - np.searchsorted(sent, sent)
            target = pa.array(own[at[sent]], pa.int32()), pa.array(block, pa.int32())
            taken = batch.select(["vec_id", "vector", "row"]).take(pa.array(row[sent]))
            yield taken.append_column("cell", target[0]).append_column("block", target[1])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        x, q = (_matrix(t["vector"].to_numpy(), width) for t in (left, right))
        ids, own = left["vec_id"].to_numpy(), left["row"].to_numpy()
        order = np.argsort(ids, kind="stable")
        x, ids, own = x[order], ids[order], own[order]
        out = []
        for i in range(0, len(q), 256):
            scores = q[i : i + 256] @ x.T
            scores[right["row"].to_numpy()[i : i + 256, None] == own] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top = np.take_along_axis(scores, best, axis=1)
            n, at = np.nonzero(np.isfinite(top))
            part = slice(i, i + 256)
            out.append(pa.table({
                "query_row": right["row"].to_numpy()[part][n], "query_id": right["vec_id"].to_numpy()[part][n],
                "vec_id": ids[best[n, at]], "score": top[n, at].astype(np.int64),
            }))
        empty = pa.schema([(c, pa.int64()) for c in ("query_row", "query_id", "vec_id", "score")]).empty_table()
        return pa.concat_tables([empty, *out])

    blocks = F.create_map(*(F.lit(int(v)) for r in cells.itertuples() for v in (r.cell, r.blocks)))
    to = ["cell", "block", "query_block"]
    rows_ = data.withColumn("block", F.pmod(F.xxhash64("row"), blocks[F.col("cell")]).cast("int"))
    rows_ = rows_.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    sent = queries.mapInArrow(send, "vec_id long, vector array<double>, row long, cell int, block int")
    sent = sent.withColumn("query_block", F.pmod(F.xxhash64("row"), F.lit(query_blocks)).cast("int"))
    local = (
        rows_.select("vec_id", "vector", "row", *to).groupBy(*to)
        .cogroup(sent.groupBy(*to))
        .applyInArrow(solve, "query_row long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    return top_scores(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
