"""Exact search for the vectors of largest inner product in an M-tree.

Adding one coordinate to every vector gives all of them the same length; among such
vectors the largest inner product is the smallest distance, so a metric tree applies.

The tree has three levels.  The root lists pivots with covering radii; pages hold the
rows nearest to a pivot, a bounded number each; the leaves of a page hold the rows near
one of its members.  Every entry stores its distance to its parent.  A search first visits
the page that the query itself lies in, which bounds how far its neighbours can be, and
then the pages that the root does not rule out.  Within a page it takes the leaves by
increasing distance bound.  By the triangle inequality the stored parent distances alone
rule out most leaves and rows before a distance is computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineweave.session import stored

PAGE_ROWS = 4_096
LEAF_ROWS = 256
#: Entries of the root; more rows make more pages for each.
MAX_PIVOTS = 1_024
#: Distances are rounded; bounds give way by this share.
SLACK = 1e-6


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - to) ** 2).sum(axis=-1), 0))


class Page:
    """Leaves of up to ``LEAF_ROWS`` rows with their centres, radii and parent distances."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, points: np.ndarray, centre: np.ndarray):
        self.centre = centre
        far = distances(points, centre)
        seeds, gap = [], np.full(len(points), np.inf)
        for _ in range(-(-len(points) // LEAF_ROWS)):
            seeds.append(int(np.argmax(np.where(np.isinf(gap), far, gap))))
            gap = np.minimum(gap, distances(points, points[seeds[-1]]))
        nearest = np.argmin([distances(points, points[s]) for s in seeds], axis=0)
        self.leaves = []
        for k, seed in enumerate(seeds):
            own = np.flatnonzero(nearest == k)
            to_centre = distances(points[own], points[seed])
            order = np.argsort(to_centre, kind="stable")
            own, to_centre = own[order], to_centre[order]
            if len(own):
                self.leaves.append((ids[own], rows[own], points[own], to_centre))
        kept = [k for k in range(len(seeds)) if (nearest == k).any()]
        self.centres = points[[seeds[k] for k in kept]]
        self.to_parent = distances(self.centres, centre)
        self.radii = np.array([leaf[3][-1] for leaf in self.leaves])

    def search(self, query: np.ndarray, row: int, k: int, floor: float, scale: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` best rows other than ``row`` that score ``floor`` or more.

        ``scale`` is the sum of the squared lengths of query and rows: a score s lies at
        the squared distance ``scale - 2 s``.
        """
        reach = lambda least: np.sqrt(max(scale - 2 * least, 0.0)) * (1 + SLACK) + SLACK * np.sqrt(scale)
        ids, scores, limit = np.zeros(0, np.int64), np.zeros(0), reach(floor)
        to_centre = distances(query, self.centre)
        open_leaves = np.flatnonzero(np.abs(to_centre - self.to_parent) - self.radii <= limit)
        gaps = distances(self.centres[open_leaves], query)
        for i in np.argsort(gaps - self.radii[open_leaves]):
            leaf, gap = open_leaves[i], gaps[i]
            if gap - self.radii[leaf] > limit:
                break
            own_ids, own_rows, points, far = self.leaves[leaf]
            a, b = np.searchsorted(far, gap - limit), np.searchsorted(far, gap + limit, "right")
            found = points[a:b, :-1] @ query[:-1]
            good = (found >= floor) & (own_rows[a:b] != row)
            ids, scores = np.concatenate([ids, own_ids[a:b][good]]), np.concatenate([scores, found[good]])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                floor = max(floor, scores.min())
                limit = reach(floor)
        return ids, scores


def _lifted(vectors, top: float) -> np.ndarray:
    """Vectors with the coordinate that brings them to the squared length ``top``."""
    flat = np.stack(vectors).astype(float)
    return np.column_stack([flat, np.sqrt(np.maximum(top - (flat**2).sum(axis=1), 0))])


def _queries(vectors) -> np.ndarray:
    flat = np.stack(vectors).astype(float)
    return np.column_stack([flat, np.zeros(len(flat))])


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for every query among ``vectors``.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers whose products sum
    to less than 2^53, so scores are exact.  Queries are the rows for which ``is_query``
    is true; every row but the query's own is a candidate.  Equal scores go to the smaller
    vec_id.  Null vectors, vectors with null elements and rows without vec_id take no part;
    shorter vectors are filled up with zeros.  Rows that repeat a vec_id are rows of their
    own.  Returns query_id, ``rank`` from 1, vec_id and ``score``.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = stored(usable.select(F.col("vec_id").cast("long"), "vector", square.alias("square"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row")), "vectors")
    total, top, width = rows.agg(F.count(F.lit(1)), F.max("square"), F.max(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", filled)

    wanted = min(MAX_PIVOTS, -(-total // PAGE_ROWS))
    pivots = _lifted([r["vector"] for r in rows.orderBy(F.xxhash64("row"), "row").limit(wanted).select("vector").collect()], top)

    def place(batch: pd.Series) -> pd.DataFrame:
        points = _lifted(batch, top)
        gaps = np.array([distances(points, p) for p in pivots])
        return pd.DataFrame({"pivot": gaps.argmin(axis=0), "far": gaps.min(axis=0)})

    placed = stored(rows.withColumn("at", F.pandas_udf(place, "pivot int, far double")("vector")).select("*", "at.pivot", "at.far").drop("at", "square"), "placed-vectors")
    root = placed.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).toPandas()
    pages = np.zeros(len(pivots), int)
    pages[root["pivot"]] = -(-root["n"] // PAGE_ROWS)
    radii = np.full(len(pivots), -np.inf)
    radii[root["pivot"]] = root["radius"]
    page = F.pmod(F.xxhash64("row"), F.get(F.array(*[F.lit(int(max(1, n))) for n in pages]), F.col("pivot"))).cast("int")
    placed = placed.withColumn("page", page)

    def build(frame: pd.DataFrame) -> Page:
        return Page(frame["vec_id"].to_numpy(), frame["row"].to_numpy(), _lifted(frame["vector"], top), pivots[frame["pivot"].iloc[0]])

    def first_bounds(frame: pd.DataFrame) -> pd.DataFrame:
        tree, asking = build(frame), frame[frame["asks"]]
        bounds = []
        for query, row in zip(_queries(asking["vector"]) if len(asking) else (), asking["row"], strict=True):
            _, scores = tree.search(query, row, k, -np.inf if top == 0 else -top, top + (query**2).sum())
            bounds.append(scores.min() if len(scores) == k else -top)
        return asking[["row", "vec_id", "vector"]].assign(floor=np.array(bounds, dtype=float))

    asked = stored(placed.groupBy("pivot", "page").applyInPandas(first_bounds, "row long, vec_id long, vector array<long>, floor double"), "bounded-queries")

    def visits(vector: pd.Series, floor: pd.Series) -> pd.Series:
        queries = _queries(vector)
        limit = np.sqrt(np.maximum(top + (queries**2).sum(axis=1) - 2 * floor.to_numpy(), 0)) * (1 + SLACK) + SLACK * np.sqrt(top)
        near = np.array([distances(queries, p) - r for p, r in zip(pivots, radii, strict=True)]) <= limit
        return pd.Series([[p for p in np.flatnonzero(near[:, i])] for i in range(len(queries))])

    # Queries meet the pages they visit in blocks, so that neither side of a task grows with
    # the table.  A page is copied once for every full block of its own visitors.
    visiting = stored(asked.withColumn("pivot", F.explode(F.pandas_udf(visits, "array<int>")("vector", "floor"))), "visits")
    visitors = np.zeros(len(pivots), int)
    for pivot, n in visiting.groupBy("pivot").count().collect():  # a row for each entry of the root
        visitors[pivot] = n
    of_pivot = lambda values: F.get(F.array(*[F.lit(int(n)) for n in values]), F.col("pivot"))
    blocks = of_pivot(-(-visitors // PAGE_ROWS))
    visiting = visiting.withColumn("page", F.explode(F.sequence(F.lit(0), of_pivot(np.maximum(pages, 1)) - 1))).withColumn("block", F.pmod(F.xxhash64("row"), blocks).cast("int"))
    held = placed.drop("asks", "far").where(blocks > 0).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))

    def answer(frame: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(frame) and len(asking):
            tree = build(frame)
            for query, row, query_id, floor in zip(_queries(asking["vector"]), asking["row"], asking["vec_id"], asking["floor"], strict=True):
                ids, scores = tree.search(query, row, k, floor, top + (query**2).sum())
                for column, values in zip(columns, (np.full(len(ids), row), np.full(len(ids), query_id), ids, scores.astype(np.int64)), strict=True):
                    column.append(values)
        return pd.DataFrame({name: np.concatenate(column) for name, column in zip(("query", "query_id", "vec_id", "score"), columns, strict=True)})

    keys = ["pivot", "page", "block"]
    found = held.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInPandas(answer, "query long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
