"""Approximate nearest vectors by multiprobe hashing with random projections.

A hash of a table cuts the space by random projections of the vectors, each at
its median. A query's neighbour has projections that are normally distributed
around the query's own, drawn in towards the mean, with a spread that is the same for
all; both are measured on true neighbours of a few queries. So each bucket has
a known chance of holding a neighbour. A query visits the buckets of every table
from the likeliest on, the perturbed ones after its own, until their chances add
up to what the wanted recall needs. All candidates are ranked by their exact
inner product.

Equal vectors are searched once and only their smallest ids are carried, so a
very common vector costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasztel.llm.tables import stored
from kasztel.session import shared_dir, ship_package


@dataclass(frozen=True)
class SearchParams:
    """Size of the index and what it is fitted on."""

    tables: int = 4
    #: Buckets of a table are two to the power of its bits, at most this many.
    max_bits: int = 12
    #: Share of true neighbours of the sample queries that must be visited.
    recall: float = 0.95
    #: Vectors that the cuts are fitted on, and how many of them are sample queries.
    sample: int = 4096
    sample_queries: int = 128
    #: Vectors and queries that one task compares, about.
    block: int = 1 << 16
    query_block: int = 1 << 14


#: Queries whose scores are held at a time.
QUERIES_AT_ONCE = 64


def _normal_below(x: np.ndarray) -> np.ndarray:
    """Normal distribution function, by its usual tanh approximation."""
    return np.clip(0.5 * (1 + np.tanh(0.7978845608 * (x + 0.044715 * x**3))), 1e-9, 1 - 1e-9)


class Tables:
    """Hash tables: projections, cuts, and how far queries must go."""

    def __init__(self, sample: np.ndarray, bits: int, tables: int):
        draw = np.random.default_rng(97)
        self.bits = bits
        self.directions = draw.normal(size=(tables, sample.shape[1], bits))
        self.cuts = np.stack([np.median(sample @ d, axis=0) for d in self.directions])
        self.drawn_in, self.spread, self.mass = 1.0, 1.0, 1.0
        self.patterns = (np.arange(1 << bits)[:, None] >> np.arange(bits)) & 1

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        return np.stack([((vectors @ d > c) @ (1 << np.arange(self.bits))).astype(np.int64) for d, c in zip(self.directions, self.cuts, strict=True)])

    def reach(self, queries: np.ndarray, table: int) -> np.ndarray:
        """For each query and bucket: the chance that is covered when it is visited."""
        above = 1 - _normal_below((self.cuts[table] - self.drawn_in * (queries @ self.directions[table])) / self.spread)
        chance = np.exp(np.log(above) @ self.patterns.T + np.log(1 - above) @ (1 - self.patterns).T)
        order = np.argsort(-chance, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1) - np.take_along_axis(chance, order, axis=1)
        out = np.empty_like(chance)
        np.put_along_axis(out, order, before, axis=1)
        return out

    def fit(self, queries: np.ndarray, neighbours: np.ndarray, recall: float) -> None:
        """Learn from pairs of a query and a true neighbour how far to go."""
        self.drawn_in = float((queries * neighbours).sum() / (queries * queries).sum())
        self.spread = max(1e-6, float(np.sqrt(((neighbours - self.drawn_in * queries) ** 2).sum(axis=1).mean())))
        codes = self.codes(neighbours)
        needed = np.min([self.reach(queries, t)[np.arange(len(queries)), codes[t]] for t in range(len(codes))], axis=0)
        self.mass = float(np.quantile(needed, recall)) + 1e-9


def _best(queries: np.ndarray, vectors: np.ndarray, top: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of queries and of their ``top`` best vectors, with exact scores;
    ties go to the vector that comes first."""
    of_query, of_vector, of_score = [], [], []
    longest = np.linalg.norm(vectors, axis=1).max()
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[first : first + QUERIES_AT_ONCE]
        scores = some @ vectors.T
        if allowed is not None:
            np.copyto(scores, -np.inf, where=~allowed[first : first + QUERIES_AT_ONCE])
        n = min(top, scores.shape[1])
        # The best scores of n groups of vectors: at least n vectors are as good as the last of them.
        folds = max(1, scores.shape[1] // (16 * n))
        groups = scores.shape[1] // folds
        highest = scores[:, : folds * groups].reshape(len(scores), folds, groups).max(axis=1)
        last = np.partition(highest, -n, axis=1)[:, -n]
        # Equal products may differ in their last bits here, so somewhat smaller ones are looked at too.
        slack = 1e-12 * np.linalg.norm(some, axis=1) * longest
        least = np.maximum(last - slack, np.finfo(np.float64).min)
        rows, columns = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
        exact = (queries[rows + first] * vectors[columns]).sum(axis=1)
        order = np.lexsort((columns, -exact, rows))
        rows, columns = rows[order], columns[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
        of_query.append(rows[kept] + first)
        of_vector.append(columns[kept])
        of_score.append(exact[order][kept])
    return np.concatenate(of_query), np.concatenate(of_vector), np.concatenate(of_score)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _fitted(distinct: DataFrame, n: int, top: int, params: SearchParams) -> Tables:
    """Fit the tables on a bounded sample, chosen by hash, and its true neighbours."""
    chosen = distinct.orderBy(F.xxhash64("vector_key", F.lit("sample"))).select("vector_key", "vector").limit(params.sample).toPandas()
    sample = _matrix(chosen["vector"])
    bits = min(params.max_bits, int(log2(n / 16))) if n >= 512 else 0
    tables = Tables(sample, bits, params.tables if bits else 1)
    if not bits:
        return tables
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast((chosen["vector_key"].to_numpy()[: params.sample_queries], sample[: params.sample_queries]))

    def nearest(frames):
        keys, queries = shared.value
        for frame in frames:
            q, v, score = _best(queries, _matrix(frame["vector"]), top + 1)
            found = pd.DataFrame({"query": q, "vector": frame["vector"].to_numpy()[v], "score": score})
            yield found[keys[q] != frame["vector_key"].to_numpy()[v]]

    near = distinct.select("vector_key", "vector").mapInPandas(nearest, "query int, vector array<double>, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = near.withColumn("rank", rank).where(F.col("rank") <= top).select("query", "vector").toPandas()
    tables.fit(sample[true["query"].to_numpy()], _matrix(true["vector"]), params.recall)
    return tables


def nearest_vectors(vectors: DataFrame, is_query: Column, *, top: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", params: SearchParams = SearchParams()) -> DataFrame:
    """The ``top`` nearest other rows, by inner product, of each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1; ties to the smaller id), the id and
    ``score``. Vectors that are null, all zero, hold a null or non-finite number
    or haven't the usual length take no part; ids must be unique.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    id_type = vectors.schema[id_col].dataType.simpleString()
    result = f"query_id {id_type}, rank int, `{id_col}` {id_type}, score double"
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(vector_col).isNotNull()).where(usable).select(F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], result)
    # 0.0 and -0.0 are equal numbers and must hash alike.
    key = F.xxhash64(F.transform("vector", lambda x: x + 0.0))
    rows = stored(rows.where(F.size("vector") == usual["length"]).withColumn("vector_key", key), "vectors")
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector_key").orderBy("id"))).where(F.col("n") <= top + 1)
    grouped = first.groupBy("vector_key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min_by("vector", "id").alias("vector"))
    asked = rows.where("is_query").select("vector_key").distinct().withColumn("asked", F.lit(True))
    distinct = stored(grouped.join(asked, "vector_key", "left").withColumn("id", F.col("ids")[0]), "distinct")
    n, n_queries = distinct.agg(F.count("*"), F.count("asked")).first()
    tables = _fitted(distinct, n, top, params)
    shared = spark.sparkContext.broadcast(tables)
    blocks = max(1, ceil(n_queries / params.query_block))
    # Neighbouring buckets share a cell of about a block; fuller cells are sliced.
    cell_bits = min(tables.bits, max(0, ceil(log2(n / params.block))))

    def place(frames):
        for frame in frames:
            codes = shared.value.codes(_matrix(frame["vector"]))
            for table, code in enumerate(codes):
                yield frame.assign(table=table, code=code, cell=(table << cell_bits) + (code >> (tables_bits - cell_bits)))

    tables_bits = tables.bits
    index = distinct.select("vector_key", "id", "vector").mapInPandas(place, f"vector_key long, id {id_type}, vector array<double>, table int, code long, cell long")
    index = stored(index, "index")
    slices = {cell: ceil(count / params.block) for cell, count in index.groupBy("cell").count().collect()}
    sliced = F.create_map(*[F.lit(x) for pair in slices.items() for x in pair])
    placed = index.withColumn("slice", F.pmod(F.xxhash64("vector_key"), sliced[F.col("cell")])).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def send(frames):
        tables = shared.value
        for frame in frames:
            queries = _matrix(frame["vector"])
            for first in range(0, len(frame), 256):
                part = frame.iloc[first : first + 256]
                for table in range(len(tables.directions)):
                    in_cell = np.ones((len(part), 1), bool)  # The likeliest bucket is always visited.
                    if cell_bits:
                        visited = tables.reach(queries[first : first + 256], table) <= tables.mass
                        in_cell = visited.reshape(len(part), 1 << cell_bits, -1).any(axis=2)
                    rows, cells = np.nonzero(in_cell)
                    cells = cells + (table << cell_bits)
                    times = np.array([slices.get(int(c), 0) for c in cells], np.int64)
                    out = part.iloc[np.repeat(rows, times)].assign(cell=np.repeat(cells, times), table=table)
                    yield out.assign(slice=np.arange(len(out)) - np.repeat(np.cumsum(times) - times, times))

    queries = distinct.where("asked").select("vector_key", "vector").mapInPandas(send, "vector_key long, vector array<double>, cell long, table int, slice long")
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vector_key", F.lit("block")), F.lit(blocks)).cast("int"))

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asking):
            held = held.sort_values("id")
            tables, matrix, codes = shared.value, _matrix(held["vector"]), held["code"].to_numpy()
            for first in range(0, len(asking), 256):
                part = asking.iloc[first : first + 256]
                q = _matrix(part["vector"])
                allowed = np.take(tables.reach(q, int(part["table"].iloc[0])) <= tables.mass, codes, axis=1)
                rows, columns, score = _best(q, matrix, top + 1, allowed)
                found.append(pd.DataFrame({"query_key": part["vector_key"].to_numpy()[rows], "vector_key": held["vector_key"].to_numpy()[columns], "id": held["id"].to_numpy()[columns], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_key": [], "vector_key": [], "id": [], "score": []})

    where = ["cell", "slice", "block"]
    pairs = placed.groupBy(*where).cogroup(queries.groupBy(*where)).applyInPandas(compare, f"query_key long, vector_key long, id {id_type}, score double").distinct()
    nearest = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "id"))
    best = pairs.withColumn("n", nearest).where(F.col("n") <= top + 1).drop("n", "id").join(distinct.select("vector_key", "ids"), "vector_key")
    # At most top + 1 vectors with as many ids each; one more than asked for, as a query's own id goes.
    ranked = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "id"))
    ids = best.select("query_key", "score", F.explode("ids").alias("id")).withColumn("n", ranked).where(F.col("n") <= top + 1)
    lists = ids.groupBy("query_key").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found"))
    asked_by = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("vector_key").alias("query_key")).join(lists, "query_key")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, top)
    return asked_by.select("query_id", F.posexplode(others).alias("at", "hit")).select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score"))
