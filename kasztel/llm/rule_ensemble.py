"""Text quality from a sparse ensemble of readable rules.

Small trees are grown on statistics of labelled documents. Every path from a
root to a node is a rule: a conjunction of limits on statistics. A logistic
regression with a lasso penalty keeps the few rules that matter and weighs them.
What remains is one Spark column expression over the statistics, so scoring is
plain column arithmetic that can be printed and reviewed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasztel.llm.divergence import base_counts, class_counts
from kasztel.llm.text_arrays import text_slices
from kasztel.session import shared_dir, ship_package

STATISTICS = ("n_words", "word_length", "repeated", "duplicate_lines", "symbols", "spaces", "capitals", "digits", "stops", "marks", "accents", "controls")


@dataclass(frozen=True)
class EnsembleParams:
    """Bounds of the fit."""

    #: Labelled documents to learn from, about; chosen by a hash of the id.
    max_rows: int = 20_000
    trees: int = 20
    depth: int = 3
    penalty: float = 0.001


@dataclass(frozen=True)
class Rule:
    """All of ``limits`` hold: (statistic, whether at most, limit)."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_most, limit in self.limits:
            out &= F.col(name) <= limit if at_most else F.col(name) > limit
        return out


def with_statistics(docs: DataFrame, *, id_col: str, text_col: str) -> DataFrame:
    """Lengths and shares of every whole text; a null text counts as empty."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                base, classes = base_counts(part), class_counts(part)
                words, size = np.maximum(1, base["n_words"]), np.maximum(1, np.diff(part.offsets))
                shares = {
                    "n_words": base["n_words"].astype(float),
                    "word_length": base["word_chars"] / words,
                    "repeated": base["n_repeat_words"] / words,
                    "duplicate_lines": base["n_dup_lines"] / words,
                    "symbols": base["n_symbols"] / size,
                }
                shares |= {name: classes[:, k] / size for name, k in zip(STATISTICS[5:], (0, 2, 3, 4, 5, 6, 7), strict=True)}
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.last - part.first), *(pa.array(shares[s]) for s in STATISTICS)], names=[id_col, *STATISTICS])

    return docs.select(id_col, text_col).mapInArrow(measure, f"`{id_col}` {id_type}, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_rules(printed: str) -> set[Rule]:
    """Read a tree as Spark prints it; one rule for each node below the root."""
    rules, path = set(), []
    for line in printed.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, STATISTICS[int(found[2])], found[3] == "<=", float(found[4]))]
            rules.add(Rule(tuple(sorted(p[1:] for p in path))))
    return rules


def fit_rules(rows: DataFrame, label_col: str, params: EnsembleParams) -> tuple[float, list[tuple[Rule, float]]]:
    """Learn from rows with statistics and a 0/1 label: intercept and weighted rules."""
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    counts = {int(label): n for label, n in rows.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return (0.0 if not counts else 5.0 if 1 in counts else -5.0), []
    label = F.col(label_col).cast("double").alias("label")
    stats = rows.select(label, *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=params.trees, maxDepth=params.depth, featureSubsetStrategy="sqrt", seed=11).fit(stats)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=lambda r: r.limits)
    if not rules:
        return float(np.log(counts[1] / counts[0])), []
    holds = stats.select("label", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=params.penalty, maxIter=60, standardization=False).fit(holds)
    return float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]


def score_column(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The ensemble as one expression over the statistics, between 0 and 1."""
    total = F.lit(intercept)
    for rule, weight in rules:
        total += F.when(rule.column(), F.lit(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def with_quality(docs: DataFrame, labels: DataFrame, *, learn: Column | None = None, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", params: EnsembleParams = EnsembleParams()) -> DataFrame:
    """Score every whole text between 0 (bad) and 1 (good).

    ``labels`` has ids with a 0/1 label; rows where ``learn`` (a condition on
    the id) holds are learnt from, at most about ``max_rows`` of them. Only
    statistics of the text are inputs of a score. Returns the id, ``score`` and
    ``predicted`` (1 from ``threshold`` on), one row for each input row. With
    labels of one class only, or none, every score is the same.
    """
    shared_dir(docs.sparkSession)
    stats = with_statistics(docs, id_col=id_col, text_col=text_col).checkpoint()
    usable = labels.where((F.lit(True) if learn is None else learn) & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
    part = min(1.0, params.max_rows / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 20)) < part * (1 << 20))
    rows = sample.join(stats, id_col).repartition(8, id_col).sortWithinPartitions(id_col).checkpoint()
    score = score_column(*fit_rules(rows, "_label", params))
    return stats.select(id_col, score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
