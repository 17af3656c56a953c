"""Text quality from a sparse ensemble of rules.

Shallow trees grown on labelled rows give many conjunctions of thresholds over text statistics. A
logistic regression with an L1 penalty keeps the few that matter, and these become one Spark column
expression, so scoring a corpus needs no Python. Trees and regression are Spark ML's."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygraph.session import checkpoint_root

MAX_TRAINING_ROWS = 20_000
_SIGNS = r"!-+/:-@\[-`{-~&&[^,.'\\-]"
Rule = tuple[tuple[int, str, float], ...]


def _share_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]")) / F.greatest(F.length(text), F.lit(1))


STATISTICS = ("chars", "word_length", "distinct_words", "distinct_share", "signs", "digits", "capitals", "stops", "lines", "bars")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as a struct ``_row``, with the statistics of each whole text beside them; a null
    text counts as empty. A generator computes them, so that later conditions read them and never repeat
    the work on the text."""
    value = F.coalesce(F.col(text), F.lit(""))
    counted = F.inline(F.transform(F.array(F.split(value, "[ \\t\\r\\n]+")), lambda words: F.struct(
        F.size(words).cast("double").alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
        F.length(value).cast("double").alias("chars"), _share_of(value, _SIGNS).alias("signs"),
        _share_of(value, "0-9").alias("digits"), _share_of(value, "A-Z").alias("capitals"),
        _share_of(value, ".,").alias("stops"), _share_of(value, "\n").alias("lines"), _share_of(value, "|").alias("bars"))))
    return docs.select(F.struct(*docs.columns).alias("_row"), counted).select(
        "*", (F.col("chars") / F.col("words")).alias("word_length"), (F.col("distinct") / F.sqrt("words")).alias("distinct_words"),
        (F.col("distinct") / F.col("words")).alias("distinct_share"))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions over named statistics; the score is the logistic of their sum."""

    names: tuple[str, ...]
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def holds(self, rule: Rule) -> Column:
        tests = [F.col(self.names[i]) <= t if sign == "<=" else F.col(self.names[i]) > t for i, sign, t in rule]
        return reduce(Column.__and__, tests)

    def score(self) -> Column:
        """The probability of the good class, over columns named as the statistics."""
        terms = (F.when(self.holds(r), F.lit(w)).otherwise(0.0) for r, w in zip(self.rules, self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def tree_paths(description: str) -> set[Rule]:
    """Every path from a root to a node in a printed tree ensemble, as a conjunction."""
    found, path = set(), []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(step[2]), step[3], float(step[4])))]
            found.add(tuple(sorted({test for _, test in path})))
    return found


def fit(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS, trees: int = 30,
        depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from the rows of ``docs(doc_id, text)`` that ``labels(doc_id, <label>)`` marks 0 or 1.

    At most ``max_rows`` labelled rows are used, those with the smallest hash of their id; rows without
    a label are left out. With labels of one class only, or none, the ensemble has no rules and scores
    every text with the smoothed share of good labels."""
    checkpoint_root(docs.sparkSession)
    chosen = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    training = measured(rows).select("_row.label", array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS) \
        .repartition(4).checkpoint()
    total, good = training.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    names = STATISTICS
    share = (good + 1) / (total + 2)
    if good in (0, total):
        return RuleEnsemble(names, (), (), log(share / (1 - share)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="onethird")
    rules = tuple(sorted(tree_paths(forest.fit(training).toDebugString)))
    candidates = RuleEnsemble(names, rules, (1.0,) * len(rules), 0.0)
    indicators = F.array(*(candidates.holds(r).cast("double") for r in rules))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60)
    model = lasso.fit(training.select("label", array_to_vector(indicators).alias("features")))
    kept = [(r, float(w)) for r, w in zip(rules, model.coefficients) if w]
    return RuleEnsemble(names, tuple(r for r, _ in kept), tuple(w for _, w in kept), float(model.intercept))


def with_score(docs: DataFrame, ensemble: RuleEnsemble, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the ensemble's score of each whole text in column ``name``. Columns of
    ``docs`` may have the names of statistics."""
    return measured(docs, text).select(*(F.col(f"_row.{c}") for c in docs.columns), ensemble.score().alias(name))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; labels of held-out documents are
    not used."""
    ensemble = fit(docs, labels.where(~held_out(F.col("doc_id"))), label)
    scored = with_score(docs.select("doc_id", "text"), ensemble)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
