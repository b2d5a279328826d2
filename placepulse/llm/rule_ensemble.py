"""Text quality as a sparse ensemble of rules over text statistics.

Shallow trees are grown on statistics of labelled texts; every path from a root
is a rule (a conjunction of thresholds).  A logistic regression with lasso
penalty weighs the rules and drops most of them.  What is left is compiled into
one Spark column expression, so that scoring needs no Python and no model file.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rule: conditions (statistic, is the value above the threshold, threshold), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; null counts as empty, and shares of an empty text are 0."""
    text = F.coalesce(text, F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words = F.split(text, r"[ \n]+")
    share = lambda part, whole: F.coalesce(part / F.nullif(whole.cast("double"), F.lit(0.0)), F.lit(0.0))
    return {
        "length": F.log1p(F.length(text)).cast("double"),
        "word_length": share(F.length(text), F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "capitals": share(left(r"[^\p{Lu}]+"), F.length(text)),
        "signs": share(left(r"[\p{L}\p{N}\s.,;:'\"()-]+"), F.length(text)),
        "digits": share(left(r"[^0-9]+"), F.length(text)),
        "lines": share(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.length(text)),
    }


@dataclass
class RuleEnsemble:
    intercept: float
    rules: list[tuple[Rule, float]]  # each rule and its weight

    def score(self) -> Column:
        """Probability of label 1 as an expression over the columns of the statistics."""
        total = reduce(lambda a, b: a + b, (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules),
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (F.col(name) > at if above else F.col(name) <= at for name, above, at in rule))


def _paths(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The rules of all nodes below ``node``, a node of a fitted tree."""
    if node.numDescendants() == 0:
        return [path] if path else []
    split, name = node.split(), names[node.split().featureIndex()]
    return ([path] if path else []) + _paths(node.leftChild(), names, (*path, (name, False, split.threshold()))) \
        + _paths(node.rightChild(), names, (*path, (name, True, split.threshold())))


def fit_rules(rows: DataFrame, names: list[str], label: str = "label", most_rows: int = 200_000, trees: int = 12,
              depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Fit the ensemble on rows with the statistics ``names`` and a 0/1 label.

    At most ``most_rows`` labelled rows take part, a random sample of them if there are more.  Rows without label are
    ignored.  If only one label occurs, or none, the result has no rules and gives that label's smoothed share.
    """
    rows = rows.where(F.col(label).isNotNull()).select(*names, F.col(label).cast("double").alias("label"))
    count, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < count:
        return RuleEnsemble(math.log((ones + 1) / (count - ones + 1)), [])
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(
        rows.sample(min(1.0, most_rows / count), seed) if count > most_rows else rows).cache()
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="3", minInstancesPerNode=3).fit(rows)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._java_obj.rootNode(), names)))
    if not rules:
        rows.unpersist()
        return RuleEnsemble(math.log(ones / (count - ones)), [])
    # Rows that the same rules hold for look alike to the regression: they are counted first and weighed by their number.
    held = rows.groupBy("label", F.array(*(holds(r).cast("double") for r in rules)).alias("held")).count() \
        .select("label", array_to_vector("held").alias("rules"), F.col("count").cast("double").alias("rows")).coalesce(4).cache()
    lasso = LogisticRegression(featuresCol="rules", weightCol="rows", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False).fit(held)
    held.unpersist()
    rows.unpersist()
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(lasso.intercept), weights)
