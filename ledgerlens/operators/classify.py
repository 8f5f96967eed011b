"""Cost category suggestions from narratives: multinomial naive Bayes.

Training counts (category, token) pairs with one grouped aggregation.
Scoring joins each row's tokens to the token statistics; tokens a
category never saw contribute Laplace-smoothed mass through a per-row
term, so no row x category product is ever built.  The per-category
priors and totals form a table of at most one row per category of the
closed list, which is what the scorer carries as literals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.vocab import COST_CATEGORIES

ALPHA = 1.0


def tokens(c: Column | str) -> Column:
    """Lower-cased words of two or more letters."""
    col = F.col(c) if isinstance(c, str) else c
    words = F.split(F.lower(col), "[^a-z]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= 2))


class NaiveBayesModel:
    """Fitted token statistics and per-category constants."""

    def __init__(self, token_stats: DataFrame, classes: list[tuple[str, float, float]]):
        self.token_stats = token_stats  # token, category, log(count + alpha) - log(alpha)
        self.classes = classes          # (category, log prior, log alpha - log(total + alpha * V))


def fit(labeled: DataFrame, categories: Iterable[str] = COST_CATEGORIES, alpha: float = ALPHA) -> NaiveBayesModel:
    """Fit on rows with ``item`` and a ``category`` from the closed list."""
    cats = list(categories)
    rows = labeled.where(F.col("category").isin(cats) & F.col("item").isNotNull()).select(
        "category", F.explode(tokens("item")).alias("token"))
    pairs = rows.groupBy("category", "token").agg(F.count(F.lit(1)).alias("n"))
    vocab = pairs.select("token").distinct().count()
    per_cat = {r["category"]: (r["docs"], r["toks"]) for r in labeled.where(
        F.col("category").isin(cats) & F.col("item").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.size(tokens("item"))).alias("toks")).collect()}
    total_docs = sum(d for d, _ in per_cat.values())
    classes = []
    for c in cats:
        docs, toks = per_cat.get(c, (0, 0))
        prior = math.log((docs + alpha) / (total_docs + alpha * len(cats)))
        classes.append((c, prior, math.log(alpha) - math.log((toks or 0) + alpha * max(vocab, 1))))
    stats = pairs.select("token", "category",
                         (F.log(F.col("n") + F.lit(alpha)) - F.lit(math.log(alpha))).alias("bonus"))
    return NaiveBayesModel(stats, classes)


def predict(model: NaiveBayesModel, rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Best category and its posterior probability for each row's ``item``."""
    toks = rows.select(key, F.explode_outer(tokens("item")).alias("token"))
    n_tok = toks.groupBy(key).agg(F.count("token").alias("n_tok"))
    bonus = (toks.join(model.token_stats, "token")
             .groupBy(key, "category").agg(F.sum("bonus").alias("b"))
             .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("category", "b"))).alias("bonus")))
    scored = n_tok.join(bonus, key, "left")
    names = [c for c, _, _ in model.classes]
    scores = F.array(*[
        F.lit(prior) + F.col("n_tok") * F.lit(unseen) + F.coalesce(F.col("bonus")[F.lit(c)], F.lit(0.0))
        for c, prior, unseen in model.classes])
    scored = scored.withColumn("scores", scores)
    best = F.array_max("scores")
    idx = F.array_position("scores", best)
    norm = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - best))
    return scored.select(
        key,
        F.element_at(F.array(*[F.lit(n) for n in names]), idx.cast("int")).alias("suggested_category"),
        (F.lit(1.0) / norm).alias("confidence"))


def suggest_categories(prepared: DataFrame, categories: Iterable[str] = COST_CATEGORIES) -> DataFrame:
    """Train on rows with a listed category; suggest one for rows whose category
    is blank or unknown after the label rule.  A row without a narrative gets the
    most frequent category."""
    cats = list(categories)
    model = fit(prepared, cats)
    todo = prepared.where(F.col("category").isNull() | ~F.col("category").isin(cats))
    pred = predict(model, todo.select("row_id", "item"))
    return todo.select("row_id", "item", F.col("category_text").alias("entered_category")).join(
        pred, "row_id").select("row_id", "item", "entered_category", "suggested_category", "confidence")


def holdout_accuracy(prepared: DataFrame, categories: Iterable[str] = COST_CATEGORIES,
                     test_share: float = 0.2) -> DataFrame:
    """Accuracy on a deterministic held-out share of labelled rows, beside the
    accuracy of always answering the most frequent training category."""
    cats = list(categories)
    labeled = prepared.where(F.col("item").isNotNull() & F.col("category").isin(cats))
    bucket = (F.abs(F.xxhash64("row_id")) % 1000) < int(test_share * 1000)
    train, test = labeled.where(~bucket), labeled.where(bucket)
    model = fit(train, cats)
    pred = predict(model, test.select("row_id", "item")).join(test.select("row_id", "category"), "row_id")
    majority = train.groupBy("category").count().orderBy(F.col("count").desc(), "category").limit(1)
    top = majority.select("category").scalar()
    return pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("suggested_category") == F.col("category")).cast("double")).alias("accuracy"),
        F.avg((F.col("category") == top).cast("double")).alias("majority_accuracy"))
