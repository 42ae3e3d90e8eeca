"""Document quality by hierarchical empirical Bayes.

A classifier trained on labelled documents gives each document its own
evidence from counts over the whole text.  Grouped averages of that evidence
say how good a site is, and how good its sections are.  A section with few
documents is drawn towards its site and a site towards all documents, as far
as the spread between groups suggests.  The document's odds are then its own
evidence with the section's share of good documents as the prior.

Toxic documents are found by words that the labels tie to toxicity: each such
word multiplies the odds, so that one clear word or several weaker ones count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.shared import drop_ids, stored, words
from feedloom.sources.tables import read_table

TRAINING_DOCS = 10_000  # labelled documents that the classifier is fitted on
TOXIC_WORDS = 200  # the most telling words kept
TOXIC_SIGNIFICANCE = 8.0  # standard deviations above chance
TOXIC_LIFT = 3.0  # times the share of toxic documents overall
TOXIC_CERTAINTY = 0.9
UNSEEN = 3  # documents with the overall share of toxic ones that each word's counts start from
SYMBOLS = b"#$%&*|<>{}[]=_~^\\/"
FEATURES = ("symbols", "shouts", "capitals", "digits", "spaces", "repeats", "distinct", "word_length", "words")


def features(text: str | None) -> list[float]:
    """Shares of kinds of characters, repeated and distinct words, and the logarithm of the length."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(1, len(text))
    found = text.split()
    n = max(1, len(found))
    repeats = sum(a == b for a, b in zip(found, found[1:]))
    return [counts[list(SYMBOLS)].sum() / size, counts[33] / size, counts[65:91].sum() / size, counts[48:58].sum() / size,
            counts[[9, 10, 13, 32]].sum() / size, repeats / n, len(set(found)) / n ** 0.9, min(len(text) / n, 50) / 10, np.log1p(n) / 10]


@dataclass
class QualityModel:
    """Weights of the standardised features, and how words change the log-odds of a toxic text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float
    toxic_prior: float
    toxic_words: dict[str, float]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return self.weights[0] + np.hstack([x, x ** 2]) @ self.weights[1:]


def fit_log_odds(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, scale, weights) of a logistic regression on features and their squares, by Newton's method."""
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = np.clip((x - mean) / scale, -8, 8)
    z = np.hstack([np.ones((len(z), 1)), z, z ** 2])
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.eye(len(w))
        step = np.linalg.solve(curve, z.T @ (y - p) - w)
        w = w + np.clip(step, -2, 2)
    return mean, scale, w


def odds(p: float) -> float:
    """Log-odds of a probability."""
    return float(np.log(p / (1 - p)))


def _with_features(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t) for t in texts])

    return docs.withColumn("features", extract("text"))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from at most ``TRAINING_DOCS`` labelled documents; None if both classes don't occur."""
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    # The bound above is what makes this side small enough to copy everywhere.
    sample = stored(_with_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select(
        "quality", "toxic", "features", F.array_distinct(words(F.col("text"))).alias("words")), "labelled")
    rows = sample.select("quality", "toxic", "features").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    x, y = np.stack(rows["features"].to_numpy()), rows["quality"].to_numpy() > 0
    mean, scale, weights = fit_log_odds(x, y)
    share = float((rows["toxic"] > 0).mean())
    telling: dict[str, float] = {}
    if 0 < share < 1:
        n, k = F.count("*"), F.sum((F.col("toxic") > 0).cast("int"))
        score = (F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
        found = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(n.alias("n"), k.alias("k"))
                 .where((score > TOXIC_SIGNIFICANCE) & (F.col("k") > TOXIC_LIFT * share * F.col("n")))
                 .orderBy(score.desc(), "word").limit(TOXIC_WORDS))
        telling = {r.word: float(np.log((r.k + UNSEEN * share) / (r.n - r.k + UNSEEN * (1 - share))) - odds(share)) for r in found.collect()}
    return QualityModel(mean, scale, weights, float(y.mean()), odds(share) if telling else 0.0, telling)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, toward: Column) -> DataFrame:
    """``groups`` (``n``, ``mean``, ``within``) plus ``posterior``, their mean drawn towards ``toward``.

    The weight of ``toward``, in documents, is the variance within groups
    over the variance between them.
    """
    spread = groups.withColumn("toward", toward).agg(
        F.sum(F.col("n") * F.col("within")) / F.sum("n"), F.sum(F.col("n") * F.pow(F.col("mean") - F.col("toward"), 2)) / F.sum("n"),
        F.count("*") / F.sum("n")).first()
    within, between, per_doc = (float(v or 0) for v in spread)
    between = max(between - within * per_doc, 1e-6)  # what chance adds to the spread does not count
    strength = F.lit(within / between)
    return groups.withColumn("posterior", (F.col("n") * F.col("mean") + strength * toward) / (F.col("n") + strength))


def quality(docs: DataFrame, model: QualityModel | None, site: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id``, ``evidence``, ``prior``, ``good`` (the posterior probability), ``toxic`` and ``keep``.

    Null sites and sections are groups of their own.  A null or empty text has
    the evidence of its length; repeated rows each get a row.  Without a model
    every document is kept.
    """
    if model is None:
        return docs.select("doc_id", *[F.lit(0.5).alias(c) for c in ("evidence", "prior", "good")],
                           F.lit(False).alias("toxic"), F.lit(True).alias("keep"))

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.log_odds(x), -12, 12))))

    toxic = F.lit(False)
    if model.toxic_words:
        weights = F.create_map(*[F.lit(x) for pair in model.toxic_words.items() for x in pair])
        telling = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, model.toxic_words)))
        toxic = F.aggregate(telling, F.lit(model.toxic_prior), lambda total, word: total + weights[word]) > odds(TOXIC_CERTAINTY)
    scored = stored(docs.select(
        "doc_id", F.coalesce(F.col(site), F.lit("")).alias("site"), F.coalesce(F.col(section), F.lit("")).alias("section"),
        evidence("text").alias("evidence"), toxic.alias("toxic")), "evidence")

    def averages(*keys: str) -> DataFrame:
        return scored.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("evidence").alias("mean"), F.var_pop("evidence").alias("within"))

    overall = scored.agg(F.avg("evidence")).first()[0]
    sites = _shrunk(averages("site"), F.lit(overall)).select("site", F.col("posterior").alias("site_posterior"))
    sections = _shrunk(averages("site", "section").join(sites, "site"), F.col("site_posterior"))
    prior = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), "posterior"))
    posterior = _log_odds(F.col("evidence")) + _log_odds(F.col("prior")) - odds(model.prior)
    return (scored.join(sections.select("site", "section", prior.alias("prior")), ["site", "section"])
            .withColumn("good", 1 / (1 + F.exp(-posterior)))
            .select("doc_id", "evidence", "prior", "good", "toxic", ((F.col("good") >= 0.5) & ~F.col("toxic")).alias("keep")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return quality(docs, train(docs, read_table(spark, tables_dir, "labels")))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that the classifier keeps; rows without an id stay."""
    return drop_ids(docs, quality(docs, train(docs, labels)).where("not keep"))
