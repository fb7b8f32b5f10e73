"""A quality classifier learned from trusted good texts and unlabelled web text.

Only positives are labelled. The non-negative unbiased risk estimates the loss on
negatives as the loss on unlabelled texts less the positives' share of it, and
never lets that estimate fall below zero. How many of the unlabelled texts are good
is estimated too: among the texts that a first model ranks highest, all are good, so
the share of all texts that lie there, over the share of the positives that do, is
the share of good texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, fold, stored
from marketlake.llm.hashing import byte_array, prefix_hashes, run_hashes, stretch_hashes, word_bounds

FIT_ROWS = 20_000
FIRST_PRIOR = 0.5
# Logits are counted in steps this fine, between the limits of a score.
LOGIT_STEP, LOGIT_LIMIT = 0.01, 30
LEAST_SHARE = 0.05  # of the positives, for an estimate of the class prior
BINS = 12
STEPS = 400
FOLDS, HELD_OUT_FOLD = 3, 1

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_runs", "repeated_words", "repeated_lines",
    "upper", "digits", "symbols", "stops", "beyond_ascii", "short_words", "long_words", "words_a_line",
)


def features(text: str | None) -> np.ndarray:
    """Ratios that describe the form of a whole text, not its subject; an empty one has zeros."""
    data = byte_array(text)
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return np.zeros(len(FEATURES))
    sums, lengths = prefix_hashes(data), ends - starts
    words = stretch_hashes(sums, starts, ends)
    runs = run_hashes(words, min(5, n))
    breaks = np.concatenate([[0], np.flatnonzero(data == 10) + 1, [len(data) + 1]])
    lines = stretch_hashes(sums, breaks[:-1], breaks[1:] - 1)
    kinds = np.bincount(data, minlength=256)
    total = kinds.sum()
    marks = kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()
    stops = kinds[[33, 44, 46, 63]].sum()
    return np.array([
        np.log1p(n), lengths.mean(), len(np.unique(words)) / n, 1 - len(np.unique(runs)) / len(runs),
        np.mean(words[1:] == words[:-1]) if n > 1 else 0, 1 - len(np.unique(lines)) / len(lines),
        kinds[65:91].sum() / total, kinds[48:58].sum() / total, (marks - stops) / total, stops / n,
        kinds[128:].sum() / total, np.mean(lengths < 3), np.mean(lengths > 20), n / len(lines),
    ])


def text_features(texts: pd.Series) -> pd.Series:
    return pd.Series([features(text) for text in texts])


class Model:
    """An additive logistic model over features cut into bins."""

    def __init__(self, sample: np.ndarray) -> None:
        self.cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in sample.T]
        self.first = np.cumsum([1, *(len(c) + 2 for c in self.cuts)])
        self.weights = np.zeros(self.first[-1])

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Which weights count for each row: one per feature."""
        found = [f + np.searchsorted(c, x, "left") for f, c, x in zip(self.first, self.cuts, rows.T, strict=False)]
        return np.stack(found, axis=1)

    def logits(self, places: np.ndarray) -> np.ndarray:
        return self.weights[0] + self.weights[places].sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.places(rows)), -LOGIT_LIMIT, LOGIT_LIMIT)))

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, decay: float = 1e-4) -> None:
        """Minimise ``prior * R_p(+1) + max(0, R_u(-1) - prior * R_p(-1))`` for the logistic loss."""
        p, u = self.places(positive), self.places(unlabelled)
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)

        def gradient(places: np.ndarray, slope: np.ndarray) -> np.ndarray:
            out = np.bincount(places.ravel(), np.repeat(slope, places.shape[1]), len(self.weights))
            out[0] = slope.sum()
            return out / len(places)

        for step in range(1, steps + 1):
            fp, fu = self.logits(p), self.logits(u)
            sp, su = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
            negative_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
            negative = gradient(u, su) - prior * gradient(p, sp)
            # Where the estimate has gone below zero, the step takes it back up and leaves the rest alone.
            slope = -negative if negative_risk < 0 else negative + prior * gradient(p, sp - 1)
            slope = slope + decay * self.weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            self.weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _sample(rows: DataFrame, wanted: int) -> np.ndarray:
    """About ``wanted`` rows, or all if there are fewer, drawn by a hash of the id."""
    share = wanted / max(rows.count(), 1)
    drawn = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))) if share < 1 else rows
    features = drawn.select("features").toPandas().features.to_list()
    return np.stack(features) if features else np.zeros((0, len(FEATURES)))


def _logit_counts(rows: DataFrame, model: Model) -> pd.DataFrame:
    """How many of all ``rows``, and how many good ones, have each logit, highest first."""

    @F.pandas_udf("int")
    def step(batch: pd.Series) -> pd.Series:
        logits = np.clip(model.logits(model.places(np.stack(batch.to_list()))), -LOGIT_LIMIT, LOGIT_LIMIT)
        return pd.Series(np.round(logits / LOGIT_STEP).astype(int))

    counts = rows.groupBy(step("features").alias("step")).agg(F.count("*").alias("all"), F.count_if("good").alias("good"))
    return counts.toPandas().sort_values("step", ascending=False)


def estimated_prior(every: np.ndarray, good: np.ndarray) -> float:
    """Share of good texts, from counts of all texts and of known good ones by falling logit.

    Every cut bounds the share from above; a margin for chance keeps cuts with few texts from winning.
    """
    above, good_above = np.cumsum(every) / every.sum(), np.cumsum(good) / good.sum()
    margin = np.sqrt(1 / every.sum()) + np.sqrt(1 / good.sum())
    cuts = good_above >= LEAST_SHARE
    best = np.argmin((above[cuts] + margin) / good_above[cuts])
    return float(min(above[cuts][best] / good_above[cuts][best], 1))


def _fitted(known: DataFrame, prior: float, fit_rows: int) -> Model | None:
    """A model fitted on samples of the good and of all texts, if any is good."""
    positive, unlabelled = _sample(known.filter("good"), fit_rows), _sample(known, fit_rows)
    if not len(positive) or not len(unlabelled):
        return None
    model = Model(np.concatenate([positive, unlabelled]))
    model.fit(positive, unlabelled, prior)
    return model


def classify(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row.

    Labels of the fold held out are never read, labels other than 1 not at all, and a score
    depends on the text alone. The model is fitted on about ``fit_rows`` positives and as many
    unlabelled texts; the share of good texts and the cut between good and poor come from the
    scores of all documents outside that fold.

    Null and empty texts are scored as texts of zeros, and rows that repeat an id each
    get their score. Without any positive label every score is one half.
    """
    rows = stored(docs.select("doc_id", F.pandas_udf(text_features, "array<double>")("text").alias("features")), "quality_features")
    good = labels.filter((fold(FOLDS) != HELD_OUT_FOLD) & (F.col("quality") == 1)).select("doc_id").distinct()
    known = rows.filter(fold(FOLDS) != HELD_OUT_FOLD).join(good.withColumn("good", F.lit(True)), "doc_id", "left")
    known = stored(known.select("doc_id", "features", F.coalesce("good", F.lit(False)).alias("good")), "quality_known")
    scores = F.lit(0.5)
    if not known.filter("good").isEmpty():
        # The share of good texts is judged on the half that the first model has not seen.
        half = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
        first, counts = _fitted(known.filter(half), FIRST_PRIOR, fit_rows), None
        if first is not None:
            counts = _logit_counts(known.filter(~half), first)
        judged = counts is not None and counts.good.sum() > 0
        prior = estimated_prior(counts["all"].to_numpy(), counts.good.to_numpy()) if judged else FIRST_PRIOR
        model = _fitted(known, prior, fit_rows)
        # One half is the score that about a share of ``prior`` of all texts reaches.
        counts = _logit_counts(known, model)
        above = np.cumsum(counts["all"].to_numpy()) / counts["all"].sum()
        model.weights[0] -= (counts.step.iloc[np.argmin(np.abs(above - prior))] - 0.5) * LOGIT_STEP

        @F.pandas_udf("double")
        def score(batch: pd.Series) -> pd.Series:
            return pd.Series(model.scores(np.stack(batch.to_list())) if len(batch) else [], dtype="float64")

        scores = score("features")
    scored = rows.select("doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), scores.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document of a folder."""
    return classify(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
