"""Quality scores from document statistics: kernel ridge regression by random Fourier features.

Statistics of the whole text are turned into random cosine features, whose
inner products approximate a Gaussian kernel. Ridge regression on them needs
only sums over the labelled rows, which every partition adds up by itself.
Isotonic regression on rows that the fit has not seen then turns raw scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starloom.llm.hashing import word_hashes
from starloom.llm.storage import stored

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
ACCEPT = 0.7
#: Raw scores are counted in steps of 1 / _STEPS between -1 and 2 before the isotonic fit.
_STEPS = 1000
_FAN_IN = 16
_TEXTS_AT_ONCE = 200

_KINDS = np.zeros((256, 6), dtype=bool)  # upper case, letter, digit, sentence punctuation, other symbol, white space
_KINDS[65:91, 0] = True
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 1] = True
_KINDS[48:58, 2] = True
_KINDS[[ord(c) for c in ".,;:?'\"-()"], 3] = True
_KINDS[33:127, 4] = ~_KINDS[33:127, :4].any(axis=1)
_KINDS[[9, 10, 11, 12, 13, 32], 5] = True


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of numbers per text: its length, kinds of characters, and how words and lines repeat."""
    words, bounds = word_hashes(texts)
    rows = []
    for text, first, last in zip(texts, bounds[:-1], bounds[1:], strict=True):
        counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        n_bytes, n_words = max(1, len(text)), max(1, last - first)
        repeats = np.unique(words[first:last], return_counts=True)[1]
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append([
            np.log1p(last - first),
            *(counts @ _KINDS / n_bytes),
            (n_bytes - counts @ _KINDS[:, 5]) / n_words / 10,
            len(repeats) / n_words,
            repeats.max(initial=0) / n_words,
            np.square(repeats / n_words).sum(),
            len(repeats) / n_words**0.85,
            1 - len(set(lines)) / max(1, len(lines)),
            np.log1p(n_words / max(1, len(lines))),
        ])
    return np.array(rows, dtype=np.float64).reshape(len(texts), -1)


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    rows: list[np.ndarray] = []
    for first in range(0, len(texts), _TEXTS_AT_ONCE):
        rows += list(statistics([(t or "").encode() for t in texts[first : first + _TEXTS_AT_ONCE]]))
    return pd.Series(rows, dtype=object)


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few thousand numbers."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        scaled = np.clip((rows - self.centre) / self.spread, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance, between 0 and 1, that a document is of good quality."""
        return np.interp(self.lift(rows) @ self.weights, self.raw, self.chance)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to values in squared error weighted by counts."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, count in zip(values, counts, strict=True):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, length = blocks.pop()
            total = blocks[-1][1] + weight
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + mean * weight) / total, total, blocks[-1][2] + length]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _added(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Normal equations: each partition sums its rows, then a few tasks sum the partitions."""
    size = len(model.phases) + 1

    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                lifted = model.lift(np.stack(batch["stats"].to_numpy()))
                total += lifted.T @ np.column_stack([lifted, batch["quality"].to_numpy(dtype=float)])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums).reshape(total.shape)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = rows.mapInPandas(partition, "sums binary").repartition(_FAN_IN).mapInPandas(joined, "sums binary")
    total = np.sum([np.frombuffer(r.sums).reshape(size, size + 1) for r in sums.collect()], axis=0)
    return total[:, :-1], total[:, -1]


def fit(labelled: DataFrame, features: int = FEATURES, width: float = KERNEL_WIDTH, ridge: float = RIDGE,
        seed: int = 0) -> QualityModel | None:
    """Model from rows of stats, quality (0 or 1) and calibrate; None without rows to fit.

    Rows with calibrate false fit the regression, the others its calibration.
    If there are none of either kind, all rows serve for both.
    """
    parts = {r.calibrate: r["count"] for r in labelled.groupBy("calibrate").count().collect()}
    if not parts:
        return None
    fitting, calibrating = (labelled, labelled) if len(parts) < 2 else (
        labelled.filter(~F.col("calibrate")), labelled.filter("calibrate"))
    moments = (fitting.select(F.posexplode("stats")).groupBy("pos")
               .agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread")).orderBy("pos").collect())
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([m["mean"] for m in moments]), np.array([m.spread or 1.0 for m in moments]),
        rng.normal(0, 1 / width, (len(moments), features)), rng.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.zeros(1), np.zeros(1))
    squares, targets = _added(fitting, model)
    weights = np.linalg.solve(squares + ridge * squares[-1, -1] / features * np.eye(features + 1), targets)
    model = QualityModel(model.centre, model.spread, model.directions, model.phases, weights, model.raw, model.chance)

    @F.pandas_udf("int")
    def step(stats: pd.Series) -> pd.Series:
        return pd.Series(np.rint(np.clip(model.lift(np.stack(stats.to_numpy())) @ weights, -1, 2) * _STEPS).astype("int32"))

    steps = (calibrating.groupBy(step("stats").alias("step"))
             .agg(F.avg("quality").alias("good"), F.count("*").alias("rows")).orderBy("step").toPandas())
    chance = isotonic(steps["good"].to_numpy(dtype=float), steps["rows"].to_numpy(dtype=float))
    # A slight slope keeps the order of documents within a level.
    raw = steps["step"].to_numpy() / _STEPS
    ends = np.concatenate([[-1.0], raw, [2.0]])
    levels = np.concatenate([chance[:1], chance, chance[-1:]])
    return QualityModel(model.centre, model.spread, model.directions, model.phases, weights,
                        ends, 0.998 * levels + 0.002 * (ends + 1) / 3)


def remainder() -> Column:
    """A stable number from 0 to 3 for each doc_id, by which labels are set apart for testing and calibration."""
    return F.crc32(F.col("doc_id").cast("string")) % 4


def learn(statistics_of: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Model from doc_id and stats of documents and doc_id and quality of labels.

    Ids with remainder 2 are never learned from, those with 3 serve for calibration.
    """
    usable = labels.filter((remainder() != 2) & F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").cast("double").alias("quality"), (remainder() == 3).alias("calibrate"))
    return fit(stored(statistics_of.select("doc_id", "stats").join(usable, "doc_id").drop("doc_id"), "labelled-statistics"))


def _score(model: QualityModel | None, stats: Column) -> Column:
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf(DoubleType())
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return score(stats)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document, learned from the labels of some.

    docs needs doc_id and text; labels needs doc_id and quality; other columns
    are ignored. A score depends on the text alone. A null text is scored like
    an empty one; null labels and labels without a document are ignored.
    Without usable labels every score is 0.5. Returns doc_id, held_out (the id
    was kept from learning), score and predicted (1 from ACCEPT on); one row per row of docs.
    """
    known = stored(docs.select("doc_id", _statistics("text").alias("stats")), "document-statistics")
    return known.select("doc_id", F.coalesce(remainder() == 2, F.lit(False)).alias("held_out"),
                        _score(learn(known, labels), F.col("stats")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with a score of at least ACCEPT, with all their columns; all of them if there is nothing to learn from."""
    known = stored(docs.select("doc_id", _statistics("text").alias("stats")), "document-statistics")
    model = learn(known, labels)
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("document"), _score(model, _statistics("text")).alias("score"))
    return rows.filter(F.col("score") >= ACCEPT).select("document.*")
