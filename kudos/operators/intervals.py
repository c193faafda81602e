"""How far a movie's mean rating can be trusted: bootstrap intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.operators.ratings import counted, movie_rating_histogram, movie_rating_stats

REPLICATES = 4000
# Largest number of drawn counts held at a time.
DRAWN_AT_ONCE = 1 << 22


def resampled_means(values: np.ndarray, counts: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Sorted means of ``replicates`` samples, each as large as the data and drawn from it with replacement.

    A sample is drawn as the number of times that each distinct value occurs in it.
    """
    rng = np.random.default_rng(seed)
    total = int(counts.sum())
    step = max(1, DRAWN_AT_ONCE // len(values))
    means = [
        rng.multinomial(total, counts / total, size=min(step, replicates - done)) @ values / total
        for done in range(0, replicates, step)
    ]
    return np.sort(np.concatenate(means))


def movie_average_interval(
    ratings: DataFrame, confidence: float = 0.95, replicates: int = REPLICATES
) -> DataFrame:
    """``movie_id, rating_count, avg_rating, low, high``: the mean and its bootstrap interval.

    A task gets a movie as its histogram, one entry for each distinct rating value
    and not for each rating.  The movie seeds its own draws, so the same ratings give
    the same interval in any order.
    """
    tail = (1 - confidence) / 2
    low_at = max(0, int(np.ceil(tail * replicates)) - 1)
    high_at = int(np.ceil((1 - tail) * replicates)) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [], []
            for movie, histogram in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values, counts = np.array([(h["rating"], h["n"]) for h in histogram]).T
                means = resampled_means(values, counts, replicates, abs(movie))
                low.append(means[low_at])
                high.append(means[high_at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(low, pa.float64()), pa.array(high, pa.float64())], ["movie_id", "low", "high"]
            )

    entries = F.sort_array(F.collect_list(F.struct("rating", "n")))
    histograms = movie_rating_histogram(ratings).groupBy("movie_id").agg(entries.alias("histogram"))
    drawn = histograms.where(F.size("histogram") > 1).mapInArrow(run, "movie_id long, low double, high double")
    mean = F.col("mean_rating")
    return (
        movie_rating_stats(counted(ratings))
        .join(drawn, "movie_id", "left")
        .select(
            "movie_id",
            "rating_count",
            mean.alias("avg_rating"),
            F.coalesce("low", mean).alias("low"),
            F.coalesce("high", mean).alias("high"),
        )
    )
