"""Scoring per-station logistic models and measuring their quality.

The model store is long: one row per station and feature.  Scoring folds it
to one row per station with a weight column per known feature, joins that to
the feature rows and evaluates ``z = sum(weight * feature)`` as a native
expression.  An absent weight counts as 0; a weighted feature that is null
makes the probability null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.config import MODEL_FEATURES
from curbcast.operators.features import TIME_HARMONICS, slot_harmonics

# A busy station's rows are spread over this many join keys.
SHARES = 32

# Rows scored at once for all slots, few enough for a processor's cache.
SLICE_ROWS = 1 << 10


def wide_weights(models: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """One row per station: ``w_<feature>`` (null when absent) and ``n_unknown``.

    Copies of a (station, feature) row carry the same weight, so ``max``
    keeps it once.  ``n_unknown`` counts features the scorer does not know;
    such a station cannot be scored.
    """
    known = list(features)
    aggs = [F.max(F.when(F.col("feature") == f, F.col("weight"))).alias(f"w_{f}") for f in known]
    aggs.append(F.count(F.when(~F.col("feature").isin(known), 1)).alias("n_unknown"))
    return models.groupBy("station_id").agg(*aggs)


def _feature_sql(f: str) -> str:
    return "1.0D" if f == "intercept" else f"CAST(`{f}` AS DOUBLE)"


def logit_sql(features=MODEL_FEATURES) -> str:
    """``z``: sum of weight times feature, absent weights counting as 0."""
    return " + ".join(f"coalesce(`w_{f}` * {_feature_sql(f)}, 0.0D)" for f in features)


def unscorable_sql(features=MODEL_FEATURES) -> str:
    """True when a weighted feature is null or the station has unknown features."""
    terms = ["n_unknown > 0"] + [
        f"(`w_{f}` IS NOT NULL AND `{f}` IS NULL)" for f in features if f != "intercept"
    ]
    return " OR ".join(terms)


def logit(features) -> Column:
    """``z`` over the given features, or null when the row cannot be scored."""
    return F.expr(f"CASE WHEN {unscorable_sql(features)} THEN CAST(NULL AS DOUBLE) ELSE {logit_sql(features)} END")


def probability(features=MODEL_FEATURES) -> Column:
    """``1 / (1 + exp(-z))``, or null when the row cannot be scored.

    Built as one SQL expression, so a wide feature set costs one parse on
    the driver rather than hundreds of expression calls.
    """
    return F.expr(
        f"CASE WHEN {unscorable_sql(features)} THEN CAST(NULL AS DOUBLE) "
        f"ELSE 1.0D / (1.0D + exp(-({logit_sql(features)}))) END"
    )


def with_weights(rows: DataFrame, weights: DataFrame, spread_by: str) -> DataFrame:
    """Join each row to its station's weights, dropping rows of stations without any.

    ``weights`` is the output of :func:`wide_weights`.  A station may hold a large
    share of all rows, so its rows are dealt into ``SHARES`` by the column
    ``spread_by``, and its one row of weights is copied to each share.
    """
    shares = weights.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = rows.withColumn("_share", F.pmod(F.hash(spread_by), F.lit(SHARES)))
    return dealt.join(shares, ["station_id", "_share"]).drop("_share")


def score(rows: DataFrame, weights: DataFrame, features=MODEL_FEATURES, spread_by: str = "occupancydatetime") -> DataFrame:
    """Attach each row's probability of a free space by its station's weights."""
    return with_probability(with_weights(rows, weights, spread_by), features)


def with_probability(rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Turn the weights that rows carry into their probability."""
    wcols = [f"w_{f}" for f in features] + ["n_unknown"]
    return rows.withColumn("probability", probability(features)).drop(*wcols)


def _likeliest_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of rows of one search, the likeliest station of every slot."""
    harmonics = np.array([list(slot.values()) for slot in slot_harmonics()]).T
    for part in (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, batch.num_rows, SLICE_ROWS)):
        column = {name: part.column(name).to_numpy(zero_copy_only=False) for name in part.schema.names}
        weights = np.nan_to_num(np.column_stack([column[f"w_{name}"].astype(float) for name in TIME_HARMONICS]))
        scored = np.flatnonzero(~np.isnan(column["z"].astype(float)))
        if not len(scored):
            continue
        z, search, station, rank = (column[name][scored] for name in ("z", "request_id", "station_id", "station_rank"))
        with np.errstate(over="ignore"):
            chance = 1.0 / (1.0 + np.exp(-(z.astype(float)[:, None] + weights[scored] @ harmonics)))
        key = np.rint(chance * 1e12).astype(np.int64)
        key *= 1_000_000
        key += np.maximum(999_999 - rank.astype(np.int64), 0)[:, None]
        starts = np.flatnonzero(np.append(True, search[1:] != search[:-1]))
        best = np.repeat(np.maximum.reduceat(key, starts), np.diff(np.append(starts, len(search))), axis=0)
        row, slot = np.nonzero(key == best)
        found = [search[row], slot.astype(np.int32), station[row], rank[row], chance[row, slot], key[row, slot]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["request_id", "slot_index", "station_id", "station_rank", "probability", "key"])


def likeliest_per_slot(rows: DataFrame) -> DataFrame:
    """For every search and slot, the station most likely to have a free space.

    ``rows`` holds ``request_id, station_id, station_rank``, the score ``z`` of the date
    and the weights of the time of day.  The nearer of equally likely stations counts:
    probability, rounded to 12 places, and rank are packed into one long; ranks from a
    million on would count as equal.  Stations are compared in the task that scores
    them, so what is shuffled grows with the searches and not with the stations around them.
    """
    rows = rows.select(
        F.col("request_id").cast("long"), F.col("station_id").cast("long"), "station_rank", "z", *(f"w_{name}" for name in TIME_HARMONICS)
    )
    schema = "request_id long, slot_index int, station_id long, station_rank int, probability double, key long"
    # a search's rows may be spread over several batches
    best = [F.max_by(name, "key").alias(name) for name in ("station_id", "station_rank", "probability")]
    return rows.mapInArrow(_likeliest_in_batch, schema).groupBy("request_id", "slot_index").agg(*best)


def quality(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, Brier score and base rate of scored rows per group.

    ``n_rows`` counts all rows, ``n_scored`` those with a probability; the
    three measures are over scored rows and null when there are none.
    """
    p = F.col("probability")
    y = F.col("available").cast("double")
    s = p.isNotNull()
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(p).alias("n_scored"),
        F.avg(F.when(s, ((p > 0.5) == F.col("available")).cast("double"))).alias("accuracy"),
        F.avg(F.when(s, F.pow(p - y, 2))).alias("brier"),
        F.avg(F.when(s, y)).alias("base_rate"),
    )
