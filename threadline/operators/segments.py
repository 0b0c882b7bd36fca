"""Customer segmentation: z-scores, k-means and rule-based segment names.

Scaling statistics are one global aggregate (14 numbers) applied as
literals. K-means picks several seeded sets of centres (k-means++) and moves all
of them, both in shared passes over one persisted feature table; the best one by
inertia wins. The driver holds a few numbers of each set, and how many jobs it
runs does not grow with the number of sets.
Profiles and names are computed over the k segment rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.operators.rollups import customer_features
from threadline.schemas import SEGMENT_FEATURES
from threadline.session import scratch_path, ship_by_value, stage

ship_by_value(__name__)

MAX_SEGMENTS = 4
RESTARTS = 10
DRAWN_SETS = 4  # of centres for each start; the best one after TRIAL_STEPS goes on
TRIAL_STEPS = 2
MAX_ITERATIONS = 100
CONVERGENCE_TOL = 1e-9

REFUND_SEEKERS = "Refund Seekers"
HIGH_COMPLAINT = "High Complaint Customers"
LOYAL = "Loyal Customers"
OCCASIONAL = "New / Occasional Customers"


@dataclass
class SegmentFit:
    """A fitted segmentation: assignments, the scaling used and the centres."""

    assignments: DataFrame   # customer_id, segment, inertia
    scaling: DataFrame       # feature, mean, stddev
    centres: DataFrame       # segment, feature, value


def scaling_stats(customers: DataFrame) -> dict[str, tuple[float, float]]:
    """Population mean and deviation of each feature, nulls as zero."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SEGMENT_FEATURES]
    aggs = []
    for c, e in zip(SEGMENT_FEATURES, filled):
        aggs += [F.avg(e).alias(f"m_{c}"), F.stddev_pop(e).alias(f"s_{c}")]
    row = customers.agg(*aggs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in SEGMENT_FEATURES}


def standardize_features(customers: DataFrame, stats: dict | None = None) -> DataFrame:
    """Each feature, nulls as 0, as a z-score; a constant feature becomes 0."""
    stats = stats or scaling_stats(customers)
    cols = []
    for c in SEGMENT_FEATURES:
        mean, std = stats[c]
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        z = (x - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)
        cols.append(z.alias(f"z_{c}"))
    return customers.select("customer_id", *cols)


def _distance2(centre: Sequence[float]) -> Column:
    """Squared distance of the z columns of a row to ``centre``."""
    return sum(((F.col(f"z_{c}") - F.lit(float(x))) ** 2 for c, x in zip(SEGMENT_FEATURES, centre)), F.lit(0.0))


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """Place of the nearest centre, the first one on ties."""
    distances = [F.struct(_distance2(centre).alias("distance"), F.lit(i).alias("place")) for i, centre in enumerate(centres)]
    return F.array_min(F.array(*distances))["place"]


def _draws(starts: list[np.ndarray], seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task and start: the row drawn as its next centre, behind the number by which it was drawn.

    The smallest exponential number divided by the row's squared distance to the
    nearest centre so far draws each row in proportion to that distance. Numbers
    follow from the row's ``draw`` column, so they do not depend on its task.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn: dict[int, list[float]] = {}
        for batch in batches:
            z = batch.drop(columns="draw").to_numpy(np.float64)
            for r, centres in enumerate(starts):
                mixed = pd.util.hash_array(batch["draw"].to_numpy(np.int64) + ((seed + r) << 20) + len(centres))
                number = -np.log((mixed + 0.5) / 2.0 ** 64)
                if len(centres):
                    far = np.min([((z - centre) ** 2).sum(axis=1) for centre in centres], axis=0)
                    number = np.divide(number, far, out=np.full(len(z), np.inf), where=far > 0)
                at = number.argmin() if len(z) else None
                if at is not None and number[at] < np.inf:
                    drawn[r] = min(drawn.get(r, [np.inf]), [number[at], *z[at]])
        yield pd.DataFrame({"start": list(drawn), "drawn": list(drawn.values())})

    return draw


def _first_centres(rows: DataFrame, k: int, sets: int, seed: int) -> list[np.ndarray]:
    """``sets`` sets of ``k`` centres by k-means++, fewer where there are fewer different rows; one pass a centre."""
    starts = [np.empty((0, len(SEGMENT_FEATURES)))] * sets
    for _ in range(k):
        best: dict[int, list[float]] = {}
        for row in rows.mapInPandas(_draws(starts, seed), "start int, drawn array<double>").collect():
            best[row.start] = min(best.get(row.start, [np.inf]), row.drawn)
        starts = [np.vstack([centres, best[r][1:]]) if r in best else centres for r, centres in enumerate(starts)]
    return starts


def _totals(starts: list[np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task and start: its number, its cost, and size and feature sums of each segment, as one list of numbers."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.zeros(1), np.zeros(len(centres)), np.zeros(centres.shape)) for centres in starts]
        for batch in batches:
            z = batch.to_numpy(np.float64)
            for centres, (cost, sizes, sums) in zip(starts, found):
                distances = (centres * centres).sum(axis=1) - 2 * (z @ centres.T)
                held = distances.argmin(axis=1)[:, None] == np.arange(len(centres))
                cost += (z * z).sum() + distances.min(axis=1).sum()
                sizes += held.sum(axis=0)
                sums += held.T.astype(np.float64) @ z
        yield pd.DataFrame({"start": range(len(starts)), "totals": [np.concatenate([part.ravel() for part in parts]) for parts in found]})

    return add_up


def _best_centres(z: DataFrame, starts: list[np.ndarray]) -> np.ndarray:
    """K-means from every start; the centres of the one with the smallest cost.

    All starts take their next step in the same pass over ``z``, so the number
    of passes does not grow with the number of starts. A start whose centres
    stand still takes no more steps. A task sends back a few numbers per start.
    Of every ``DRAWN_SETS`` starts in a row, one goes on after ``TRIAL_STEPS``.
    """
    moving, costs = list(range(len(starts))), [np.inf] * len(starts)
    for steps in range(MAX_ITERATIONS):
        totals: dict[int, np.ndarray] = {}
        for row in z.mapInPandas(_totals([starts[r] for r in moving]), "start int, totals array<double>").collect():
            totals[row.start] = totals.get(row.start, 0.0) + np.array(row.totals)
        still = set()
        for place, numbers in totals.items():
            r, k = moving[place], len(starts[moving[place]])
            sizes, sums = numbers[1:k + 1, None], numbers[k + 1:].reshape(k, -1)
            # A segment without customers keeps its centre.
            centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), starts[r])
            if (((centres - starts[r]) ** 2).sum(axis=1) <= CONVERGENCE_TOL ** 2).all():
                still.add(r)
            starts[r], costs[r] = centres, numbers[0]
        if steps == TRIAL_STEPS:
            ahead = {min(range(r, min(r + DRAWN_SETS, len(starts))), key=costs.__getitem__) for r in range(0, len(starts), DRAWN_SETS)}
            costs = [cost if r in ahead else np.inf for r, cost in enumerate(costs)]
        moving = [r for r in moving if r not in still and costs[r] < np.inf]
        if not moving:
            break
    return starts[int(np.argmin(costs))]


def fit_segments(z: DataFrame, k: int | None = None, restarts: int = RESTARTS, seed: int = 42) -> SegmentFit:
    """K-means over the z columns, best of ``restarts`` seeded runs.

    ``k`` defaults to min(4, customers), at least 1; with one segment every
    customer is in segment 0. Segment numbers are compacted to 0..k'-1.
    """
    spark = z.sparkSession
    zcols = [f"z_{c}" for c in SEGMENT_FEATURES]
    rows = z.select(*zcols, F.xxhash64("customer_id").alias("draw")).persist(StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    k = max(1, min(MAX_SEGMENTS, n)) if k is None else k
    centres = np.zeros((1, len(zcols)))
    if n > 0 and k > 1:
        centres = _best_centres(rows.select(*zcols), _first_centres(rows, k, restarts * DRAWN_SETS, seed))
    means = rows.groupBy(_nearest(centres).alias("place")).agg(*[F.avg(c).alias(c) for c in zcols]).orderBy("place").collect()
    # Only the segments actually used are numbered.
    segment = _nearest([centres[row.place] for row in means] or centres)
    own = F.array(*[_distance2([row[c] for c in zcols]) for row in means] or [F.lit(0.0)])
    inertia = rows.agg(F.sum(F.get(own, segment))).first()[0] or 0.0
    rows.unpersist()
    assignments = z.select("customer_id", segment.alias("segment"), F.lit(float(inertia)).alias("inertia"))
    scaling = spark.createDataFrame([(c,) for c in SEGMENT_FEATURES], "feature string")
    centre_long = spark.createDataFrame(
        [(i, c, row[f"z_{c}"]) for i, row in enumerate(means) for c in SEGMENT_FEATURES], "segment int, feature string, value double")
    return SegmentFit(assignments, scaling, centre_long)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Size and mean of each original (unscaled, unfilled) feature per segment."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in SEGMENT_FEATURES],
    )


def name_segments(profiles: DataFrame) -> DataFrame:
    """First matching rule against the median profile over segments."""
    everyone = Window.partitionBy()

    def med(c: str) -> Column:
        return F.median(c).over(everyone)

    refund, neg, sent = F.col("refund_requests"), F.col("negative_conversations"), F.col("avg_sentiment")
    name = (
        F.when(F.coalesce((refund >= med("refund_requests")) & (refund > 0), F.lit(False)), F.lit(REFUND_SEEKERS))
        .when(F.coalesce(neg > med("negative_conversations"), F.lit(False)), F.lit(HIGH_COMPLAINT))
        .when(F.coalesce(sent > med("avg_sentiment"), F.lit(False)), F.lit(LOYAL))
        .otherwise(F.lit(OCCASIONAL))
    )
    return profiles.select("segment", name.alias("segment_name"))


def customer_segments(customers: DataFrame, restarts: int = RESTARTS) -> tuple[DataFrame, SegmentFit]:
    """Customer features with their segment and segment name, and the fit."""
    spark = customers.sparkSession
    stats = scaling_stats(customers)
    fit = fit_segments(standardize_features(customers, stats), restarts=restarts)
    fit.scaling = spark.createDataFrame(
        [(c, float(stats[c][0]), float(stats[c][1])) for c in SEGMENT_FEATURES],
        "feature string, mean double, stddev double")
    segmented = customers.join(fit.assignments.select("customer_id", "segment"), "customer_id")
    names = name_segments(segment_profiles(segmented))
    out = segmented.join(F.broadcast(names), "segment")
    return out.select(*customers.columns, "segment", "segment_name"), fit


def nearest_segment(customers: DataFrame, scaling: DataFrame, centres: DataFrame) -> DataFrame:
    """``(customer_id, segment)``: the fitted segment whose centre lies nearest to each customer.

    ``scaling`` and ``centres`` are those of an earlier fit and stay as they
    are; ties go to the smaller segment. Null without any centre. Both tables
    have a few rows, whatever the number of customers.
    """
    stats = {row.feature: (row.mean, row.stddev) for row in scaling.collect()}
    fitted: dict[int, dict[str, float]] = {}
    for row in centres.collect():
        fitted.setdefault(row.segment, {})[row.feature] = row.value
    distances = [F.struct(sum(((F.col(f"z_{c}") - F.lit(centre[c])) ** 2 for c in SEGMENT_FEATURES), F.lit(0.0)).alias("distance"),
                          F.lit(segment).alias("segment")) for segment, centre in sorted(fitted.items())]
    nearest = F.array_min(F.array(*distances))["segment"] if distances else F.lit(None).cast("int")
    return standardize_features(customers, stats).select("customer_id", nearest.alias("segment"))


def segment_moves(cf: DataFrame, cut: datetime) -> DataFrame:
    """Segment and segment name of every customer before and after ``cut``.

    Segments are fitted and named on conversations that started before ``cut``
    (UTC when it has no zone). The fit is stored and applied as it is to the
    features of the later ones. A customer without conversations in a period
    has nulls for it. Conversations without customer or start are left out.
    """
    spark = cf.sparkSession
    began = F.unix_micros("started_at")
    moment = (cut if cut.tzinfo else cut.replace(tzinfo=timezone.utc)) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    border = F.lit(moment // timedelta(microseconds=1))
    earlier = stage(customer_features(cf.where(began < border)), scratch_path(spark, "earlier-customers"))
    segmented, fit = customer_segments(earlier)
    segmented = stage(segmented, scratch_path(spark, "earlier-segments"))
    scaling, centres = (stage(table, scratch_path(spark, "segment-fit")) for table in (fit.scaling, fit.centres))
    names = F.broadcast(segmented.select("segment", "segment_name").distinct())
    later = nearest_segment(customer_features(cf.where(began >= border)), scaling, centres).join(names, "segment", "left")
    before = segmented.select("customer_id", F.col("segment").alias("segment_before"), F.col("segment_name").alias("name_before"))
    after = later.select("customer_id", F.col("segment").alias("segment_after"), F.col("segment_name").alias("name_after"))
    return before.join(after, "customer_id", "full").select("customer_id", "segment_before", "name_before", "segment_after", "name_after")
