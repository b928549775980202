"""Ordering documents so that every stretch holds the sources in their target weights.

All sources are dealt out at once, each at a rate equal to its weight: document
k of a source with weight w is due at time (k + 1/2) / w. The order of these
times is the mixture. At any time every source is within half a document of its
share, so rounding errors never add up, and a source that runs out leaves the
others' proportions as they are. A document's place follows from its own time
alone: it is the number of documents of all sources that are due before.

Only the largest sources are kept apart for this. All others share one stream
that is dealt out at the sum of their rates; its documents are put in the order
of their own times first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_DOCS = 100
FLATTENING = 0.7
ROWS_PER_BUCKET = 2_000


@dataclass(frozen=True)
class Stream:
    """How many documents are dealt out by which time; linear between the given points."""

    times: np.ndarray
    dealt: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, weights: np.ndarray, sources: np.ndarray) -> Stream:
        """The joint stream of so many ``sources`` of each size and weight."""
        ends = sizes / weights
        order = np.argsort(ends, kind="stable")
        times = np.append(0, ends[order])
        # A source adds its rate until it runs out.
        rates = np.cumsum((weights * sources)[order][::-1])[::-1]
        dealt = np.append(0, np.cumsum(np.diff(times) * rates))
        dealt[dealt >= dealt[-1]] = total = (sizes * sources).sum()  # without rounding
        return cls(times, np.minimum(dealt, total))

    def due(self, index: np.ndarray) -> np.ndarray:
        """Time at which each of the stream's documents is due."""
        return np.interp(index + 0.5, self.dealt, self.times)

    def before(self, time: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Number of documents due before each time, or at that very time where ``ties``."""
        def counts(index: np.ndarray) -> np.ndarray:
            due = self.due(index)
            return (due < time) | ties & (due == time)

        # The estimate can be one off by rounding; the due times themselves decide.
        near = np.floor(np.interp(time, self.times, self.dealt) + 0.5).astype(np.int64)
        more = (near < self.dealt[-1]) & counts(near)
        return near + more - ((near > 0) & ~counts(near - 1))


def places(streams: list[Stream], stream: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Place in the mixture of each stream's document; together they are 0, 1, 2 and so on."""
    time = np.zeros(len(stream))
    for i in np.unique(stream):
        time[stream == i] = streams[i].due(index[stream == i])
    out = np.zeros(len(stream), np.int64)
    for i, other in enumerate(streams):
        out += np.where(stream == i, index, other.before(time, i < stream))
    return out


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                id_col: str = "doc_id", source_col: str = "source",
                block_docs: int = BLOCK_DOCS, position_col: str = "position") -> DataFrame:
    """``docs`` with a ``position``: in its order, sources come in their target weights.

    Without ``weights``, a source's weight is its number of documents to the
    power of 0.7, which favours small sources. While all sources last, any
    prefix holds each within one block (``block_docs`` documents) of its target;
    when one runs out, the rest keep their proportions. There may be any number
    of sources: beyond two for each document of a block, the smallest are held
    to that bound together, and take turns by weight among themselves. Every
    document appears once; within a source the order is a fixed shuffle.
    Positions count from 0 without gaps.

    NULL is a source of its own. Sources missing from ``weights`` get the mean
    weight. Repeated rows and rows without an id get positions of their own. A
    column named like the position is replaced. An empty table gives an empty
    result.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    usual = sum(weights.values()) / len(weights) if weights else 1.0

    def weigh(source: pd.Series, size: pd.Series) -> np.ndarray:
        if weights is None:
            return size.to_numpy(np.float64) ** FLATTENING
        return np.array([weights.get(None if pd.isna(s) else s, usual) for s in source], np.float64)

    sizes = docs.groupBy(F.col(source_col).alias("name")).agg(F.count("*").alias("size"))
    most = 2 * block_docs - 1  # each stream can push another off by half a document
    apart = sizes.orderBy(F.desc("size"), "name").limit(most + 1).collect()
    crowded = len(apart) > most
    apart = apart[:most - 1] if crowded else apart
    numbers = {name: i for i, (name, _) in enumerate(apart)}
    rates = weigh(pd.Series([r[0] for r in apart], dtype=object),
                  pd.Series([r[1] for r in apart], dtype="int64"))
    streams = [Stream.of(np.array([r[1]]), np.array([rate]), np.array([1]))
               for r, rate in zip(apart, rates)]

    def stream_of(source: pd.Series) -> np.ndarray:
        codes, distinct = pd.factorize(source, use_na_sentinel=False)
        return np.array([numbers.get(None if pd.isna(s) else s, len(numbers))
                         for s in distinct], np.int64)[codes]

    if crowded:
        @F.pandas_udf("double")
        def joint_weight(source: pd.Series, size: pd.Series) -> pd.Series:
            return pd.Series(weigh(source, size)).where(stream_of(source) == len(numbers))

        groups = sizes.select("size", joint_weight("name", "size").alias("weight")).filter(
            "weight IS NOT NULL").groupBy("size", "weight").count().collect()
        streams.append(Stream.of(*(np.array(c) for c in zip(*groups))))

    @F.pandas_udf("bigint")
    def position(source: pd.Series, index: pd.Series) -> pd.Series:
        return pd.Series(places(streams, stream_of(source), index.to_numpy(np.int64)))

    # Number each source's documents in parallel: within hash buckets, plus the
    # bucket's offset in its source.
    buckets = int(sum(s.dealt[-1] for s in streams) // ROWS_PER_BUCKET + 1)
    columns = [c for c in docs.columns if c != position_col]
    keyed = docs.select(*columns, F.xxhash64(id_col).alias("_order")).withColumn(
        "_bucket", F.pmod("_order", F.lit(buckets))).withColumn(
        "_source", F.struct(F.col(source_col).alias("name")))
    whole = Window.partitionBy("_source")
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_source", "_bucket").count().select(
        "_source", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
        *[F.sum("count").over(whole).alias("_size")] * crowded)
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", id_col)
    numbered = keyed.withColumn("_row", F.row_number().over(inside)).join(
        offsets, ["_source", "_bucket"]).withColumn("_index", F.col("_offset") + F.col("_row") - 1)
    if crowded:
        @F.pandas_udf("double")
        def turn(source: pd.Series, size: pd.Series, index: pd.Series, phase: pd.Series
                 ) -> pd.Series:
            """About how many documents of the joint stream are due before; NULL outside it."""
            time = (index + phase).to_numpy() / weigh(source, size)
            return pd.Series(np.interp(time, streams[-1].times, streams[-1].dealt)).where(
                stream_of(source) == len(numbers))

        # Sources of equal weight start at different times, or all would come at once.
        phase = (F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
        timed = numbered.withColumn("_turn", turn(F.col(source_col), "_size", "_index", phase)) \
            .withColumn("_part", F.coalesce(F.floor(F.col("_turn") / ROWS_PER_BUCKET),
                                            -1 - F.col("_bucket")))
        earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = timed.filter("_part >= 0").groupBy("_part").count().select(
            "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
        in_turn = Window.partitionBy("_part").orderBy("_turn", "_order", id_col)
        numbered = timed.withColumn("_nth", F.row_number().over(in_turn)).join(
            starts, "_part", "left").withColumn(
            "_index", F.coalesce(F.col("_start") + F.col("_nth") - 1, "_index"))
    return numbered.select(*columns, position(F.col(source_col), "_index").alias(position_col))
