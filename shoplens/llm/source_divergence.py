"""How the sources of a corpus differ in their words, language by language.

Terms are counted per source and language. Each source is compared with every
other source of its language, and with the language as a whole: the terms that
it uses far more often than the language does are reported.

Only the first few of these terms are wanted. A term that is rarer in the source
and more common in the language than ``k`` others cannot be among them, so each
partition keeps only its skyband: the terms that fewer than ``k`` others
dominate. The skybands are merged and ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import written
from .terms import LETTERS, terms_of

LEAST_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5  # added to every count
HELD_TERMS = 500_000  # distinct terms that a task holds before it passes them on
ROWS_PER_PART = 200_000
MATRIX_CELLS = 4_000_000


def count_terms(docs: DataFrame, lang: Column, source: Column, text: Column) -> DataFrame:
    """Occurrences of every term, and documents holding it, per language and source."""
    def run(batches):
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def passed_on():
            for (lang, source), (counts, docs) in held.items():
                size = len(counts)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * size, pa.string()),
                    "source": pa.array([source] * size, pa.string()),
                    "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                    "count": pa.array(counts.values(), pa.int64()),
                    "docs": pa.array(map(docs.__getitem__, counts), pa.int64())})
            held.clear()

        size = 0
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for lang, source, text in zip(langs, sources, batch.column(2)):
                terms = terms_of(text.as_py(), LETTERS)
                counts, docs = held[lang, source]
                size -= len(counts)
                counts.update(terms)
                docs.update(set(terms))
                size += len(counts)
                if size > HELD_TERMS:
                    yield from passed_on()
                    size = 0
        yield from passed_on()

    counted = docs.select(lang, source, text).mapInArrow(
        run, "lang string, source string, term string, count bigint, docs bigint")
    # Tasks have added up their documents; what follows for each term needs no other shuffle.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def rate(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a count in a total, in billionths, rounded down and plus one."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * ({count} + {SMOOTHING})) "
                  f"div ({total} + {SMOOTHING} * {terms})")


def skyband(more: np.ndarray, less: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate.

    A row dominates another if it is at least as high in ``more``, at least as
    low in ``less`` and comes first in ``order``, whose values are all different.
    """
    rows = np.lexsort((order, less, -more))  # whatever dominates a row comes before it
    kept = rows[:0]
    for i in range(0, len(rows), 512):
        # Dominating rows that are gone have k others of their own, which dominate too.
        part = rows[i:i + 512]
        near = np.concatenate([kept, part])
        above = ((more[near] >= more[part, None]) & (less[near] <= less[part, None])
                 & (order[near] < order[part, None]))
        kept = np.concatenate([kept, part[above.sum(axis=1) < k]])
    return kept


def leading_terms(rated: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each source whose share exceeds the language's most, ranked."""
    def run(batches):
        bands: dict[tuple, pa.Table] = {}
        for batch in batches:
            table = pa.table(batch).append_column("_row", pa.array(range(batch.num_rows)))
            for group in table.group_by(["lang", "source"]).aggregate([("_row", "list")]).to_pylist():
                key = group["lang"], group["source"]
                rows = table.take(pa.array(group["_row_list"])).drop_columns("_row")
                rows = pa.concat_tables([bands[key], rows]) if key in bands else rows
                more, less = (rows.column(c).to_numpy() for c in ("count", "lang_count"))
                order = pc.rank(rows.column("term"), tiebreaker="first").to_numpy()
                bands[key] = rows.take(pa.array(skyband(more, less, order, k)))
        for rows in bands.values():
            yield from rows.combine_chunks().to_batches()

    over = rated.filter("p > q").select("lang", "source", "term", "count", "lang_count",
                                        (F.col("p") - F.col("q")).alias("value"))
    best = over.mapInArrow(run, over.schema)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _distances(rated: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language, over some of its terms."""
    sources, usual = groups.column("source").combine_chunks(), groups.column("usual").to_numpy()
    terms = rated.column("term").combine_chunks().dictionary_encode()
    term, n_terms = terms.indices.to_numpy(), len(terms.dictionary)
    source = pc.index_in(rated.column("source"), sources).to_numpy()
    p, total = rated.column("p").to_numpy(), np.zeros((len(sources), len(sources)), np.int64)
    width = max(1, MATRIX_CELLS // len(sources))
    for start in range(0, n_terms, width):
        here = (term >= start) & (term < start + width)
        shares = np.repeat(usual[:, None], min(width, n_terms - start), axis=1)
        shares[source[here], term[here] - start] = p[here]
        for i in range(len(sources) - 1):
            total[i, i + 1:] += np.abs(shares[i + 1:] - shares[i]).sum(axis=1)
    a, b = np.triu_indices(len(sources), 1)
    lang = groups.column("lang")[:1].combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "a": sources.take(pa.array(a)), "b": sources.take(pa.array(b)),
                     "value": pa.array(total[a, b], pa.int64())})


def source_distances(rated: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """Every other source of the language for each source, the most different first.

    Each of ``parts`` groups of terms is added up on its own, then the sums are.
    """
    part = F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")
    left = rated.select("lang", part, "source", "term", "p").groupBy("lang", "part")
    right = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.lit(parts - 1).cast("long"))))
    summed = left.cogroup(right.groupBy("lang", "part")).applyInArrow(
        _distances, "lang string, a string, b string, value bigint")
    both = summed.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = both.select("lang", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("pair"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return both.select("lang", "pair.*", "value").select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value",
        F.row_number().over(order).alias("rank"))


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                    text_col: str = "text", least_docs: int = LEAST_DOCS, k: int = TOP_TERMS
                    ) -> DataFrame:
    """What sets each source apart: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters with A-Z in lower case; a language keeps those in
    at least ``least_docs`` of its documents. Rows of part ``pair`` name another
    source of the language and the summed difference of all term shares (in
    billionths). Rows of part ``term`` name the ``k`` terms whose share exceeds
    the language's most, with the difference. All sums are exact; equal values
    go by ascending item in UTF-8.

    NULL languages, sources and texts count as empty strings. A source without
    any kept term is compared like the others. Repeated rows count each. An
    empty table gives an empty result. The result has a row per pair of sources
    of a language, so sources should be thousands at most, not single pages.
    """
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    all_of_it = Window.partitionBy("lang", "term")
    counted = count_terms(docs, lang, source, text).select(
        "lang", "source", "term", "count", F.sum("count").over(all_of_it).alias("lang_count"),
        F.sum("docs").over(all_of_it).alias("lang_docs"),
        (F.min("source").over(all_of_it) == F.col("source")).cast("long").alias("new"))
    kept = written(counted.filter(F.col("lang_docs") >= least_docs).drop("lang_docs"), "kept-terms")
    of_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    of_lang = kept.groupBy("lang").agg(F.sum("count").alias("lang_n"), F.sum("new").alias("terms"))
    groups = docs.select(lang, source).distinct().join(of_source, ["lang", "source"], "left").join(
        of_lang, "lang", "left").fillna(0, ["n", "lang_n", "terms"])
    groups = written(groups.withColumn("usual", F.when(F.col("terms") > 0, rate("0", "n", "terms"))
                                       .otherwise(0)), "source-sizes")
    rated = kept.join(groups, ["lang", "source"]).withColumns({
        "p": rate("count", "n", "terms"), "q": rate("lang_count", "lang_n", "terms")})
    pairs = source_distances(rated, groups.select("lang", "source", "usual"),
                             kept.count() // ROWS_PER_PART + 1)
    return pairs.union(leading_terms(rated, k))
