"""How far the sources of a language differ in the words they use.

Sources are compared by a symmetric chi-squared distance of their smoothed term
shares.  Most terms are rare and have the same count in many sources, so the
vocabulary is reordered until equal counts stand together, and each source's
column of shares becomes a few runs.  Two sources are compared run by run: where
the runs of both overlap, one distance is multiplied by the length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.stored import Stored

# Letters and all non-ASCII characters, as UTF-8 bytes after A-Z were lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
SLICE = 1 << 20
HELD_TERMS = 1 << 18
CELLS = 1 << 18
SCALE = 1_000_000_000


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in slices of bounded size; no term is cut."""
    at = 0
    while at < len(text):
        end = min(at + SLICE, len(text))
        rest = TERM.match(text, end)
        end = rest.end() if rest else end
        yield TERM.findall(text[at:end])
        at = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over as many texts as memory allows."""
    uses, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), count in uses.items():
            fixed = [pa.array([v] * len(count), pa.string()) for v in (lang, source)]
            words = pa.array(list(count), pa.binary()).cast(pa.string())
            in_docs = map(docs[lang, source].__getitem__, count)
            yield pa.RecordBatch.from_arrays([*fixed, words, pa.array(list(count.values()), pa.int64()), pa.array(list(in_docs), pa.int64())], names=names)
        uses.clear(), docs.clear()

    names = ["lang", "source", "term", "uses", "docs"]
    for batch in batches:
        for lang, source, text in zip(*(batch.column(k) for k in range(3)), strict=True):
            group, own = (lang.as_py(), source.as_py()), Counter()
            for part in terms(text.as_py().lower()):
                own.update(part)
            before = len(uses[group])
            uses[group].update(own)
            docs[group].update(own.keys())
            held += len(uses[group]) - before
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def share(count: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact at any size."""
    exact = lambda c, digits: c.cast(f"decimal({digits},0)")
    above = exact(count + 2, 19) * exact(F.lit(SCALE), 10)
    return F.when(vocabulary > 0, F.call_function("div", above, F.nullif(exact(total + 2 * vocabulary, 19), exact(F.lit(0), 19))) + 1)


def distance(p: Column, q: Column) -> Column:
    """The contribution of one term, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pairs(table: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one segment of the vocabulary."""
    table = table.sort_by("source")  # A pair has the same order in all segments.
    source = table["source"].combine_chunks().dictionary_encode()
    term = table["term"].combine_chunks().dictionary_encode()
    base, shares = table["term"].is_null().to_numpy(), table["share"].fill_null(0).to_numpy()
    row, column = source.indices.to_numpy(), term.indices.fill_null(0).to_numpy()
    names, size = source.dictionary, len(term.dictionary)
    grid = np.zeros((len(names), size), np.int64)
    grid[row[base]] = shares[base][:, None]
    grid[row[~base], column[~base]] = shares[~base]
    # Equal counts come together, above all those of the sources with most terms.
    filled = np.argsort(np.bincount(row, minlength=len(names)), kind="stable")
    grid = grid[:, np.lexsort(grid[filled])] if size else grid
    starts = [np.flatnonzero(np.append(True, line[1:] != line[:-1])) if size else np.empty(0, int) for line in grid]
    one, other, value = [], [], []
    for a in range(len(names)):
        for b in range(a):
            edges = np.union1d(starts[a], starts[b])
            p, q = grid[a, edges], grid[b, edges]
            one.append(a), other.append(b)
            value.append(int(((p - q) ** 2 // (p + q) * np.diff(np.append(edges, size))).sum()))
    lang = pa.array([table["lang"][0].as_py()] * len(one), pa.string())
    pick = lambda numbers: names.take(pa.array(numbers, pa.int32()))
    return pa.table({"lang": lang, "source": pick(one), "item": pick(other), "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A language's vocabulary are the terms in at least ``least_docs`` of its
    documents.  Returns lang, source, part, item, value and rank: part ``pair``
    has a row for every other source of the language; part ``term`` the
    ``most_terms`` terms that are commoner in the source than in its language,
    by how much they add to the distance to it.

    Null texts, languages and sources count as empty; repeated rows count each
    time.  A source without terms still gets its pairs; where a language has no
    vocabulary, all distances are 0.
    """
    run = Stored(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(_counted, "lang string, source string, term string, uses long, docs long")
    counts = run.put("counts", counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    kept = counts.groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    kept = run.put("vocabulary", kept)
    used = run.put("used", counts.drop("docs").join(kept, ["lang", "term"]))
    run.drop("counts")

    # One row per language, and one per source of a language.
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("all_uses").alias("all_total"))
    groups = docs.select("lang", "source").distinct()
    langs = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(langs, "lang", "left").na.fill(0)
    cells = F.col("vocabulary") * F.col("sources")
    langs = langs.withColumn("segments", F.greatest(F.ceil(cells / CELLS), F.lit(1)))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = run.put("groups", groups.join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(langs, "lang"))

    shares = used.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        F.pmod(F.xxhash64("term"), "segments").alias("segment"),
        share(F.col("uses"), F.col("total"), F.col("vocabulary")).alias("share"),
        share(F.col("all_uses"), F.col("all_total"), F.col("vocabulary")).alias("usual"),
    )
    # What a source gives to a term that it never uses goes to every segment.
    unused = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"),
        F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"),
        share(F.lit(0), F.col("total"), F.col("vocabulary")).alias("share"),
    )
    columns = shares.select("lang", "source", "term", "segment", "share").unionByName(unused)
    pairs = columns.groupBy("lang", "segment").applyInArrow(_pairs, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair"), "value")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    both = both.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value").withColumn("rank", F.row_number().over(by_value))
    typical = shares.filter(F.col("share") > F.col("usual")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("share"), F.col("usual")).alias("value")
    )
    return both.union(typical.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= most_terms))
