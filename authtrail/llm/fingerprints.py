"""Document fingerprints: a multiset hash of paragraphs that also tells how alike texts are.

Every paragraph hashes to a wide vector, and a text's fingerprint is the sum of
its paragraphs' vectors, each lane modulo a power of two.  Sums do not depend on
order, and a paragraph can be added or taken away without the rest of the text.
Four lanes of 32 bits hash the whole paragraph and decide equality.  The other 64
count, over the paragraph's neighbouring words, how often each bit of their hash
is set; the angle between two such vectors estimates the share of common text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANE, LANES, COUNTERS = 32, 4, 64
COUNTER_BITS = 24


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``lanes`` of each row's ``text``: four sums, the word pairs, 64 counters.

    Rows with equal keys are summed, as parts of one text.  Paragraphs end at
    line feeds.  An empty text is one empty paragraph; null counts as empty.
    """
    half = lambda h, k: F.shiftrightunsigned(h, LANE * k).bitwiseAND(F.lit((1 << LANE) - 1))
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("_p"))
    words = F.split("_p", " ")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, F.size(words)).alias("next"))
    seeded = [F.xxhash64(F.lit(seed), "_p").alias(f"_h{seed}") for seed in range(LANES // 2)]
    rows = paragraphs.select(*keys, *seeded, F.posexplode(pairs).alias("_at", "_pair"))
    rows = rows.select(*keys, *[f"_h{s}" for s in range(LANES // 2)], "_at", F.xxhash64("_pair.*").alias("_bits"))
    once = lambda value: F.sum(F.when(F.col("_at") == 0, value).otherwise(F.lit(0)))
    whole = [once(half(F.col(f"_h{k // 2}"), k % 2)).alias(f"_s{k}") for k in range(LANES)]
    # Two counters share a sum: bit j in its lower half, bit j + 32 in its upper.
    both = F.lit((1 << LANE) | 1)
    counted = [F.sum(F.shiftrightunsigned("_bits", j).bitwiseAND(both)).alias(f"_c{j}") for j in range(COUNTERS // 2)]
    sums = rows.groupBy(*keys).agg(*whole, F.count(F.lit(1)).alias("_n"), *counted)
    low = [half(F.col(f"_c{j}"), k) for k in (0, 1) for j in range(COUNTERS // 2)]
    return sums.select(*keys, modulo(F.array(*[f"_s{k}" for k in range(LANES)], "_n", *low)).alias("lanes"))


def modulo(lanes: Column) -> Column:
    """Bring sums back to the lanes' ranges."""
    return F.transform(lanes, lambda v, i: F.pmod(v, F.when(i < LANES, F.lit(1 << LANE)).otherwise(F.lit(1 << COUNTER_BITS))))


def insert(lanes: Column, more: Column) -> Column:
    """Fingerprint after adding paragraphs with the fingerprint ``more``."""
    return modulo(F.zip_with(lanes, more, lambda a, b: a + b))


def delete(lanes: Column, less: Column) -> Column:
    """Fingerprint after taking away paragraphs with the fingerprint ``less``."""
    return modulo(F.zip_with(lanes, less, lambda a, b: a - b))


def as_text(lanes: Column) -> Column:
    """Hexadecimal digits of all lanes, in order."""
    return F.array_join(F.transform(lanes, lambda v, i: F.lpad(F.lower(F.hex(v)), F.when(i < LANES, 8).otherwise(6), F.lit("0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """1 for equal fingerprints, about 0 for unrelated ones, in between the cosine of the word-pair counts."""
    centred = lambda lanes: F.transform(F.slice(lanes, LANES + 2, COUNTERS), lambda c: (2 * c - F.element_at(lanes, LANES + 1)).cast("double"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    a, b = centred(left), centred(right)
    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
