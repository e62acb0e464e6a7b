"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions.

A text is a bag of lower-cased words, each weighted by its count. For every sample, each word draws
``r`` and ``c`` from Gamma(2, 1) and ``beta`` from Uniform(0, 1), all from a hash of the word, and
bids ``a = c / exp(r * (floor(ln(weight) / r + beta) - beta + 1))``. Two texts have the same lowest
bid with probability sum(min(weights)) / sum(max(weights)), their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.columns import evaluate_once
from warnpanel.llm.rows import quoted_col, text_or_empty, words

_DIGITS_PER_SAMPLE = 8
# The lowest bid times the text's total weight is Exponential(1), so it exceeds this once in 5e8
# samples. Bids that provably do are not worked out, which saves most of the logarithms.
_HOPELESS = 20


def fingerprint_texts(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    samples: int = 64,
) -> DataFrame:
    """The ``key_cols`` of each document and its ``fingerprint``: 8 hexadecimal digits per sample.

    Equal texts have equal fingerprints, and all texts without words, null included, share one.
    Keys may be null or repeat; rows equal in their keys and text give one row.

    Words are counted inside their row, so only finished samples are shuffled, and not even those
    if ``docs`` is already partitioned by some of its keys.
    """
    text = text_or_empty(text_col)
    keys = {f"key_{number}": name for number, name in enumerate(key_cols)}
    terms = F.sort_array(
        F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    )
    lowest_bids = ", ".join(
        f"min(log_bid) FILTER (WHERE sample = {n})" for n in range(samples)
    )
    digits = F.transform("bids", lambda bid: F.format_string("%08x", F.hash(bid)))
    weighted = (
        docs.select(
            *(quoted_col(name).alias(key) for key, name in keys.items()),
            F.xxhash64(text).alias("text_hash"),
            terms.alias("terms"),
        )
        .withColumn("total", F.size("terms").cast("double"))
        .select(
            *keys,
            "text_hash",
            "total",
            F.inline_outer(_count_term_frequencies(F.col("terms"))),
        )
    )
    return (
        _generate_sample_candidates(weighted, samples)
        .groupBy(*keys, "text_hash")
        .agg(F.expr(f"array({lowest_bids})").alias("bids"))
        .select(
            *(F.col(key).alias(name) for key, name in keys.items()),
            F.array_join(digits, "").alias("fingerprint"),
        )
    )


def likeness(first: Column, second: Column) -> Column:
    """The share of samples on which two fingerprints agree; null if one of them is null."""
    sample = F.lit(f".{{{_DIGITS_PER_SAMPLE}}}")
    left, right = (F.regexp_extract_all(each, sample, 0) for each in (first, second))
    agreeing = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.array_size(agreeing) * _DIGITS_PER_SAMPLE / F.length(first)


def _count_term_frequencies(terms: Column) -> Column:
    """Each ``term`` of a sorted array with its ``weight``, the length of its run."""
    run_ends = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)
    )

    def runs(ends: Column) -> Column:
        def run(end: Column, i: Column) -> Column:
            length = end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
            return F.struct(
                terms[end].alias("term"), length.cast("double").alias("weight")
            )

        return F.transform(ends, run)

    return evaluate_once(F.array_compact(run_ends), runs)


def _generate_sample_candidates(terms: DataFrame, samples: int) -> DataFrame:
    """A row for each term and ``sample`` in which its bid is not hopeless, with the ``log_bid``.

    With ``r = -ln(p)`` and ``c = -ln(q)``, a bid is at least ``c * p / weight``, and ``c`` is at
    least ``2 * (1 - q) / (1 + q)``. At weight 1, the commonest, the bid is ``c * p ** (1 - beta)``,
    which a harmonic mean of ``sqrt(p)`` and 1 bounds more closely. That rules most bids out before
    any logarithm is taken. A text without words has a null term, which passes with null bids.
    """
    draw, weight = F.col("draw"), F.col("weight")
    u1, u2, u3, u4 = (
        F.shiftright(draw, 16 * i).bitwiseAND(0xFFFF) + 0.5 for i in range(4)
    )
    p, q = u1 * u2 * 2.0**-32, u3 * u4 * 2.0**-32
    r = F.col("r")
    c = -F.ln(q)
    beta = F.shiftrightunsigned(F.xxhash64(draw), 11) * 2.0**-53
    step = F.when(weight == 1, 0).otherwise(F.floor(F.ln(weight) / r + beta))

    least = p * 2 * (1 - q) * F.col("total")
    limit = _HOPELESS * (1 + q) * weight
    divisor = 1 - beta * (1 - F.sqrt(p))
    in_reach = (least < limit) & ((weight > 1) | (least < limit * divisor * divisor))
    return (
        terms.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
        .withColumn("draw", F.xxhash64(F.col("term").bitwiseXOR(F.col("sample"))))
        .filter(weight.isNull() | in_reach)
        .withColumn("r", -F.ln(p))
        .withColumn("log_bid", F.ln(c) - r * (step - beta + 1))
    )
