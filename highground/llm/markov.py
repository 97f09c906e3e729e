"""Classify tokens as random strings or ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character conditioned on the previous one. Counting, smoothing and
scoring are DataFrame operations; only the fixed-size table of log-ratios is collected to the driver.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highground.llm.expressions import bind, select_with_barrier
from highground.llm.sampling import hashed_sample, join_texts

# Characters used in keys and identifiers, grouped into classes for smoothing bigrams unseen in training.
_CHARACTER_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+-/_=",
)
_FIRST_CODE = ord("+")
_CODES = ord("z") - ord("+") + 1
_CLASS_WEIGHT = 0.3

# Words that are common in source code identifiers, regardless of the language of the surrounding text.
_PROGRAMMING_WORDS = """
    abstract access account adapter address application array authentication backup buffer build button cache
    callback channel check class client column command component config connection content context controller
    count create custom database default delete description development directory document download element
    environment error event exception export factory field file filter format framework function get global
    group handler header helper http image index input install instance interface internal item java json key
    language length library list load local manager max message method model module name network next number
    object option output package page parser path policy product project property provider public python query
    queue read release request resource response result schema script search security server service session
    set settings size source static status storage stream string style system table template test thread time
    transaction type update user value version view window worker wrapper write xml
""".split()


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` pseudorandom strings by hashing row ids and applying common key encodings."""
    hashes = spark.range(count, numPartitions=4).selectExpr(
        "id",
        "sha2(string(id), 256) AS hex",
        "base64(unhex(hex)) AS base64",
        "translate(base64, '+/=', '') AS plain",
    )
    encodings = "hex, upper(hex), base64, translate(base64, '+/=', '-_'), plain, plain, upper(plain), lower(plain)"
    return hashes.selectExpr(
        f"right(array({encodings})[int(id % 8)], 40) AS token", "true AS is_random"
    )


def _generate_identifiers(words_df: DataFrame, count: int) -> DataFrame:
    """Generate up to ``count`` identifiers in common naming styles from trigrams of the ``words`` column."""
    slices = ", ".join(f"slice(words, {start}, size(words) - 2)" for start in (1, 2, 3))
    trigrams = words_df.filter("size(words) > 2").selectExpr(
        f"inline(arrays_zip({slices})) AS (a, b, c)"
    )
    trigrams = (
        trigrams.selectExpr("*", "xxhash64(a, b, c) AS draw")
        .distinct()
        .orderBy(F.hash("draw"), "draw")
        .limit(count)
    )
    digits = "string(pmod(draw, 99999989))"
    styles = (
        "concat(a, b, c)",
        "concat_ws('_', a, b, c)",
        "concat(a, initcap(b), initcap(c))",
        f"concat(initcap(a), initcap(b), initcap(c), left({digits}, 1))",
        "upper(concat_ws('_', a, b, c))",
        f"concat_ws('-', a, b, c, left({digits}, 4), right({digits}, 2))",
        f"concat_ws('/', a, {digits}, initcap(b), c)",
        f"concat_ws('_', initcap(a), initcap(b), {digits}, c)",
        "concat('__', a, b, '__', c)",
        "concat('--', a, '//', b, '+', c, '+--+')",
    )
    style_index = f"int(pmod(shiftright(draw, 40), {len(styles)}))"
    return trigrams.selectExpr(
        f"array({', '.join(styles)})[{style_index}] AS token", "false AS is_random"
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 500, max_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples (``token``, ``is_random``) for an unlabelled corpus.

    The result has ``max_samples`` random strings and at most as many identifiers. Half of the identifiers use
    words from up to ``max_documents`` documents, and the other half use common programming words.
    """
    spark = docs.sparkSession
    doc_ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna()
    sampled_docs = join_texts(
        hashed_sample(doc_ids, "doc_id", max_documents, doc_ids.count()), docs
    )
    word_pattern = r"r'(?<![A-Za-z0-9+/])[A-Za-z][a-z]{1,23}(?![A-Za-z0-9+/])'"
    corpus_words = select_with_barrier(
        sampled_docs,
        words=F.expr(
            f"transform(regexp_extract_all(text, {word_pattern}, 0), w -> lower(w))"
        ),
    )
    shuffled_words = f"sort_array(transform(split('{' '.join(_PROGRAMMING_WORDS)}', ' '), w -> (xxhash64(w, id), w AS word)))"
    permutation_ids = spark.range(
        1 + max_samples // (2 * len(_PROGRAMMING_WORDS)), numPartitions=1
    )
    code_words = select_with_barrier(
        permutation_ids, words=F.expr(f"{shuffled_words}.word")
    )
    identifiers = _generate_identifiers(corpus_words, max_samples // 2).union(
        _generate_identifiers(code_words, max_samples // 2)
    )
    return identifiers.union(_generate_random_strings(spark, max_samples))


def _bigram_indices(token: Column) -> Column:
    """Return the lookup table index of each bigram in an ASCII token of at least two characters."""

    def to_indices(token_bytes: Column) -> Column:
        # Binary values allow random access, whereas strings must be scanned up to the position.
        def code_at(position: Column) -> Column:
            return (
                F.ascii(F.substring(token_bytes, position, 1).cast("string"))
                - _FIRST_CODE
            )

        return F.transform(
            F.sequence(F.lit(2), F.length(token_bytes)),
            lambda i: code_at(i - 1) * _CODES + code_at(i),
        )

    return bind(token.cast("binary"), to_indices)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings versus identifiers, one per character bigram."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a ``token`` of two or more letters, digits and ``+-/_=``. Positive means more likely random.

        Each distinct bigram counts once, so separator lines and repeated patterns do not score as keys.
        """
        # Only a NumPy array becomes a single literal. A list would become an array expression, which Spark
        # rebuilds for every character when it evaluates local rows before constant folding.
        lookup_table = F.lit(np.array(self.log_ratios))
        return F.aggregate(
            F.array_distinct(_bigram_indices(token)),
            F.lit(0.0),
            lambda acc, index: acc + lookup_table[index],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models from rows of ``token`` and ``is_random``.

    Each bigram's probability is interpolated with that of its character classes, so unseen words still
    score as words. Nulls and tokens with unsupported characters are ignored, and duplicate rows are all
    counted. If there are no samples, every log-ratio is 0.
    """
    bigram_counts = (
        samples.filter(
            "is_random IS NOT NULL AND token RLIKE r'\\A[A-Za-z0-9+/_=-]{2,}\\z'"
        )
        .select("is_random", F.explode(_bigram_indices(F.col("token"))).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )

    def char_class_sql(code: str) -> str:
        return f"get(filter(array{_CHARACTER_CLASSES}, members -> contains(members, char({_FIRST_CODE} + {code}))), 0)"

    smoothed_counts = (
        samples.sparkSession.range(_CODES**2, numPartitions=1)
        .selectExpr("int(id) AS pair", "explode(array(true, false)) AS is_random")
        .selectExpr("*", f"pair DIV {_CODES} AS previous")
        .selectExpr(
            "*",
            f"{char_class_sql('previous')} AS from_class",
            f"{char_class_sql(f'pair % {_CODES}')} AS to_class",
        )
        .dropna()
        .join(F.broadcast(bigram_counts), ["is_random", "pair"], "left")
        .withColumn("count", F.expr("coalesce(count, 0) + 0.01D"))
    )

    def sum_counts(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("is_random", "from_class", *keys))

    class_probability = sum_counts("to_class") / sum_counts() / F.length("to_class")
    probability = _CLASS_WEIGHT * class_probability + (1 - _CLASS_WEIGHT) * F.col(
        "count"
    ) / sum_counts("previous")
    signed_log_probs = smoothed_counts.coalesce(1).select(
        "pair", (F.expr("IF(is_random, 1, -1)") * F.log(probability)).alias("log")
    )
    log_ratios = dict(signed_log_probs.groupBy("pair").sum("log").collect())
    return RandomnessModel(
        tuple(log_ratios.get(index, 0.0) for index in range(_CODES**2))
    )
