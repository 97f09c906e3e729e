"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the natural
distribution and 0 weights all sources equally. The exponent is found by bisection, and the token budget
is allocated by weight. Each source's documents are hashed into blocks, and every epoch reads the blocks in
a new permutation until the budget is exhausted. The plan therefore needs only one row per source, holding
the cutoff of its last epoch, and applying it does not shuffle any text.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from highground.operators.joins import lookup_join
from highground.runtime import materialise, materialise_with_metrics

logger = logging.getLogger(__name__)

# Each pass over the sources evaluates every possible midpoint for this many bisection steps.
_HALVINGS_PER_PASS, _PASSES = 8, 3

# Blocks are pre-aggregated into 2**_RANGE_BITS ranges of each source's permutation before any are sorted.
_RANGE_BITS = 12

# Null-safe join key for the source.
_SOURCE_KEY = "coalesce(concat('=', string(source)), '') AS source_key"


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _evaluate_exponents(
    sources: DataFrame, low: float, high: float, steps: int
) -> list[Row]:
    """Compute the normalising sum, entropy and maximum upsampling factor (``boost``) at evenly spaced exponents."""
    powers = sources.selectExpr(
        "share", f"explode(sequence(0, {steps})) AS step"
    ).selectExpr(
        "share",
        f"{low!r}D + {high - low!r}D * step / {steps} AS exponent",
        "pow(share, exponent) AS power",
    )
    trials = powers.groupBy("exponent").agg(
        F.expr("sum(power) AS total"),
        F.expr("log2(sum(power)) - sum(power * log2(power)) / sum(power) AS entropy"),
        F.expr("max(power / share) / sum(power) AS boost"),
    )
    return sorted(trials.collect())


def _search_exponent(
    sources: DataFrame, target_bits: float | None, evenness: float, max_boost: float
) -> Row:
    """Find the largest exponent that reaches the target entropy, or else the smallest within ``max_boost``.

    Entropy and boost both decrease as the exponent increases.
    """
    steps = 1 << _HALVINGS_PER_PASS
    trials = _evaluate_exponents(sources, 0.0, 1.0, steps)
    if target_bits is None:
        target_bits = trials[-1].entropy + evenness * (
            trials[0].entropy - trials[-1].entropy
        )

    def should_search_higher(trial: Row) -> bool:
        return trial.entropy >= target_bits - 1e-12 or trial.boost > max_boost

    if should_search_higher(trials[-1]):
        return trials[-1]
    for remaining_passes in reversed(range(_PASSES)):
        low, high = 0, steps
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if should_search_higher(trials[mid]) else (low, mid)
        if remaining_passes:
            trials = _evaluate_exponents(
                sources, trials[low].exponent, trials[high].exponent, steps
            )
    return trials[low] if trials[low].boost <= max_boost else trials[high]


def _block_id_sql(seed: int) -> str:
    return f"pmod(xxhash64({seed}, doc_key), blocks)"


def _block_position_sql(seed: int, epoch: str) -> str:
    """Return the SQL expression for a block's sort key in the epoch's permutation."""
    return f"xxhash64({seed}, source_key, {epoch}, {_block_id_sql(seed)})"


def _find_budget_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Find the first document in each source's last epoch that exceeds the remaining budget.

    The search narrows from a permutation range to a block and then to a document, so each window
    partition holds only one level's aggregates, regardless of the source's size.
    """
    candidates = lookup_join(
        doc_sizes,
        sources.select("source_key", "blocks", "full_epochs", "rest"),
        ["source_key"],
    ).selectExpr(
        "source_key",
        "doc_key",
        "tokens",
        "rest",
        f"{_block_position_sql(seed, 'full_epochs')} AS turn",
        f"shiftright(turn, {64 - _RANGE_BITS}) AS turn_range",
    )

    def find_cutoff(level: str) -> DataFrame:
        token_sums = candidates.groupBy("source_key", "rest", level).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("source_key").orderBy(level)
        ) - F.col("tokens")
        remaining_budgets = token_sums.withColumn(
            "rest", F.col("rest") - preceding_tokens
        )
        return materialise(
            remaining_budgets.filter("rest >= 0 AND rest < tokens").drop("tokens")
        )

    for level in ("turn_range", "turn"):
        cutoffs = find_cutoff(level)
        candidates = materialise(
            lookup_join(candidates.drop("rest"), cutoffs, ["source_key", level])
        )
    return cutoffs.join(find_cutoff("doc_key"), "source_key").selectExpr(
        "source_key", "(turn, doc_key) AS stop"
    )


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. ``sources`` has one row per ``source`` with its ``tokens``, ``share``, ``weight`` and ``budget``."""

    exponent: float
    entropy_bits: float
    sources: DataFrame
    seed: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each planned row once per epoch that reads it, dropping rows that are never read.

        Adds ``epoch``, ``block``, ``source_weight`` and ``progress``, overwriting existing columns with those
        names. Sorting by ``progress`` gives the training order: each source's blocks in permuted order,
        with the sources evenly interleaved. A source never exceeds its budget and falls short by less
        than one document. Rows with the same source and id, including null, are treated as one document.
        """
        plan = self.sources.select(
            "source_key", "tokens", "weight", "budget", "blocks", "full_epochs", "stop"
        )
        df = docs.selectExpr(
            _SOURCE_KEY, "xxhash64(doc_id) AS doc_key", "struct(*) AS row"
        )
        last_epoch_position = f"named_struct('turn', {_block_position_sql(self.seed, 'full_epochs')}, 'doc_key', doc_key)"
        in_last_epoch = (
            f"budget > full_epochs * tokens AND {last_epoch_position} < stop"
        )
        df = (
            lookup_join(df, plan, ["source_key"])
            .withColumn(
                "epochs", F.expr(f"full_epochs + int(({in_last_epoch}) IS TRUE)")
            )
            .filter("epochs > 0")
            .withColumn("epoch", F.expr("explode(sequence(0L, epochs - 1))"))
            .withColumn(
                "row",
                F.col("row").dropFields("epoch", "block", "source_weight", "progress"),
            )
        )
        elapsed_epochs = (
            f"epoch + 0.5D + {_block_position_sql(self.seed, 'epoch')} / {2.0**64}"
        )
        total_epochs = f"full_epochs + IF(budget > full_epochs * tokens, 0.5D + stop.turn / {2.0**64}, 0)"
        return df.selectExpr(
            "row.*",
            "epoch",
            f"{_block_id_sql(self.seed)} AS block",
            "weight AS source_weight",
            f"try_divide({elapsed_epochs}, {total_epochs}) AS progress",
        )


def plan_mixture(
    docs: DataFrame,
    tokens: Column | None = None,
    budget: int | None = None,
    target_bits: float | None = None,
    evenness: float = 0.75,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 14,
    seed: int = 0,
) -> Mixture:
    """Plan how to sample ``budget`` tokens (default: the corpus total) from rows with ``doc_id`` and ``source``.

    The distribution is flattened just enough for its entropy to reach ``target_bits``. By default the target
    is interpolated by ``evenness`` between the natural and uniform entropies. It is flattened less if a
    source would otherwise be read more than ``max_epochs`` times. Raises ``ValueError`` if the natural
    distribution cannot supply the budget within that limit.

    ``tokens`` is each row's token count and defaults to the :func:`word_count` of its full text; null and
    negative counts are treated as 0. Null is treated as a regular source, and duplicate rows are all counted.
    Sources with no tokens get no weight and are excluded. Empty input produces a plan with no sources.
    """
    token_count = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    ).alias("tokens")
    doc_sizes, metrics = materialise_with_metrics(
        docs.select(
            "source",
            F.expr(_SOURCE_KEY),
            F.xxhash64("doc_id").alias("doc_key"),
            token_count,
        ),
        tokens="sum(tokens)",
    )
    total_tokens = metrics["tokens"] or 0
    budget = total_tokens if budget is None else budget
    if not 0 <= budget <= max_epochs * total_tokens and total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot supply a budget of {budget} in {max_epochs} epochs"
        )
    sources = materialise(
        doc_sizes.groupBy("source", "source_key")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
        .withColumn("share", F.expr(f"tokens / {max(total_tokens, 1)}"))
    )

    best_trial = Row(exponent=1.0, total=1.0, entropy=0.0)
    if total_tokens:
        best_trial = _search_exponent(
            sources,
            target_bits,
            evenness,
            max_epochs * total_tokens / budget if budget else math.inf,
        )
    logger.info(
        "The exponent %.4f gives the mix an entropy of %.3f bits",
        best_trial.exponent,
        best_trial.entropy,
    )
    sources = sources.selectExpr(
        "*",
        f"pow(share, {best_trial.exponent!r}D) / {best_trial.total!r}D AS weight",
        f"bigint(least(rint(weight * {budget}), double('{max_epochs}') * tokens)) AS budget",
        f"ceil(tokens / {block_tokens}) AS blocks",
        "budget DIV tokens AS full_epochs",
        "budget % tokens AS rest",
    )
    plan = sources.join(
        _find_budget_cutoffs(doc_sizes, sources, seed), "source_key", "left"
    )
    return Mixture(
        best_trial.exponent, best_trial.entropy, materialise(plan.drop("rest")), seed
    )
