"""Mix sources by temperature, in whole passes and permuted blocks.

A source with share s of the tokens gets the weight s**t / sum(s**t). At t = 1 the
mix is as the corpus is; towards 0 small sources gain. The exponent is bisected
until the mix meets a limit on repetition or a target entropy. The token budget is
the smallest at which every source is read whole at least once, so no document is
lost; smaller sources are read again, in blocks in another order each time, until
their part of the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored, written

#: Documents of a source fall into so many blocks, the unit in which its last pass is cut short.
BLOCKS = 1024


def bisect_exponent(totals: DataFrame, most_passes: float | None, entropy: float | None, steps: int = 24) -> float:
    """The smallest exponent from 0 to 1 that reads no source more than ``most_passes`` times, or has at most ``entropy`` nats."""
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy())
    shares = stored(totals.where("tokens > 0").select(share.alias("s")))
    for _ in range(steps):
        middle = (low + high) / 2
        power = F.pow("s", F.lit(middle))
        passes, total, weighted = shares.agg(
            F.max(power / F.col("s")) / F.min(power / F.col("s")), F.sum(power), F.sum(power * F.log(power))).first()
        if passes is None:
            return 1.0
        fits = passes <= most_passes if most_passes else _entropy(total, weighted) <= entropy
        low, high = (low, middle) if fits else (middle, high)
    return high


def _entropy(total: float, weighted: float) -> float:
    """Of weights p / total, from the sums of p and of p * log(p)."""
    from math import log

    return log(total) - weighted / total


def mix_sources(
    docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text",
    most_passes: float | None = 2.0, entropy: float | None = None, seed: int = 0, keep_text: bool = True,
) -> DataFrame:
    """The rows of the mix: ``docs`` with n_tokens, ``pass`` (from 1) and ``place``.

    A document comes once for every pass it is in. Ordered by ``place``, each source is spread
    evenly over the whole mix: its passes follow one another, each with the blocks, and the
    documents in a block, in another random order that ``seed`` fixes. Tokens are counted as words. A null source is a source of its
    own; texts without words cost nothing and come with their block. Existing columns of
    the added names are replaced.
    """
    added = ("n_tokens", "pass", "place")
    kept = [c for c in docs.columns if c.lower() not in added and (keep_text or c != text)]
    counted = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row_"), F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source_"),
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).alias("_block_"),
    )
    blocks = stored(counted.groupBy("_source_", "_block_").agg(F.sum("n_tokens").alias("tokens")))
    totals = blocks.groupBy("_source_").agg(F.sum("tokens").alias("tokens"))
    exponent = bisect_exponent(totals, most_passes, entropy)
    # Passes grow as tokens**(exponent - 1); the source that gains least is read once.
    gain = F.pow(F.greatest(F.col("tokens"), F.lit(1)), F.lit(exponent - 1))
    least = totals.where("tokens > 0").agg(F.min(gain)).first()[0] or 1.0
    passes = totals.select("_source_", F.when(F.col("tokens") > 0, F.round(gain / least, 9)).otherwise(1.0).alias("passes"),
                           F.col("tokens").alias("source_tokens"))

    # In its last pass a source takes the blocks that come first in that pass's order, up to its budget.
    whole = F.floor("passes").cast("int")
    order = F.xxhash64("_source_", "_block_", F.lit(seed), whole)
    before = F.sum("tokens").over(Window.partitionBy("_source_").orderBy("_order_", "_block_")) - F.col("tokens") / 2
    last = blocks.join(passes, "_source_").withColumn("_order_", order).withColumn("_before_", before)
    taken = last.where(F.col("_before_") <= (F.col("passes") - whole) * F.col("source_tokens")).where(F.col("passes") > whole)
    # Written, so the planner knows its size when it joins the documents to it.
    limits = written(passes.join(taken.groupBy("_source_").agg(F.max("_order_").alias("_limit_")), "_source_", "left").select(
        "_source_", "passes", whole.alias("_whole_"), "_limit_"))

    again = F.coalesce(F.xxhash64("_source_", "_block_", F.lit(seed), F.col("_whole_")) <= F.col("_limit_"), F.lit(False))
    times = F.col("_whole_") + again.cast("int")
    # Where the block stands in its pass, from 0 to 1: by the same order that cuts the last pass short.
    within = F.xxhash64("_source_", "_block_", F.lit(seed), F.col("pass") - 1) / F.lit(2.0**64) + 0.5
    position = (F.col("pass") - 1 + within) / F.col("passes")
    return counted.join(limits, "_source_").withColumn("pass", F.explode(F.sequence(F.lit(1), times))).select(
        "_row_.*", "n_tokens", "pass",
        F.struct(position.alias("position"), F.xxhash64("pass", f"_row_.`{key}`", F.lit(seed)).alias("row")).alias("place"))
