"""Source mixing to target weights by replicating each document a Poisson-distributed number of times."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.names import column, unique_temp_names
from tremorlake.operators.skew import get_target_parallelism, salted_join
from tremorlake.storage.scratch import materialize

# Maximum copies of one document per chunk; chunks are distributed across tasks.
_COPIES_PER_TASK = 64


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return one row per `source` with its `n_docs`, `size`, `target_share` of the mixture and sampling `rate`.

    The rate is the expected number of copies of each document. Shares are proportional to
    `weights`, where unlisted sources have weight 0. Without `weights`, they are proportional to
    size ** `exponent`, which upsamples small sources. The mixture is `epochs` times the size of the
    corpus. `size` is an integer per document, such as its token count, and defaults to the
    character length of `text`.

    A null source is treated as its own source, and a null or negative size counts as 0. Sources of
    size 0 get no share, and the remaining shares are normalized to sum to 1. If all weights are 0,
    all rates are 0.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.greatest(
        (F.length("text") if size is None else size).cast("bigint"), F.lit(0)
    )
    sources = docs.groupBy(column(source).alias("source")).agg(
        F.count("*").alias("n_docs"), F.sum(size).alias("size")
    )
    weight = F.pow("size", exponent) if weights is None else _weight_by_name(weights)
    sources = materialize(
        sources.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    )

    total_weight, total_size = sources.agg(F.sum("weight"), F.sum("size")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * float(epochs * (total_size or 0)), "size"), F.lit(0.0)
    )
    return sources.select(
        "source", "n_docs", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Resample each document at its source's `rate` in `plan`, and shuffle the copies across partitions.

    Hashing `seed` and the ID gives a uniform sample, which the inverse Poisson CDF maps to the
    document's `n_copies`. The output rows are therefore deterministic across partitionings and
    reruns, and raising a rate only adds copies. Each copy has a zero-based `copy` index and a
    `shuffle_key` used to partition and sort the rows. Uses only built-in expressions and shuffles
    texts once, unless a document can get more than 64 copies, in which case replication is first
    distributed across tasks.

    Rows with the same ID use the same uniform sample, and each is replicated. Rows with a null ID
    are hashed by their text. Texts are otherwise not inspected, and may be null, empty or long.
    Sources missing from the plan are dropped, and empty input produces empty output. Existing
    columns with the three output names are overwritten.
    """
    key, min_copies, cdf, chunk_start = unique_temp_names(
        docs.columns, "key", "fewest", "steps", "first"
    )
    source_cdfs = materialize(_compute_poisson_cdf(plan))
    max_copies = (
        source_cdfs.agg(F.max(F.col("fewest") + F.size("steps"))).first()[0] or 0
    )
    docs_with_cdf = salted_join(
        docs.withColumn(key, column(source)),
        source_cdfs.toDF(key, min_copies, cdf),
        [key],
    )

    doc_hash = F.xxhash64(
        F.lit(seed), column(doc_id), F.when(column(doc_id).isNull(), column(text))
    )
    uniform = F.shiftrightunsigned(F.col(key), 11) / float(2**53)
    n_copies = F.col(min_copies) + F.size(F.filter(cdf, lambda prob: prob <= uniform))
    sampled_docs = (
        docs_with_cdf.withColumn(key, doc_hash)
        .withColumn("n_copies", n_copies)
        .drop(min_copies, cdf)
        .filter("n_copies > 0")
    )

    last_index = F.col("n_copies") - 1
    chunks = sampled_docs.withColumn(
        chunk_start,
        F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_TASK))),
    )
    if max_copies > _COPIES_PER_TASK:
        chunks = chunks.repartition(
            get_target_parallelism(docs.sparkSession), key, chunk_start
        )
    copy_indices = F.sequence(
        chunk_start, F.least(F.col(chunk_start) + (_COPIES_PER_TASK - 1), last_index)
    )
    copies = chunks.withColumn("copy", F.explode(copy_indices)).withColumn(
        "shuffle_key", F.xxhash64(key, "copy")
    )
    return (
        copies.drop(key, chunk_start)
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
    )


def _weight_by_name(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.lit(False), 0.0)
    for name, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(F.lit(name)), float(value))
    return weight.otherwise(0.0)


def _compute_poisson_cdf(plan: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF as `steps`: the values P(X <= k), starting at k = `fewest`.

    The support is truncated to rate +/- (9 standard deviations + 10), because the tail probabilities
    are below the resolution of a 53-bit uniform sample. Within that range, each probability mass is
    derived from the previous one in log space, so that large rates do not overflow.
    """
    rate = F.col("rate")
    half_width = 9 * F.sqrt(rate) + 10
    rates = plan.groupBy("source").agg(F.max("rate").alias("rate")).filter(rate > 0)
    support = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    support_df = rates.withColumn("k", F.explode(support))

    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("k")
    log_ratio = F.when(F.col("k") > 0, F.log(rate / F.col("k"))).otherwise(0.0)
    mass_df = support_df.withColumn(
        "mass", F.exp(F.sum(log_ratio).over(cumulative_window))
    )
    cumulative_df = mass_df.withColumn("total", F.sum("mass").over(cumulative_window))
    cdf_df = cumulative_df.withColumn(
        "step", F.col("total") / F.max("total").over(source_window)
    )
    cdf_values = F.collect_list(F.when(F.col("step") < 1, F.col("step")))
    return cdf_df.groupBy("source").agg(
        F.min("k").alias("fewest"), F.sort_array(cdf_values).alias("steps")
    )
