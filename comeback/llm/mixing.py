"""Mix sources to target weights using Poisson sampling.

Upsampled sources have a sampling rate above 1, and downsampled sources have a rate below 1. Each
document's copy count is drawn from a Poisson distribution with that rate as its mean. Sampling is
hash-based, so it is deterministic and needs no coordination between tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from comeback.llm.frames import join_with_auto_broadcast, treat_repeats, uniform
from comeback.operators.keyed import join_on_keys
from comeback.operators.ordering import add_row_number_by_key
from comeback.workspace import checkpoint

# Counts more than this many standard deviations from the mean have negligible probability.
_TAIL_DEVIATIONS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the `size`, `target_share` of the mix and sampling `rate` for each `source`.

    Size is the text length in bytes plus one terminator per document. `weights` need not sum to 1,
    and omitted sources get zero weight. If `weights` is None, each source is weighted by
    `size ** (1 / temperature)`, which by default upsamples small sources. The target size of the
    mix is `epochs` times the corpus size.
    """
    if min(temperature, epochs) <= 0 or any(
        weight < 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "The temperature and epochs must be positive, and no weight negative"
        )
    doc_size = (
        coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long") + 1
    )
    sources = docs.groupBy(col("source").cast("string").alias("source"))
    sources = sources.agg(F.sum(doc_size).alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        source_weights = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = docs.sparkSession.createDataFrame(
            source_weights, "source string, weight double"
        )
        sources = join_on_keys(sources, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    sources = checkpoint(sources)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    # Round to single precision to mask floating-point differences caused by summation order.
    rate = (
        (share * epochs * (total_size or 0) / col("size")).cast("float").cast("double")
    )
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _build_poisson_tables(rates_df: DataFrame) -> DataFrame:
    """Build a Poisson `cdf`, starting at count `fewest`, for each source with a positive rate."""
    rate, count = col("rate"), col("count")
    half_width = _TAIL_DEVIATIONS * (sqrt(rate) + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    # Compute P(k) = P(k - 1) * rate / k in log space, relative to the mode, to avoid overflow.
    log_ratio = when(count > 0, log(rate / count)).otherwise(0.0)
    return (
        rates_df.where(rate > 0)
        .select("source", "rate", explode(counts).alias("count"))
        .withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "mass", exp(col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cdf",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "rate")
        .agg(F.min(count).alias("fewest"), sort_array(collect_list("cdf")).alias("cdf"))
    )


def _reseed_duplicates(repeats: DataFrame) -> DataFrame:
    """Assign a new seed to every row except the first in each group with the same `seed`."""
    hashed_df = repeats.withColumn("content", xxhash64(to_json("row")))
    numbered_df = add_row_number_by_key(hashed_df, ["seed"], ["content"], "number")
    new_seed = when(col("number") > 1, xxhash64("seed", "number")).otherwise(
        col("seed")
    )
    return numbered_df.withColumn("seed", new_seed).select(*repeats.columns)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Sample each row of `docs` zero or more times and return the rows in a global random order.

    See `compute_sampling_rates` for the target shares. If `annotate` is true, add the zero-based
    `copy` index, `n_copies`, the source's `rate` and the `shuffle_key` used for sorting, replacing
    any existing columns with those names. All other columns pass through unchanged.

    A null source is treated as a separate source, and null or empty text has size 1. Duplicate
    rows are sampled independently, so heavy duplication cannot skew the mix. Sampling and ordering
    are independent of partitioning. The result is empty if `docs` is empty or all weights are zero.
    """
    poisson_df = checkpoint(
        _build_poisson_tables(
            compute_sampling_rates(docs, weights, temperature, epochs)
        )
    )
    seeded_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id", "text").alias("seed"),
    )
    uniform_sample = uniform("seed")
    n_copies = col("fewest") + size(
        F.filter("cdf", lambda prob: prob <= uniform_sample)
    )
    copy_indices = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed_df = (
        join_with_auto_broadcast(
            treat_repeats(seeded_df, _reseed_duplicates), poisson_df, ["source"]
        )
        .select("row", "seed", "rate", n_copies.alias("n_copies"))
        .withColumn("copy", explode(copy_indices))
        .withColumn("shuffle_key", uniform("seed", "copy"))
        # Keys are uniformly distributed, so equal-width ranges give balanced partitions without
        # the sampling pass that a global sort requires.
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    annotation_cols = ("copy", "n_copies", "rate", "shuffle_key") if annotate else ()
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in annotation_cols
    )
    return mixed_df.select(*passthrough_cols, *annotation_cols)
