"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Weighting each dimension independently misses the targets when dimensions are correlated, e.g. when
a source is mostly German. Iterative proportional fitting (raking) adjusts each dimension in turn
until all targets are met. It operates on token totals per cell (combination of dimension values),
which Spark aggregates over all documents. Raking runs in memory if the cell count is small enough
and uses distributed joins otherwise, with the same result. Each document is then sampled with its
cell's probability.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from travel_mart.llm.arrays import mark_run_starts, find_runs, slice_by_bytes
from travel_mart.llm.frames import (
    STEP_SETTINGS,
    join_lookup,
    stored,
    deterministic_uniform,
    unique_column_name,
)
from travel_mart.llm.words import split_normalized_words, split_words
from travel_mart.scratch import materialize_and_count, new_scratch_folder
from travel_mart.session import preferring
from travel_mart.sources.files import Location

# Target weights per column, keyed by the value as a string. None covers null and unlisted values.
# For any number of weights, pass a DataFrame with one ``value`` and ``weight`` row per value.
Targets = Mapping[str, Mapping[str | None, float] | DataFrame]

DIMENSIONS = ("source", "lang", "topic")
MAX_SWEEPS, TOLERANCE = 2000, 1e-7
# With three dimensions, this many cells take up 128 MB of numeric data.
MAX_LOCAL_CELLS = 2_000_000
KEYWORD_BYTES = 6

log = logging.getLogger(__name__)


def with_token_count_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and ``topic`` to a corpus that lacks these columns.

    The topic is a proxy: the text's most frequent long word, hashed into one of ``n_topics``
    buckets. Ties go to the smallest hash. Texts with no long word get a null topic.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_profile_texts(texts[rows], n_topics) for rows in slice_by_bytes(texts)]
        )

    profile = arrow_udf(profile_batch, "n_tokens long, topic long")(
        make_valid_utf8("text")
    )
    return docs.withColumns(
        {"n_tokens": profile["n_tokens"], "topic": profile["topic"]}
    )


def rebalance_corpus(
    docs: DataFrame, share: float = 0.5, exponent: float = 0.5
) -> DataFrame:
    """Run :func:`sample_mixture` with temperature-scaled targets for source, language and topic."""
    cells = count_tokens_by_cell(docs, DIMENSIONS)
    return sample_mixture(
        docs, cells, compute_temperature_targets(cells, exponent), share
    )


def count_tokens_by_cell(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum ``tokens`` per combination of values. Null or negative ``n_tokens`` counts as zero."""
    group_cols = [col(name).cast("string") for name in dimensions]
    tokens = F.sum(greatest(col("n_tokens").cast("long"), lit(0)))
    return stored(docs.groupBy(*group_cols).agg(tokens).toDF(*dimensions, "tokens"))


def compute_temperature_targets(cells: DataFrame, exponent: float = 0.5) -> Targets:
    """Weight each value, including null, by ``tokens ** exponent`` to flatten the distribution."""
    non_empty = cells.filter("tokens > 0")
    weight = F.pow(F.sum("tokens"), exponent).alias("weight")
    return {
        c: non_empty.groupBy(col(c).alias("value")).agg(weight)
        for c in cells.columns[:-1]
    }


def sample_mixture(
    docs: DataFrame,
    cells: DataFrame,
    targets: Targets,
    share: float = 0.5,
    seed: int = 0,
    local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Add ``probability`` and ``selected`` columns that sample ``share`` of all tokens.

    ``cells`` comes from :func:`count_tokens_by_cell`. Values without a target weight are never
    selected. Sampling is without replacement: a value with too few tokens is selected in full, and
    its shortfall is redistributed to the others. The random draw depends only on ``doc_id`` and the
    seed, so duplicate rows get the same draw, as do all rows with a null ID. Existing columns with
    either output name are overwritten.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    cell_key = xxhash64(*map(_hash_level, targets))
    weighted_cells = stored(_with_weights(cells, cell_key, targets))
    pool_cols = weighted_cells.drop("cell", "tokens").columns
    totals = weighted_cells.groupBy(*pool_cols).agg(F.sum("tokens").alias("tokens"))
    pools, n_pools = materialize_and_count(totals)
    fit = _rake_in_memory if n_pools <= local_cells else _rake_distributed
    cell_probs = join_lookup(
        weighted_cells.select("cell", "pool"), fit(pools, len(targets), share), "pool"
    )

    key_col = unique_column_name(docs, "cell")
    prob_col = unique_column_name(docs, "chance")
    lookup = stored(cell_probs.select("cell", "chance")).toDF(key_col, prob_col)
    probability = coalesce(prob_col, lit(0.0))
    new_cols = {
        "probability": probability,
        "selected": deterministic_uniform(seed, "doc_id") < probability,
    }
    return (
        join_lookup(docs.withColumn(key_col, cell_key), lookup, key_col)
        .withColumns(new_cols)
        .drop(key_col, prob_col)
    )


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    share: float,
) -> np.ndarray:
    """Fit each cell's sampling probability as a product of per-dimension factors, capped at 1.

    ``levels`` holds each cell's value per dimension and ``weights`` each value's target weight. If
    the targets cannot all be met, the last dimension takes priority and a warning is logged.
    """
    eligible = np.all(
        [weight[level] > 0 for level, weight in zip(levels, weights, strict=True)], 0
    )
    budget, tokens = share * tokens.sum(), tokens * eligible
    targets = [
        _allocate_budget(weight, np.bincount(level, tokens, len(weight)), budget)
        for level, weight in zip(levels, weights, strict=True)
    ]
    log_product = np.zeros(len(tokens))
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        for level, target in zip(levels, targets, strict=True):
            expected = np.bincount(
                level, tokens * np.exp(np.minimum(log_product, 0)), len(target)
            )
            max_error = max(max_error, np.abs(expected - target).sum() / max(budget, 1))
            factors = np.divide(
                target, expected, np.ones_like(target), where=expected > 0
            )
            log_product += np.log(factors)[level]
        if max_error < TOLERANCE:
            break
    _warn_of_conflict(max_error)
    return np.exp(np.minimum(log_product, 0)) * eligible


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over a value's available tokens."""
    exhausted = available == 0
    while not exhausted.all():
        rate = (budget - available[exhausted].sum()) / weights[~exhausted].sum()
        if not (over_capacity := ~exhausted & (rate * weights > available)).any():
            return np.where(exhausted, available, rate * weights)
        exhausted |= over_capacity
    return available.astype(float)


def _warn_of_conflict(max_error: float) -> None:
    if max_error > 0.01:
        log.warning(
            "The targets conflict; %.1f%% of the tokens miss them.", 100 * max_error
        )


def _hash_level(value: str | Column) -> Column:
    """Return a 64-bit hash of the value cast to string. Null gets a distinct hash."""
    text = (col(value) if isinstance(value, str) else value).cast("string")
    return xxhash64(text.isNull(), text)


def _with_weights(cells: DataFrame, cell_key: Column, targets: Targets) -> DataFrame:
    """Add each cell's level and weight per dimension, pooling cells that match the same targets."""
    levels = {f"level{i}": _hash_level(name) for i, name in enumerate(targets)}
    df = (
        cells.groupBy(cell_key, *levels.values())
        .sum("tokens")
        .toDF("cell", *levels, "tokens")
    )
    for i, weights in enumerate(targets.values()):
        if not isinstance(weights, DataFrame):
            columns = [
                pa.array(list(weights), pa.string()),
                np.array([*weights.values()], float),
            ]
            weights = cells.sparkSession.createDataFrame(
                pa.table(columns, ["value", "weight"])
            )
        level, weight = f"level{i}", f"weight{i}"
        ((default_weight,),) = (
            weights.filter("value IS NULL").agg(F.sum("weight")).collect()
        )
        lookup = weights.select(
            _hash_level("value"), col("weight").cast("double")
        ).toDF(level, weight)
        pooled_level = when(isnull(weight), _hash_level(lit(None))).otherwise(
            col(level)
        )
        df = join_lookup(df, stored(lookup), level).withColumns(
            {
                level: pooled_level,
                weight: coalesce(weight, lit(float(default_weight or 0))),
            }
        )
    return df.withColumn("pool", xxhash64(*levels))


def _rake_in_memory(pools: DataFrame, dimensions: int, share: float) -> DataFrame:
    table = pools.toArrow().sort_by("pool")
    levels = []
    weights = []
    for i in range(dimensions):
        unique_levels = np.unique_all(table[f"level{i}"].to_numpy())
        levels.append(unique_levels.inverse_indices)
        weights.append(table[f"weight{i}"].to_numpy()[unique_levels.indices])
    probs = rake(table["tokens"].to_numpy().astype(float), levels, weights, share)
    return pools.sparkSession.createDataFrame(
        pa.table({"pool": table["pool"], "chance": probs})
    )


def _rake_distributed(pools: DataFrame, dimensions: int, share: float) -> DataFrame:
    """Run the :func:`rake` algorithm with cells, marginals and factors held in DataFrames."""
    budget = share * (pools.agg(F.sum("tokens")).first()[0] or 0)
    eligible = pools.filter(" AND ".join(f"weight{i} > 0" for i in range(dimensions)))
    targets = {
        f"level{i}": _allocate_budget_distributed(eligible, i, budget)
        for i in range(dimensions)
    }
    df = eligible.select("pool", "tokens", *targets, lit(0.0).alias("log_product"))
    probability = exp(least("log_product", lit(0.0)))
    expected = col("drawn")
    target = col("goal")
    previous_folder = None
    log_factor = (
        when(expected > 0, F.log(target / expected)).otherwise(0.0).alias("log_factor")
    )
    for _ in range(MAX_SWEEPS):
        max_error = 0.0
        folder = new_scratch_folder(pools.sparkSession)
        for level, level_targets in targets.items():
            marginals = df.groupBy(level).agg(
                F.sum(col("tokens") * probability).alias("drawn")
            )
            marginals = _checkpoint(
                marginals.join(level_targets, level), folder / f"margins-{level}"
            )
            ((abs_error,),) = marginals.agg(F.sum(F.abs(expected - target))).collect()
            max_error = max(max_error, (abs_error or 0) / max(budget, 1))
            scaled = join_lookup(df, marginals.select(level, log_factor), level)
            scaled = scaled.withColumn(
                "log_product", col("log_product") + col("log_factor")
            )
            df = _checkpoint(scaled.drop("log_factor"), folder / f"cells-{level}")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        if max_error < TOLERANCE:
            break
    _warn_of_conflict(max_error)
    return df.select("pool", probability.alias("chance"))


def _allocate_budget_distributed(
    pools: DataFrame, dimension: int, budget: float
) -> DataFrame:
    """Compute the :func:`_allocate_budget` allocation as a DataFrame with a ``goal`` per level."""
    level = f"level{dimension}"
    weight = col(f"weight{dimension}")
    available = col("available")
    marginals = stored(
        pools.groupBy(level, weight).agg(F.sum("tokens").alias("available"))
    )
    rate = 0.0
    while True:
        exhausted = available <= rate * weight
        sums = F.sum(when(exhausted, available)), F.sum(when(~exhausted, weight))
        allocated, active_weight = marginals.agg(*sums).first()
        if (
            not active_weight
            or (next_rate := (budget - (allocated or 0)) / active_weight) <= rate
        ):
            return marginals.select(
                level, least(available, rate * weight).alias("goal")
            )
        rate = next_rate


def _checkpoint(df: DataFrame, folder: Location) -> DataFrame:
    """Materialise like :func:`stored`, in a given folder that can be deleted after the next sweep."""
    with preferring(df.sparkSession, STEP_SETTINGS):
        df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.pattern)


def _profile_texts(texts: pa.Array, n_topics: int) -> pa.Array:
    words = split_normalized_words(texts)
    is_keyword = words.ends - words.starts >= KEYWORD_BYTES
    hashes = (words.hashes()[is_keyword] >> np.uint64(32)).astype(np.int64)
    packed_keys = np.sort(words.owners()[is_keyword] << 32 | hashes)
    run_starts, counts = find_runs(mark_run_starts(packed_keys))
    text_indices, hashes = np.divmod(packed_keys[run_starts], 1 << 32)
    top_keyword = np.zeros(len(texts), np.int64)
    np.minimum.at(top_keyword, text_indices, hashes - (counts << 32))
    topic = pa.array(top_keyword % (1 << 32) % n_topics, mask=top_keyword == 0)
    return pa.StructArray.from_arrays(
        [split_words(texts).counts, topic], ["n_tokens", "topic"]
    )
