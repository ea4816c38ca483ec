"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. A prefix filter prunes documents with too many shingles that no other document shares. It needs
   only part of each set and leaves a small fraction of the corpus for the later steps.
2. Identical sets are deduplicated, so a group of exact duplicates costs no more than one document.
3. Each set's shingles are sorted in one global order, by descending frequency.
4. Similar sets share one of their rarest shingles. Each set uses one of these as its blocking key
   (``home``), hot keys are split into blocks, and a set is compared only against keys whose sets
   share one of its rare shingles.
5. Under a hot key, sets close to the common core are provably all similar to each other. Such a
   clique gets its own key, whose blocks are compared with other keys but never with each other.
6. For each block pair, one block is indexed in a trie and the other probes it. Tasks emit only each
   set's link count and a spanning forest, never the matching pairs.

Shingles are represented by 64-bit hashes, so the join is exact barring a hash collision within a
pair of texts.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from travel_mart.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from travel_mart.llm.frames import (
    join_lookup,
    select_keyed_texts,
    filter_unique_keys,
    stored,
)
from travel_mart.llm.set_trie import SetTrie
from travel_mart.llm.words import split_words
from travel_mart.operators.graphs import connected_components
from travel_mart.operators.skew import join_salted

# Added to each set's shingle count when sizing blocks, which also bounds the sets per block.
SET_OVERHEAD = 250


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = 400_000
) -> DataFrame:
    """Cluster documents whose ``width``-word shingles have Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words forms
    one shingle. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component) and ``n_links`` (the number of other rows that it matches
    directly).

    Rows with a null id, null text or no words match nothing. Duplicate rows match each other.
    Columns other than ``doc_id`` and ``text`` are ignored. ``block_shingles`` bounds per-task memory
    and does not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    sets = stored(_prefilter_sets(select_keyed_texts(docs), width, percent))
    candidates = sets.filter(col("digest").isNotNull())
    distinct_sets = stored(
        candidates.groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    ordered = stored(_sort_shingles_by_frequency(distinct_sets, percent))
    blocking_keys = _assign_blocking_keys(ordered)
    cliques = _find_cliques(
        ordered, blocking_keys.filter(col("home.load") > block_shingles), percent
    )
    block_pairs = _meetings(
        ordered, _assign_blocks(blocking_keys, cliques, block_shingles)
    )
    block_links = block_pairs.groupBy("low_block", "high_block").applyInArrow(
        lambda block_pair: _join_blocks(block_pair, percent),
        "set_id long, first_id long, linked_id long, n_links long",
    )
    links = stored(block_links.unionByName(_count_clique_links(cliques)))
    members = candidates.select("doc_id", "size", "digest")
    clustered = join_salted(
        members, _assign_components(distinct_sets, links), "digest", "inner", members
    )
    singletons = sets.filter(col("digest").isNull()).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0).cast("long")}
    )
    columns = ["doc_id", col("size").alias("n_shingles"), "component_id", "n_links"]
    return clustered.select(*columns).union(singletons.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving its columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = cluster_near_duplicates(docs, width, percent)
    duplicate_ids = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    has_id = col("doc_id").isNotNull()
    with_id = docs.filter(has_id).join(duplicate_ids, "doc_id", "anti")
    without_id = docs.filter(~has_id)
    dedup_keys = ["doc_id", "text"]
    return without_id.dropDuplicates(dedup_keys).unionByName(
        with_id.dropDuplicates(dedup_keys)
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    word_offsets = lengths_to_offsets(padded_counts)
    padded = np.zeros(word_offsets[-1] + width, np.uint64)
    padded[concat_ranges(word_offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + padded[step : step - width]
    counts = np.maximum(padded_counts - width + 1, 0)
    shingles = mix64(rolling_hashes[concat_ranges(word_offsets[:-1], counts)]).view(
        np.int64
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_indices = parent_indices(counts)
    is_first = mark_run_starts(shingles, text_indices)
    return shingles[is_first], np.bincount(
        text_indices[is_first], minlength=len(counts)
    )


def _prefilter_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's set ``size``, plus ``digest`` and ``shingles`` if it passes the prefix filter.

    If two sets need an overlap of a, their first k common elements in any order lie among the first
    size - a + k of each (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Here the
    elements are ordered by hash, and k is approximately size - a.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return (sizes * percent + 99) // 100

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(sizes - min_overlap(sizes) + 1, min_overlap(sizes))

    def prefix_length(sizes: np.ndarray) -> np.ndarray:
        return sizes - min_overlap(sizes) + min_prefix_overlap(sizes)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            prefixes = shingles[
                concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_length(sizes))
            ]
            rows = batch.select(["doc_id", "variant"]).take(
                parent_indices(prefix_length(sizes))
            )
            yield rows.append_column("shingle", pa.array(prefixes))

    def build_candidate_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            n_shared = prefix_length(sizes) - batch["count"].fill_null(0).to_numpy()
            has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            is_candidate = (
                has_id
                & (sizes > 0)
                & (n_shared >= min_prefix_overlap(min_overlap(sizes)))
            )
            digests = [
                blake2b(shingles[start:end], digest_size=16).digest() if keep else None
                for keep, (start, end) in zip(
                    is_candidate, pairwise(lengths_to_offsets(sizes)), strict=True
                )
            ]
            shingle_lists = to_list_array(
                shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
            )
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                shingle_lists,
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "shingles"])

    prefixes = texts.filter(col("doc_id").isNotNull()).mapInArrow(
        extract_prefixes, "doc_id long, variant int, shingle long"
    )
    unshared_counts = stored(
        filter_unique_keys(prefixes, "shingle").groupBy("doc_id", "variant").count()
    )
    return texts.join(unshared_counts, ["doc_id", "variant"], "left").mapInArrow(
        build_candidate_sets,
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def _sort_shingles_by_frequency(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Sort each set's shared ``shingles`` rarest last; a match must have one of the last ``n_rare``."""
    postings = distinct_sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = stored(postings.groupBy("shingle").count().filter(col("count") > 1))
    ranked = sort_array(collect_list(struct("count", "shingle")), asc=False)
    ordered = (
        join_salted(postings, frequencies, "shingle", "inner", postings)
        .repartition("set_id")
        .groupBy("set_id")
        .agg(ranked["shingle"].alias("shingles"), count("*").alias("n_shared"))
    )
    min_overlap = expr(f"(size * {percent} + 99) div 100")
    return (
        ordered.join(
            distinct_sets.select("set_id", "first_id", "copies", "size"), "set_id"
        )
        .withColumn("n_rare", (col("n_shared") - min_overlap + 1).cast("int"))
        .filter(col("n_rare") > 0)
    )


def _assign_blocking_keys(ordered: DataFrame) -> DataFrame:
    """Choose each set's highest-load ``rare`` shingle as its blocking key (``home``).

    Only shingles that are also rare in another set are kept.
    """
    postings = ordered.select(
        "set_id",
        (col("size") + SET_OVERHEAD).alias("weight"),
        explode(F.slice("shingles", -col("n_rare"), col("n_rare"))).alias("shingle"),
    )
    loads = stored(
        postings.groupBy("shingle")
        .agg(count("*").alias("sets"), F.sum("weight").alias("load"))
        .filter(col("sets") > 1)
    )
    # The highest-load rare shingle is the one most likely to give near duplicates the same key.
    blocking_key = F.max(struct("load", "shingle"))
    return stored(
        join_salted(postings, loads, "shingle", "inner", postings)
        .repartition("set_id")
        .groupBy("set_id", "weight")
        .agg(blocking_key.alias("home"), collect_list("shingle").alias("rare"))
    )


def _find_cliques(
    ordered: DataFrame, hot_key_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the ``hot_key_sets`` that are guaranteed to match all others in their ``clique``.

    A group's core is the shingles present in most of its sets, so it is under twice their mean size.
    Two sets with a and b of the c core shingles overlap by at least a + b - c. A set is in the clique
    if its half of that bound, a - c / 2, covers its half of the overlap required for a match.
    """
    columns = ["set_id", "first_id", "copies"]
    if hot_key_sets.isEmpty():
        return ordered.select(*columns, lit(None).cast("long").alias("clique")).limit(0)
    # A near duplicate that lacks the highest-load shingle is grouped via its other rare shingles.
    postings = hot_key_sets.select("set_id", "home", explode("rare").alias("shingle"))
    top_keys = stored(postings.groupBy("shingle").agg(F.max("home").alias("leader")))
    group_id = xxhash64(F.max("leader")).alias("clique")
    assignments = (
        join_lookup(postings, top_keys, "shingle").groupBy("set_id").agg(group_id)
    )
    candidates = stored(
        ordered.join(assignments, "set_id").select(
            *columns, "size", "shingles", "clique"
        )
    )

    group_sizes = stored(candidates.groupBy("clique").agg(count("*").alias("sets")))
    group_shingles = candidates.select("clique", explode("shingles").alias("shingle"))
    cores = stored(
        join_lookup(
            group_shingles.groupBy("clique", "shingle").count(), group_sizes, "clique"
        )
        .filter(2 * col("count") > col("sets"))
        .groupBy("clique")
        .agg(collect_list("shingle").alias("core"))
    )
    core_overlap = size(array_intersect("shingles", "core")).cast("long")
    in_clique = (100 + percent) * (
        2 * core_overlap - array_size("core")
    ) >= 2 * percent * col("size")
    return stored(
        join_lookup(candidates, cores, "clique")
        .filter(in_clique)
        .select(*columns, "clique")
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    """Compute the equivalent of :func:`_join_blocks` within each clique, using only aggregates."""
    totals = cliques.groupBy("clique").agg(
        F.min("first_id").alias("linked_id"), F.sum("copies").alias("rows")
    )
    return join_lookup(cliques, totals, "clique").select(
        "set_id",
        "first_id",
        "linked_id",
        (col("rows") - col("copies")).alias("n_links"),
    )


def _assign_blocks(
    homes: DataFrame, cliques: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each set its final blocking key (its ``clique``, if any) and that key's block count."""
    assignments = homes.join(
        cliques.select("set_id", "clique"), "set_id", "left"
    ).withColumn("home", coalesce("clique", "home.shingle"))
    n_blocks = ceil(F.sum("weight") / block_shingles).alias("blocks")
    split_keys = stored(
        assignments.groupBy("home").agg(n_blocks).filter(col("blocks") > 1)
    )
    return stored(join_lookup(assignments, split_keys, "home").fillna({"blocks": 1}))


def _meetings(ordered: DataFrame, homes: DataFrame) -> DataFrame:
    """Replicate each set to every (``low_block``, ``high_block``) pair in which it is compared."""
    postings = homes.select(
        "set_id", "home", "clique", "blocks", explode("rare").alias("shingle")
    )
    keys_by_shingle = postings.selectExpr(
        "shingle", "home AS other_home", "blocks AS other_blocks"
    ).distinct()
    candidate_keys = (
        join_salted(postings, stored(keys_by_shingle), "shingle", "inner", postings)
        .filter(~col("clique").eqNullSafe(col("other_home")))
        .drop("shingle", "clique")
    )

    def make_block_id(key_col: str, block_index: Column) -> Column:
        return struct(col(key_col).alias("home"), block_index.alias("number"))

    own_block = make_block_id("home", pmod(xxhash64("set_id"), "blocks"))
    other_block = make_block_id("other_home", col("other_number"))
    return (
        candidate_keys.distinct()
        .join(ordered, "set_id")
        .withColumn("other_number", explode(sequence(lit(0), col("other_blocks") - 1)))
        .select(
            least(own_block, other_block).alias("low_block"),
            greatest(own_block, other_block).alias("high_block"),
            (own_block <= other_block).alias("is_stored"),
            (own_block >= other_block).alias("is_probe"),
            *["set_id", "first_id", "copies", "size", "shingles"],
        )
    )


def _join_blocks(block_pair: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's link count and smallest connected id within one block pair."""
    shingle_lists = block_pair["shingles"].combine_chunks()
    encoded = pc.dictionary_encode(shingle_lists.flatten())
    sets = np.split(
        encoded.indices.to_numpy(),
        np.cumsum(shingle_lists.value_lengths().to_numpy())[:-1],
    )
    sizes, copies, first_ids = (
        block_pair[name].to_numpy() for name in ("size", "copies", "first_id")
    )
    build_rows, probe_rows = (
        np.flatnonzero(block_pair[side].to_numpy())
        for side in ("is_stored", "is_probe")
    )

    trie = SetTrie([sets[row] for row in build_rows], sizes[build_rows])
    universe_size = len(encoded.dictionary)
    matches = trie.join(
        [sets[row] for row in probe_rows], sizes[probe_rows], universe_size, percent
    )
    n_links = np.zeros(len(sets), np.int64)
    linked_ids = first_ids.copy()
    is_self_join = len(build_rows) == len(sets)
    for build_index, probe_matches in matches:
        row, neighbors = build_rows[build_index], probe_rows[probe_matches]
        neighbors = neighbors[neighbors != row]
        n_links[row] += copies[neighbors].sum()
        if not is_self_join:
            n_links[neighbors] += copies[row]
        component_ids = linked_ids[np.append(neighbors, row)]
        if component_ids.min() != component_ids.max():
            linked_ids[np.isin(linked_ids, component_ids)] = component_ids.min()
    columns = [block_pair["set_id"], first_ids, linked_ids, n_links]
    return pa.table(columns, ["set_id", "first_id", "linked_id", "n_links"]).filter(
        n_links > 0
    )


def _assign_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``component_id`` and per-document ``n_links`` for each ``digest``."""
    components = connected_components(
        links.selectExpr("first_id AS a", "linked_id AS b")
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest_id"))
    node_labels = join_salted(components, min_ids, "component", "inner", components)
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return (
        distinct_sets.join(degrees, "set_id", "left")
        .join(node_labels, col("first_id") == col("node"), "left")
        .select(
            "digest",
            coalesce("smallest_id", "first_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
