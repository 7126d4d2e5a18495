"""Join documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Compute each text's shingle-set digest and MinHash signature in one pass, and deduplicate
   identical sets.
2. Split each tree at the shortest prefix searched, and drop single-leaf subtrees. Hash-partition
   large subtrees into blocks. Each pair of blocks forms a comparison cell.
3. Within large subtrees, verify close duplicates against one representative text to form a clique.
   Links within a clique are counted without comparing its blocks to each other.
4. Scan the cells using only signatures to determine which texts each cell needs.
5. Scan the cells again with those texts, and verify every candidate pair on full shingle sets.

Cells are never truncated. Link counts include every link, so duplicates too dissimilar for a clique
are compared exhaustively, in bounded cells across the cluster, without materializing pairs as rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from claimcast.llm.batches import (
    limit_arrow_batch_size,
    iter_row_slices,
    align_batches_to_groups,
)
from claimcast.llm.cliques import find_cliques
from claimcast.llm.documents import (
    DOC_TYPE,
    select_keyed_texts,
    unpack_rows,
    join_doc_results,
)
from claimcast.llm.forest import DIGIT, LSHForest, Leaves
from claimcast.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_duplicate_classes,
    deduplicate_by_digest,
    batch_link_counts,
)
from claimcast.llm.words import Words, to_shingle_sets, iter_shingle_sets
from claimcast.operators.lookups import broadcast_if_small, join_lookup
from claimcast.sources.workspace import materialize, release

SHINGLE_WORDS = 5
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000

_CELL_KEYS = "subtree", "tree", "low", "high"
_SIGNATURE_SCHEMA = f"doc {DOC_TYPE}, digest binary, size bigint, signature binary"
_COLUMNS_PER_CHUNK = 4096

Batches = Iterator[pa.RecordBatch]


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    forest: LSHForest = LSHForest(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's integer id, duplicate cluster (``class_id``), ``n_links`` and ``kept``.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the forest's threshold.
    ``n_links`` counts a row's direct links, including exact duplicates. ``class_id`` is the smallest
    id in the connected component, and the row with that id is marked ``kept``.

    Words are case-insensitive alphanumeric runs; a text with fewer than ``shingle_words`` forms one
    shingle. Rows with a null id or with null, empty or wordless text have no links. Repeated rows
    count as duplicates, rows with the same id share a cluster, and other columns are not read.
    Texts are never truncated, and empty input returns an empty result.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    clusters = _cluster_near_duplicates(texts, shingle_words, forest, block_documents)
    is_representative = col("id").eqNullSafe(col("class_id")).alias("kept")
    return clusters.select(
        col("id").alias(id_column), "class_id", "n_links", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the one row per cluster that :func:`jaccard_join` keeps, with all its columns."""
    texts = select_keyed_texts(docs, id_column, text_column)
    clusters = _cluster_near_duplicates(texts, shingle_words, forest, BLOCK_DOCUMENTS)
    representative_count = count_if(col("id") == col("class_id")).alias("kept_rows")
    linked_docs = (
        clusters.filter("n_links > 0").groupBy("doc").agg(representative_count)
    )
    duplicates = materialize(linked_docs.filter("kept_rows != 1"))
    release(clusters)
    flagged_docs = join_doc_results(docs, duplicates, id_column, text_column)
    deduplicated = flagged_docs.filter("kept_rows IS NULL")
    if not duplicates.filter("kept_rows > 1").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter("kept_rows > 1").dropDuplicates(["doc"])
        )
    return unpack_rows(deduplicated)


def _cluster_near_duplicates(
    texts: DataFrame, shingle_words: int, forest: LSHForest, block_size: int
) -> DataFrame:
    limit_arrow_batch_size(texts.sparkSession)
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, forest, shingle_words), _SIGNATURE_SCHEMA
        )
    )
    members = signatures.withColumn("id", col("doc.id"))
    distinct_sets = deduplicate_by_digest(members, "doc", "size", "signature")

    leaves = _assign_subtrees(distinct_sets, forest)
    subtree_sizes = materialize(
        _count_leaves_and_shingles(leaves, "subtree").filter("leaves > 1")
    )
    large_subtrees = subtree_sizes.filter(
        _num_blocks(col("leaves"), col("shingles"), block_size) > 1
    )
    large_subtree_leaves = materialize(
        join_lookup(leaves, large_subtrees, ["subtree"], "inner", row_id="original")
    )
    cliques = find_cliques(
        large_subtree_leaves, distinct_sets, texts, shingle_words, forest.threshold
    )
    membership = broadcast_if_small(cliques.select("original", "clique"))
    block_plan = materialize(
        _plan_subtree_blocks(
            subtree_sizes, large_subtree_leaves.join(membership, "original"), block_size
        )
    )
    release(subtree_sizes, large_subtree_leaves)

    leaves_with_plan = join_lookup(
        leaves.drop("size"), block_plan, ["subtree"], "inner", row_id="original"
    )
    sets = distinct_sets.drop("digest").join(membership, "original", "left")
    # Assign a unique negative clique id to each set that is not in a clique.
    sets = sets.withColumn("clique", coalesce("clique", -1 - col("original")))
    cells = _deal_cells(leaves_with_plan.join(sets, "original"))
    candidates = materialize(
        _partition_by_cell(cells).mapInArrow(
            partial(_find_candidates, forest), cells.schema
        )
    )

    candidate_keys = materialize(candidates.select("doc").distinct())
    candidate_texts = texts.join(
        broadcast_if_small(candidate_keys), "doc", "left_semi"
    ).dropDuplicates(["doc"])
    verify = partial(_verify_candidates, forest, shingle_words)
    link_counts = _partition_by_cell(
        candidates.join(candidate_texts, "doc")
    ).mapInArrow(verify, LINK_COUNTS_SCHEMA)
    link_counts = link_counts.unionByName(cliques.drop("clique"))
    clusters = assign_duplicate_classes(
        members.select("doc", "id", "digest"), distinct_sets, link_counts
    )
    release(signatures, distinct_sets, cliques, block_plan, candidates, candidate_keys)
    return clusters


def _assign_subtrees(distinct_sets: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one narrow row per set and ``tree``, with its prefix hash as the ``subtree`` key."""
    label_bytes = forest.depth * DIGIT.itemsize
    subtree_keys = [
        xxhash64(
            lit(tree),
            substring("signature", tree * label_bytes + 1, prefix_len * DIGIT.itemsize),
        )
        for tree, prefix_len in enumerate(forest.shortest_prefixes())
    ]
    exploded_keys = posexplode(array(*subtree_keys)).alias("tree", "subtree")
    return distinct_sets.select("original", "size", exploded_keys)


def _count_leaves_and_shingles(leaves: DataFrame, *keys: str) -> DataFrame:
    return leaves.groupBy(*keys).agg(
        count("*").alias("leaves"), F.sum("size").alias("shingles")
    )


def _num_blocks(leaves: Column, shingles: Column, block_size: int) -> Column:
    return ceil(greatest(leaves / block_size, shingles / BLOCK_SHINGLES))


def _plan_subtree_blocks(
    subtrees: DataFrame, clique_leaves: DataFrame, block_size: int
) -> DataFrame:
    """Count blocks per subtree: ``settled`` for its largest (``main``) clique, ``open`` for the rest."""
    largest_clique = F.max(struct("leaves", "shingles", "clique")).alias("main")
    main_cliques = (
        _count_leaves_and_shingles(clique_leaves, "subtree", "clique")
        .groupBy("subtree")
        .agg(largest_clique)
    )
    main_leaves = zeroifnull("main.leaves")
    main_shingles = zeroifnull("main.shingles")
    return subtrees.join(main_cliques, "subtree", "left").select(
        "subtree",
        col("main.clique").alias("main"),
        _num_blocks(main_leaves, main_shingles, block_size).alias("settled"),
        _num_blocks(
            col("leaves") - main_leaves, col("shingles") - main_shingles, block_size
        ).alias("open"),
    )


def _deal_cells(leaves: DataFrame) -> DataFrame:
    """Replicate each leaf to its block's cells, skipping block pairs within the main clique."""
    doc_hash = xxhash64("doc")
    num_open = col("open")
    num_settled = col("settled")
    in_main_clique = col("clique") == col("main")
    block = col("block")
    other_block = col("other")
    assigned_block = when(
        in_main_clique, num_open + pmod(doc_hash, num_settled)
    ).otherwise(pmod(doc_hash, num_open))
    num_cells = when(in_main_clique, num_open).otherwise(num_open + num_settled)
    cell_columns = {
        "low": least(block, other_block),
        "high": greatest(block, other_block),
    }
    return (
        leaves.filter(num_cells > 0)
        .withColumn("block", assigned_block)
        .withColumn("other", explode(sequence(lit(0), num_cells - 1)))
        .withColumns({**cell_columns, "side": signum(block - other_block).cast("int")})
        .drop("block", "other", "main", "open", "settled")
    )


def _partition_by_cell(df: DataFrame) -> DataFrame:
    return df.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)


def _compute_signatures(
    forest: LSHForest, shingle_words: int, batches: Batches
) -> Batches:
    for batch, texts in iter_row_slices(batches):
        shingles, offsets = Words.of(texts).shingles(shingle_words)
        sets = to_shingle_sets(shingles, offsets)
        labels = iter(forest.signatures(shingles, offsets[:-1][np.diff(offsets) > 0]))
        digests = [
            hashlib.sha256(shingle_set).digest()[:16] if len(shingle_set) else None
            for shingle_set in sets
        ]
        signatures = [
            next(labels).tobytes() if len(shingle_set) else None for shingle_set in sets
        ]
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": pa.array(digests, pa.binary()),
                "size": list(map(len, sets)),
                "signature": pa.array(signatures, pa.binary()),
            }
        )


def _find_candidates(forest: LSHForest, batches: Batches) -> Batches:
    """Yield the rows of candidate pairs whose first collision occurs in their cell."""
    step_limits = forest.steps_by_size()
    for batch, offsets in align_batches_to_groups(batches, _CELL_KEYS):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in forest.first_meetings(
            _build_leaves(batch, np.diff(offsets)), step_limits
        ):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate)


def _verify_candidates(
    forest: LSHForest, shingle_words: int, batches: Batches
) -> Batches:
    step_limits = forest.steps_by_size()

    def count_cell_links(
        cell: pa.RecordBatch, sets: Iterator[np.ndarray]
    ) -> LinkCounter:
        overlaps = _intersection_sizes(list(islice(sets, len(cell))))
        counter = LinkCounter(cell)
        leaves = _build_leaves(cell, [len(cell)])
        for left, right in forest.first_meetings(leaves, step_limits):
            intersection = overlaps[left, right]
            union = leaves.sizes[left] + leaves.sizes[right] - intersection
            is_match = intersection / union >= forest.threshold
            counter.add(left[is_match], right[is_match])
        return counter

    for batch, offsets in align_batches_to_groups(batches, _CELL_KEYS):
        sets = iter_shingle_sets(batch["text"], shingle_words)
        yield from batch_link_counts(
            count_cell_links(batch[start:end], sets)
            for start, end in pairwise(offsets.tolist())
        )


def _build_leaves(batch: pa.RecordBatch, cell_sizes: Sequence[int]) -> Leaves:
    cell_ids = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), DIGIT).astype(
        np.uint16
    )
    columns = (batch[name].to_numpy() for name in ("tree", "side", "size"))
    return Leaves(cell_ids, *columns, signatures, batch["clique"].to_numpy())


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by incidence matrix products."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_repeat = np.r_[False, np.diff(elements[order]) == 0, False]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_CHUNK):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
