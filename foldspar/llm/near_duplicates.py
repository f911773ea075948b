"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

Exact duplicates are counted and collapsed before the join. ``chosen_paths`` generates candidates
from sketches, and every link is then verified against the full shingle sets, so there are no false
positives. Only candidate texts are ever shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from foldspar.llm.chosen_paths import PathSearchParams, candidates
from foldspar.llm.components import connected_components
from foldspar.llm.corpus import (
    BitmapFilter,
    Materialiser,
    doc_id_col,
    apply_text_udf,
    spare_name,
    text_col,
    working_tables,
)
from foldspar.llm.crowds import BLOCK_SETS, find_cluster_links, is_similar
from foldspar.llm.shingles import shingle_sets, sketches
from foldspar.storage import materialize

SHINGLE_WORDS = 5


def jaccard_join(
    docs: DataFrame,
    search: PathSearchParams = PathSearchParams(),
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Add ``class_id`` (the connected component's minimum id) and ``n_links`` (linked row count).

    Two rows are linked if their similarity is at least the threshold, which includes identical
    texts and duplicate rows. Texts are lowercased and split on ASCII whitespace. A text shorter
    than one n-gram links only to texts with the same words; empty and null texts link to each
    other. Rows with null ids are included, and a class with only null ids has a null ``class_id``.
    """
    classes = _find_duplicate_classes(docs, search, shingle_words, block_sets)
    joined_docs, unmatched_docs, aliases = _join_text_attributes(docs, classes)
    unmatched_docs = unmatched_docs.withColumns(
        {name: lit(None) for name in aliases.values()}
    )
    output_cols = {
        "class_id": coalesce(aliases["class_id"], doc_id_col()),
        "n_links": coalesce(aliases["n_links"], lit(0)),
    }
    return (
        joined_docs.union(unmatched_docs)
        .withColumns(output_cols)
        .drop(*aliases.values())
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: PathSearchParams = PathSearchParams(),
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Deduplicate each ``jaccard_join`` class, keeping one unchanged row with the minimum id."""
    classes = _find_duplicate_classes(docs, search, shingle_words, block_sets)
    joined_docs, unmatched_docs, aliases = _join_text_attributes(docs, classes)
    is_representative = col(aliases["leads"]) & doc_id_col().eqNullSafe(
        col(aliases["class_id"])
    )
    retained_docs = joined_docs.filter(
        col(aliases["leads"]).isNull() | is_representative
    )
    # Grouping by the join key itself would stop Spark from splitting a frequent text's skewed partition.
    dedup_key = coalesce(aliases["digest"], _text_digest())
    retained_docs = retained_docs.withColumn(
        aliases["digest"], dedup_key
    ).dropDuplicates([aliases["digest"]])
    return retained_docs.drop(*aliases.values()).union(unmatched_docs)


def _text_digest() -> Column:
    return unhex(sha2(text_col(), 256))


def _quick_hash() -> Column:
    return xxhash64(text_col())


def _join_text_attributes(
    docs: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Left-join per-text attributes onto the rows that pass a bitmap prefilter.

    Return the joined rows, the remaining rows, and the temporary alias of each attribute column.
    """
    aliases = {name: spare_name(name) for name in attributes.columns}
    candidate_docs, unmatched_docs = BitmapFilter(attributes, col("quick_hash")).split(
        docs, _quick_hash()
    )
    joined_docs = candidate_docs.join(
        attributes.toDF(*aliases.values()),
        _text_digest() == col(aliases["digest"]),
        "left",
    )
    return joined_docs, unmatched_docs, aliases


def _find_duplicate_classes(
    docs: DataFrame, search: PathSearchParams, shingle_words: int, block_sets: int
) -> DataFrame:
    """Return one row per distinct text with links; ``leads`` marks the class representative."""
    spark = docs.sparkSession
    sketch = apply_text_udf(
        spark, partial(sketches, width=shingle_words, seed=search.seed), "array<int>"
    )
    with working_tables(spark) as store:
        texts = store(
            docs.select(_text_digest(), _quick_hash(), doc_id_col(), sketch)
            .toDF("digest", "quick_hash", "doc_id", "sketch")
            .groupBy("digest", "quick_hash")
            .agg(F.min("doc_id"), count("*"), first("sketch"))
            .toDF("digest", "quick_hash", "first_id", "copies", "sketch")
            .withColumn("node", monotonically_increasing_id())
        )
        pairs, cluster_edges = candidates(texts, search, store)
        clusters = store(connected_components(cluster_edges, store))
        pairs = store(_drop_intra_cluster_pairs(pairs.distinct(), clusters))
        candidate_nodes = pairs.select(explode(array("node", "other"))).union(
            clusters.select("node")
        )
        candidate_texts = store(
            texts.drop("sketch").join(candidate_nodes.toDF("node"), "node", "left_semi")
        )
        node_shingles = store(_build_shingle_sets(docs, candidate_texts, shingle_words))
        cluster_links = store(
            find_cluster_links(
                clusters, node_shingles, search.threshold, block_sets, store
            )
        )
        links = store(
            _verify_candidate_pairs(pairs, node_shingles, search.threshold)
        ).unionByName(cluster_links)
        return materialize(_summarise_classes(texts, links, store))


def _drop_intra_cluster_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop pairs whose nodes belong to the same cluster."""
    return (
        pairs.join(clusters, "node", "left")
        .join(clusters.toDF("other", "other_root"), "other", "left")
        .filter(coalesce(col("root") != col("other_root"), lit(True)))
        .select("node", "other")
    )


def _build_shingle_sets(
    docs: DataFrame, candidate_texts: DataFrame, shingle_words: int
) -> DataFrame:
    candidate_docs, _ = BitmapFilter(candidate_texts, col("quick_hash")).split(
        docs, _quick_hash()
    )
    distinct_texts = (
        candidate_docs.select(_text_digest(), text_col())
        .toDF("digest", "text")
        .dropDuplicates(["digest"])
    )
    shingles = apply_text_udf(
        docs.sparkSession, partial(shingle_sets, width=shingle_words), "array<long>"
    )
    return distinct_texts.join(candidate_texts, "digest").select(
        "node", "copies", shingles.alias("shingles")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, node_shingles: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs that meet the similarity threshold, with one row per direction."""
    intersection_size = size(array_intersect("shingles", "other_shingles"))
    directed_links = (
        expr("struct(node, other_copies AS linked_copies, other)"),
        expr("struct(other AS node, copies AS linked_copies, node AS other)"),
    )
    return (
        pairs.join(node_shingles, "node")
        .join(node_shingles.toDF("other", "other_copies", "other_shingles"), "other")
        .filter(
            is_similar(
                intersection_size, size("shingles") + size("other_shingles"), threshold
            )
        )
        .select(inline(array(*directed_links)))
    )


def _summarise_classes(
    texts: DataFrame, links: DataFrame, store: Materialiser
) -> DataFrame:
    roots = connected_components(links.select("node", "other"), store)
    degrees = links.groupBy("node").agg(F.sum("linked_copies").alias("linked_copies"))
    n_links = col("copies") - 1 + coalesce("linked_copies", lit(0))
    linked_texts = store(
        texts.drop("sketch")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
        .withColumns({"root": coalesce("root", "node"), "n_links": n_links})
        .filter(col("n_links") > 0)
    )
    sort_key = struct(col("first_id").isNull().alias("has_no_id"), "first_id", "digest")
    representatives = store(
        linked_texts.groupBy("root").agg(F.min(sort_key).alias("leader"))
    )
    return linked_texts.join(representatives, "root").select(
        "digest",
        "quick_hash",
        col("leader.first_id").alias("class_id"),
        "n_links",
        (col("leader.digest") == col("digest")).alias("leads"),
    )
