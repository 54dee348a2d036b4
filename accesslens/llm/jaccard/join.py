"""Jaccard similarity self-join and near-duplicate removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, zeroifnull

from accesslens.functions.planning import unique_column_name
from accesslens.llm.arrays import limit_arrow_batch_size
from accesslens.llm.columns import document_key
from accesslens.llm.jaccard.families import (
    compute_core_links,
    build_families,
    pack_clusters,
    with_clusters,
)
from accesslens.llm.jaccard.overlaps import verify_candidate_links
from accesslens.llm.jaccard.shingles import find_linkable_sets, shingle_set
from accesslens.llm.jaccard.skip_index import find_candidate_pairs
from accesslens.llm.jaccard.twins import (
    collapse_equivalent_sets,
    expand_equivalent_links,
)
from accesslens.operators.graphs import connected_components
from accesslens.operators.joins import lookup_join, salted_join
from accesslens.sources.workspace import materialize


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Each text becomes a set of `width`-word shingles after ASCII lowercasing; a shorter text is one
    shingle. Two rows are linked if their Jaccard similarity, as a percentage, is at least
    `percent`. `n_links` counts the other rows that a row is linked to, and `component_id` is the
    smallest `doc_id` in its connected component, including its own.

    Null texts and texts without words have no shingles or links. Rows with a duplicate or null
    `doc_id` are processed normally, but `component_id` is null only if all IDs in the component
    are. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, width, percent).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per connected component of `jaccard_join`, preserving all columns.

    The row with the smallest `doc_id` is kept. Ties are broken by the smallest hash of `text`, then
    arbitrarily. Rows without words have no links, so they are all kept.
    """
    key = unique_column_name("document", docs)
    keep_col = unique_column_name("stays", docs)
    duplicates = materialize(
        _assign_components(docs, width, percent)
        .filter(col("n_links") > 0)
        .groupBy(
            col("document").alias(key),
            (col("document") == col("first")).alias(keep_col),
        )
        .count()
        .filter(~col(keep_col) | (col("count") > 1))
        .drop("count")
    )
    keyed_docs = docs.withColumn(key, document_key())
    deduped = lookup_join(keyed_docs, duplicates.select(key), [key], "left_anti")
    tied_keys = duplicates.filter(keep_col).select(key)
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            lookup_join(keyed_docs, tied_keys, [key], "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's `document`, `size`, `n_links` and component representative (`first`)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the percentage from 1 to 100."
        )
    limit_arrow_batch_size(docs.sparkSession)
    shingled_docs = docs.select(
        document_key().alias("document"), shingle_set(width, 0).alias("set")
    )
    doc_sets = materialize(shingled_docs.select("document", "set.set_id", "set.size"))
    sets = materialize(
        doc_sets.filter(col("size") > 0)
        .groupBy("set_id", "size")
        .agg(_first_document().alias("document"), count("*").alias("copies"))
    )
    link_counts, edges = _compute_links(
        find_linkable_sets(docs, sets, width, percent), percent
    )
    components = _label_components(sets, link_counts, edges)
    return salted_join(doc_sets, components, ["set_id"], "left", ["document"]).select(
        "document",
        "size",
        zeroifnull("n_links").alias("n_links"),
        coalesce("first", "document").alias("first"),
    )


def _compute_links(
    linkable_sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return link counts (`others`) per linked `set_id`, and edges that span the components."""
    members, pivots = build_families(linkable_sets, percent)
    representatives = materialize(
        with_clusters(materialize(collapse_equivalent_sets(members)))
    )
    candidates = materialize(find_candidate_pairs(representatives, percent))
    clusters = materialize(pack_clusters(representatives, pivots))
    links = materialize(
        compute_core_links(representatives).union(
            verify_candidate_links(candidates, clusters, percent)
        )
    )
    link_totals = materialize(
        expand_equivalent_links(members, representatives, links, percent)
    )
    edges = links.union(link_totals).select("leader", "set_id").toDF("src", "dst")
    return link_totals.select("set_id", col("n_links").alias("others")), edges


def _label_components(
    sets: DataFrame, link_counts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return `n_links` and the component representative (`first`) per set with links or copies."""
    linked_sets = materialize(
        sets.join(link_counts, "set_id", "left")
        .join(connected_components(edges).toDF("set_id", "component"), "set_id", "left")
        .select(
            "set_id",
            "document",
            coalesce("component", "set_id").alias("component"),
            (zeroifnull("others") + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    representatives = linked_sets.groupBy("component").agg(
        _first_document().alias("first")
    )
    labeled_sets = salted_join(
        linked_sets, representatives, ["component"], spread_by=["set_id"]
    )
    return labeled_sets.select("set_id", "n_links", "first")


def _first_document() -> Column:
    return F.min(struct(col("document.doc_id").isNull(), "document"))["document"]
