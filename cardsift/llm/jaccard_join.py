"""An exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles globally ordered, rarest first, any two similar sets share a shingle in their short prefixes.
Documents with the same size and prefix form a group, which is indexed once. Group pairs that share a prefix
shingle go through size and positional filters; their members then go through a bitmap filter, and the remaining
candidates are verified against the texts. None of the filters produces false negatives.

Connected components don't require every edge, so each group is first compared with a single leader. This
connects a cluster of near-duplicates with one comparison per member. The exhaustive join then skips pairs
that are already connected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.batches import select_id_and_text
from cardsift.llm.components import connected_components
from cardsift.llm.joins import (
    join_lookup,
    broadcast_if_small,
    semi_join_ids,
    anti_join_ids,
)
from cardsift.llm.shingles import (
    Similarity,
    count_shingles,
    filter_pairs_by_bitmap,
    filter_pairs_by_jaccard,
    profile_texts,
)
from cardsift.runtime import run_concurrently, materialize

SKETCH_BITS = 20

# Posting lists are compared in blocks of about this many entries, so one list can be spread across tasks.
BLOCK_ENTRIES = 128


class PrefixIndex(NamedTuple):
    """The materialized tables for one join. Each set or group is identified by its smallest ``doc_id``."""

    similarity: Similarity
    texts: DataFrame
    profiles: DataFrame
    sets: DataFrame
    postings: DataFrame


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    sets = profiles.groupBy("set_key", "group_key", "size", "bitmap").agg(
        F.min("doc_id").alias("set_id")
    )
    groups = profiles.groupBy("group_key").agg(F.min("doc_id").alias("group_id"))
    return materialize(
        join_lookup(materialize(sets), materialize(groups), ["group_key"]).drop(
            "group_key"
        )
    )


def _build_shared_postings(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one posting per group and prefix shingle, pruning rare-shingle postings that can't yield a match.

    In larger corpora, unrelated texts share more rare shingles by chance. Such a posting is kept only if another
    in its list could satisfy `_passes_positional_filter` with it. With the list sorted by size, it is enough to
    check the next posting and the preceding one with the highest ``room`` bound, so no pairs are generated.

    ``rest`` counts the group's shingles from this position on. Potentially frequent shingles are salted by group
    and kept without counting. A group with multiple sets keeps its first shingle so its sets can be paired.
    If that shingle is rare it is still counted as usual, so that other groups containing it keep it too.
    """
    groups = profiles.groupBy("size", "prefix", "n_rare").agg(
        F.min("doc_id").alias("group_id"),
        F.expr("min(xxhash64(set_key)) < max(xxhash64(set_key)) AS is_mixed"),
    )
    postings = groups.select(
        "group_id", "size", "n_rare", "is_mixed", F.posexplode("prefix")
    ).selectExpr(
        "col AS shingle",
        "group_id",
        "size",
        "size - pos AS rest",
        "if(pos >= n_rare, group_id, NULL) AS spread",
        "pos >= n_rare OR (pos = 0 AND is_mixed) AS stays",
    )
    shingle_window = Window.partitionBy("shingle", "spread")
    shared = postings.withColumn("n", F.count("*").over(shingle_window)).filter(
        "stays OR n > 1"
    )
    size_window = shingle_window.orderBy("size", "group_id")
    size_bound = similarity.room(F.col("rest"), F.col("size"))
    scaled_size = similarity.percent * F.col("size")
    may_match_larger = F.lead(scaled_size).over(size_window) <= size_bound
    preceding = size_window.rowsBetween(Window.unboundedPreceding, -1)
    may_match_smaller = (scaled_size <= F.max(size_bound).over(preceding)) & (
        F.min(scaled_size).over(preceding) <= size_bound
    )
    retained = shared.withColumn(
        "stays", F.col("stays") | may_match_larger | may_match_smaller
    ).filter("stays")
    return materialize(retained.drop("spread", "stays", "n"))


def build_index(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sketch_bits: int = SKETCH_BITS,
) -> PrefixIndex:
    """Build the prefix index in two passes over ``doc_id`` and ``text``: count shingles, then extract prefixes.

    ``sketch_bits`` sets the size of the frequency sketch. On a very large corpus, a larger sketch separates rare
    from frequent shingles more accurately and reduces comparisons. It does not affect the results.
    """
    texts = select_id_and_text(docs)
    profiles = materialize(
        profile_texts(texts, similarity, count_shingles(texts, similarity, sketch_bits))
    )
    valid_profiles = profiles.filter("size > 0 AND doc_id IS NOT NULL")
    tables = run_concurrently(
        docs.sparkSession,
        lambda: _deduplicate_sets(valid_profiles),
        lambda: _build_shared_postings(valid_profiles, similarity),
    )
    return PrefixIndex(similarity, texts, profiles, *tables)


def _suffix_columns(df: DataFrame, side: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.toDF(*(name if name in keep else f"{name}_{side}" for name in df.columns))


def _passes_positional_filter(similarity: Similarity) -> Column:
    """Check whether two sets first overlapping at this shingle can be similar. Also bounds their size ratio."""
    return similarity.holds(
        F.least("rest_a", "rest_b"), F.col("size_a"), F.col("size_b")
    )


def _join_pair_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lookup`` on ``id`` to both sides of each pair. Leaders are on side ``a``, where AQE handles skew."""
    return pairs.join(_suffix_columns(lookup, "b"), "id_b").join(
        _suffix_columns(lookup, "a"), "id_a"
    )


def _verify(index: PrefixIndex, pairs: DataFrame) -> DataFrame:
    """Return the set pairs that are similar. Texts are shuffled only for pairs that pass the bitmap filter."""
    bitmaps = index.sets.selectExpr("set_id AS id", "size", "bitmap")
    candidates = materialize(
        filter_pairs_by_bitmap(_join_pair_sides(pairs, bitmaps), index.similarity)
    )
    candidate_ids = candidates.selectExpr("explode(array(id_a, id_b)) AS id").distinct()
    texts = materialize(semi_join_ids(index.texts.toDF("id", "text"), candidate_ids))
    return filter_pairs_by_jaccard(
        _join_pair_sides(candidates, texts), index.similarity
    )


def _pair_with_leaders(
    entries: DataFrame, precedence: Column, similarity: Similarity
) -> DataFrame:
    """Pair each ``id`` with the entry from another component that is most often the leader of its posting lists."""
    leader = F.min(
        F.struct(precedence.alias("precedence"), "id", "component", "size", "rest")
    )
    leaders = (
        entries.groupBy("shingle")
        .agg(leader.alias("leader"))
        .select("shingle", "leader.*")
    )
    joined = _suffix_columns(entries, "b", ("shingle",)).join(
        _suffix_columns(materialize(leaders), "a", ("shingle",)), "shingle"
    )
    pair_counts = (
        joined.filter(
            _passes_positional_filter(similarity) & F.expr("component_a <> component_b")
        )
        .groupBy("id_a", "id_b")
        .count()
    )
    return pair_counts.groupBy("id_b").agg(
        F.expr("max_by(id_a, struct(count, -id_a)) AS id_a")
    )


def _assign_components(index: PrefixIndex, components: DataFrame) -> DataFrame:
    """Add each set's current ``component``, defaulting to its own ``set_id``."""
    assignments = broadcast_if_small(components.toDF("set_id", "component"))
    return index.sets.join(assignments, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )


def _find_cross_component_lists(
    index: PrefixIndex, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one entry per posting and component of its group, and the posting lists spanning multiple components.

    Each list has its ``length``, its most frequent component (``main``) and that component's entry count (``most``).
    """
    group_components = materialize(
        members.groupBy("group_id", "component").agg(F.min("set_id").alias("id"))
    )
    entries = index.postings.join(broadcast_if_small(group_components), "group_id")
    list_stats = (
        entries.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("sum(count) AS length"),
            F.expr("max(count) AS most"),
            F.expr("max_by(component, count) AS main"),
        )
        .filter("most < length")
    )
    return entries, materialize(list_stats)


def _get_posting_entries(entries: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Return the given posting lists' entries, with the list ``length`` and ``is_outsider`` (not in ``main``)."""
    joined = entries.join(list_stats.drop("most"), "shingle")
    return materialize(
        joined.withColumn("is_outsider", F.expr("component <> main")).drop("main")
    )


def _find_cross_component_pairs(
    entries: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all candidate set pairs across components. Each has at least one entry flagged ``is_outsider``."""
    n_blocks = F.ceil(F.col("length") / BLOCK_ENTRIES)
    blocked_entries = entries.withColumn("block", F.pmod(F.xxhash64("id"), n_blocks))
    minority_entries = entries.filter("is_outsider").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    join_keys = ("shingle", "block")
    group_pairs = (
        _suffix_columns(blocked_entries, "b", join_keys)
        .join(_suffix_columns(minority_entries, "a", join_keys), list(join_keys))
        .filter(
            F.expr("NOT is_outsider_b OR component_a < component_b")
            & _passes_positional_filter(similarity)
        )
        .select("group_id_a", "component_a", "group_id_b", "component_b")
        .distinct()
    )
    for side in "ab":
        side_members = _suffix_columns(
            members.selectExpr("group_id", "component", "set_id AS id"), side
        )
        group_pairs = group_pairs.join(
            side_members, [f"group_id_{side}", f"component_{side}"]
        )
    return group_pairs.select("id_a", "id_b")


def _compute_set_components(index: PrefixIndex) -> DataFrame:
    """Compute the connected components of the distinct shingle sets."""

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        return connected_components(
            _verify(index, pairs).drop("jaccard").union(components)
        )

    # The entry with the fewest rarer shingles is the most representative of its cluster, so it is the best leader.
    groups = index.postings.selectExpr(
        "shingle", "group_id AS id", "group_id AS component", "size", "rest"
    )
    inter_group_pairs = _pair_with_leaders(
        groups, F.expr("size / rest"), index.similarity
    )
    intra_group_pairs = index.sets.filter("set_id <> group_id").selectExpr(
        "group_id AS id_a", "set_id AS id_b"
    )
    components = connected_components(
        _verify(index, intra_group_pairs.unionByName(inter_group_pairs)).drop("jaccard")
    )

    # Repeat with random leaders while long-list comparisons exceed the index size and each round halves them.
    comparison_budget = index.postings.count()
    prev_comparisons = float("inf")
    while True:
        members = _assign_components(index, components)
        entries, list_stats = _find_cross_component_lists(index, members)
        long_lists = list_stats.filter(f"length > {BLOCK_ENTRIES}")
        comparisons = (
            long_lists.selectExpr("sum((length - most) * length)").first()[0] or 0
        )
        if comparisons <= comparison_budget or 2 * comparisons > prev_comparisons:
            pairs = _find_cross_component_pairs(
                _get_posting_entries(entries, list_stats), members, index.similarity
            )
            return merge_components(components, pairs)
        random_precedence = F.xxhash64("id", F.lit(comparisons))
        pairs = _pair_with_leaders(
            _get_posting_entries(entries, long_lists),
            random_precedence,
            index.similarity,
        )
        components, prev_comparisons = merge_components(components, pairs), comparisons


def find_similar_components(index: PrefixIndex) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each input row.

    ``component_id`` is the smallest id among transitively similar documents, and ``set_id`` the smallest with an
    identical shingle set. Documents with null text or no words are singletons. So are rows with a null id, whose
    output ids are null. Rows sharing an id are expected to be duplicates; if not, each still gets an output row.
    """
    members = _assign_components(index, _compute_set_components(index)).select(
        "set_key", "set_id", "component"
    )
    profiles = index.profiles.selectExpr("doc_id", "size", "set_key")
    has_id = F.col("doc_id").isNotNull()
    return join_lookup(profiles, members, ["set_key"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_id, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(has_id, F.coalesce("set_id", "doc_id")).alias("set_id"),
    )


def find_similar_pairs(index: PrefixIndex) -> DataFrame:
    """Return each similar pair of distinct sets once, as ``set_id`` values ``id_a`` < ``id_b`` and ``jaccard``.

    A near-duplicate cluster has quadratically many pairs. Use `find_similar_components` unless you need them all.
    """
    members = index.sets.withColumn("component", F.col("set_id"))
    pairs = _find_cross_component_pairs(
        _get_posting_entries(*_find_cross_component_lists(index, members)),
        members,
        index.similarity,
    )
    return _verify(
        index,
        pairs.selectExpr(
            "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b"
        ).distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows sharing a retained id are deduplicated to one. Rows with a null id are all kept.
    """
    components = find_similar_components(build_index(docs, similarity))
    is_canonical = F.expr("bool_or(doc_id = component_id) AS stays")
    id_stats = components.groupBy("doc_id").agg(is_canonical, F.count("*").alias("n"))
    id_stats = materialize(id_stats.filter("NOT stays OR n > 1"))
    unique_docs = anti_join_ids(docs, id_stats.select("doc_id"))
    duplicate_id_docs = semi_join_ids(docs, id_stats.filter("stays").select("doc_id"))
    return unique_docs.union(duplicate_id_docs.dropDuplicates(["doc_id"]))
