"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The global shingle order is split into fragments, each pair's overlap is counted per fragment, and
the partial counts are summed (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for
Big Data Analytics", 2017). Candidates are pruned with the prefix and position filters of Xiao et
al. (2008), ordering rare shingles first. These filters have no false negatives and prevent common
passages from generating candidate pairs.

Connected components are found without enumerating all their pairs. Each set is first compared only
with the most central set for each of its prefix shingles, which connects a cluster of
near-duplicates in linear time. The candidate pairs that are still unconnected are then compared, so
no edge that affects connectivity is missed.

Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the shingle
width has one shingle; a null or blank text has none and matches nothing. Texts are never truncated.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    md5,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.bloom import split_by_bloom_filter
from starloom.llm.columns import select_survivor, unused_column_names
from starloom.llm.shingles import build_shingle_sets
from starloom.llm.shuffles import (
    checkpoint,
    compute_salt,
    salted_join,
    with_salted_aggregates,
)
from starloom.operators.components import connected_components

# Overlaps are counted in 2 ** 3 fragments, partitioned by the top bits of the shingle hash.
_FRAGMENT_BITS = 3


class JaccardJoin:
    """Self-join that matches documents whose shingle sets meet a Jaccard similarity threshold."""

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.75,
        width: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "needs a threshold above 0 and at most 1, and a width of 1 or more"
            )
        self._docs = docs
        self._id = id_column
        self._text = text_column
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        shingle_sets = build_shingle_sets(docs, width, id_column, text_column)
        self._members = shingle_sets.members
        self._sets = checkpoint(self._linkable(shingle_sets.shared))

    def components(self) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``component_size`` of each row.

        Each connected component is identified by its smallest id. Duplicate rows all count towards
        its size. Rows with a null id are matched normally but never supply the component id.
        """
        return self._grouped().select(
            col("id").alias(self._id),
            col("size").alias("n_shingles"),
            col("best.id").alias("component_id"),
            col("rows").alias("component_size"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping the smallest id and all columns."""
        is_survivor = col("id").eqNullSafe(col("best.id")) & (
            col("text_hash") == col("best.tie")
        )
        duplicates = self._grouped().filter("rows > 1")
        duplicates = checkpoint(
            duplicates.select("id", "text_hash", is_survivor.alias("wins"))
        )
        hash_column, drop_column = unused_column_names(self._docs, "text_hash", "loser")
        unique_docs, candidate_docs = split_by_bloom_filter(
            self._docs.withColumn(hash_column, xxhash64(self._text)),
            col(hash_column),
            duplicates.select("text_hash"),
            self._id,
        )
        to_drop = (
            duplicates.filter("NOT wins")
            .distinct()
            .select(struct("*").alias(drop_column))
        )
        same_id = col(self._id).eqNullSafe(col(drop_column)["id"])
        join_condition = same_id & (col(hash_column) == col(drop_column)["text_hash"])
        deduplicated = candidate_docs.dropDuplicates([self._id, hash_column]).join(
            to_drop, join_condition, "left_anti"
        )
        return unique_docs.union(deduplicated).drop(hash_column)

    def classes(self) -> DataFrame:
        """Return each row's id and a ``class_key`` shared by all rows with the same shingle set."""
        return self._members.select(
            col("id").alias(self._id), _equivalence_class_key().alias("class_key")
        )

    def links(self) -> DataFrame:
        """Return each matching class pair once, as ``left_key``, ``right_key`` and ``similarity``.

        Unlike ``components``, this is quadratic in the size of a near-duplicate cluster.
        """
        postings = self._postings().withColumn("group", col("node"))
        edges = self._verified(self._pairs_across_groups(postings))
        for side, other_side in ("left", "right"), ("right", "left"):
            keys = self._sets.select(
                col("node").alias(side), col("key").alias(f"{side}_key")
            )
            edges = salted_join(edges, keys, [side], [other_side])
        return edges.select("left_key", "right_key", "similarity")

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with the given overlap and total size meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * denominator >= (total_size - overlap) * numerator

    def _may_link(self, left: str, right: str) -> Column:
        """Apply the position filter: only shingles from the first common one onwards can overlap."""
        total_size = col(f"{left}.size") + col(f"{right}.size")
        return self._reaches(least(f"{left}.rest", f"{right}.rest"), total_size)

    def _linkable(self, shared: DataFrame) -> DataFrame:
        """Keep sets with enough shared shingles to match, adding a node id, prefix and fragments."""
        n_shared = F.size("shingles").cast("long")
        size = col("size")
        rarest_first = sort_array(arrays_zip("counts", "shingles"))["shingles"]

        def can_meet_threshold(overlap: Column) -> Column:
            """Check whether the set would match a subset of ``overlap`` of its own shingles."""
            return self._reaches(overlap, size + overlap)

        def get_fragment(index: int) -> Column:
            shift = 64 - _FRAGMENT_BITS
            return F.filter(
                "shingles", lambda shingle: shiftrightunsigned(shingle, shift) == index
            )

        prefix = F.filter(
            rarest_first, lambda _, position: can_meet_threshold(n_shared - position)
        )
        return shared.filter(can_meet_threshold(n_shared)).select(
            monotonically_increasing_id().alias("node"),
            "key",
            "size",
            n_shared.alias("n_shared"),
            prefix.alias("prefix"),
            array(*map(get_fragment, range(1 << _FRAGMENT_BITS))).alias("fragments"),
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index with one row per set and prefix shingle.

        ``rest`` is the number of shingles in the set from that position onwards.
        """
        exploded = self._sets.select("*", posexplode("prefix").alias("at", "shingle"))
        return exploded.selectExpr("shingle", "node", "size", "n_shared - at AS rest")

    def _pairs_with_centres(self, postings: DataFrame) -> DataFrame:
        """Pair each set with the centre of each of its prefix shingles.

        A shingle's centre is the set in its posting list with the lowest share of rarer shingles.
        """
        entry = struct(-col("rest") / col("size"), "node", "size", "rest")
        entries = postings.select("shingle", "node", entry.alias("own"))
        with_centres = with_salted_aggregates(
            entries, ["shingle"], ["node"], centre=F.min("own")
        )
        candidates = with_centres.filter(
            expr("node <> centre.node") & self._may_link("own", "centre")
        )
        return _distinct_pairs(candidates, "node", "centre.node")

    def _pairs_across_groups(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different groups.

        The smaller set of a pair, its *anchor*, must pass the position filter against itself. Sets
        dominated by a common passage but still below the threshold have no anchor and are never
        paired. Postings are first checked against each other group as a whole, using the most
        permissive bounds of its anchors, so pairs within a group are never generated.
        """
        entry = struct("size", "node", "rest")
        entries = postings.select("shingle", "group", "node", entry.alias("own"))
        is_anchor = self._may_link("own", "own")
        may_link_groups = bool_or(is_anchor) & (F.min("group") < F.max("group"))
        flagged = with_salted_aggregates(
            entries, ["shingle"], ["node"], contested=may_link_groups
        )
        entries = checkpoint(flagged.filter("contested"))

        anchors = entries.filter(is_anchor).withColumn(
            "salt", compute_salt(entries, ["node"])
        )
        anchors = anchors.selectExpr(
            "shingle", "group AS rival", "salt", "own AS anchor"
        )
        bounds = struct(
            F.min("anchor.size").alias("size"), F.max("anchor.rest").alias("rest")
        )
        salts = collect_set("salt").alias("salts")
        group_bounds = anchors.groupBy("shingle", "rival").agg(
            bounds.alias("best"), salts
        )
        pairs = (
            salted_join(entries, group_bounds, ["shingle"], ["node"])
            .filter(expr("group <> rival") & self._may_link("own", "best"))
            .withColumn("salt", explode("salts"))
            .join(anchors, ["shingle", "rival", "salt"])
            .filter(expr("anchor < own") & self._may_link("own", "anchor"))
        )
        return _distinct_pairs(pairs, "node", "anchor.node")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        pairs = checkpoint(pairs)
        sets = self._sets.select("node", "size", "fragments")
        left = salted_join(
            pairs, sets.toDF("left", "left_size", "fragments"), ["left"], ["right"]
        )
        left = left.select("*", posexplode("fragments").alias("fragment", "left_part"))
        salt = compute_salt(pairs, ["left"]).alias("salt")
        right_keys = pairs.select("right", salt).distinct()
        right = right_keys.join(sets.toDF("right", "right_size", "fragments"), "right")
        right = right.select(
            "*", posexplode("fragments").alias("fragment", "right_part")
        )
        fragment_pairs = left.select("*", salt).join(
            right, ["right", "fragment", "salt"]
        )

        total_size = expr("left_size + right_size AS sizes")
        partial_overlap = F.size(array_intersect("left_part", "right_part"))
        overlaps = fragment_pairs.groupBy("left", "right", total_size).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        matches = overlaps.filter(self._reaches(col("overlap"), col("sizes")))
        similarity = expr("overlap / (sizes - overlap) AS similarity")
        return checkpoint(matches.select("left", "right", similarity))

    def _roots(self) -> DataFrame:
        """Return the component ``root`` of every ``node`` with at least one edge."""
        postings = self._postings()
        edges = self._verified(self._pairs_with_centres(postings))
        roots = connected_components(edges.select("left", "right"))
        with_roots = postings.join(roots, "node", "left")
        grouped = with_roots.withColumn("group", coalesce("root", "node"))
        cross_group_edges = self._verified(self._pairs_across_groups(grouped))
        if not cross_group_edges.isEmpty():
            roots = connected_components(
                roots.union(cross_group_edges.select("left", "right"))
            )
        return roots.union(roots.select("root", "root").distinct())

    def _grouped(self) -> DataFrame:
        """Annotate each member with its component's survivor (``best``) and size (``rows``)."""
        roots = self._sets.join(self._roots(), "node").select("key", "root")
        members = salted_join(self._members, roots, ["key"], ["id"], "left")
        group_key = coalesce(
            col("root").cast("string"), F.hex(_equivalence_class_key())
        )
        survivor = select_survivor("smallest", col("id"), col("text_hash"))
        return with_salted_aggregates(
            checkpoint(
                members.select("id", "text_hash", "size", group_key.alias("group"))
            ),
            ["group"],
            ["id", "text_hash"],
            best=survivor,
            rows=count("*"),
        )


def _equivalence_class_key() -> Column:
    """Return a member's set key. Members without shingles match nothing and get their own key."""
    fallback_key = unhex(md5(concat_ws(" ", "id", "text_hash")))
    return when(col("size") > 0, col("key")).otherwise(fallback_key)


def _distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(
        least(a, b).alias("left"), greatest(a, b).alias("right")
    ).distinct()
