"""Exact Jaccard similarity self-join on word shingles, using the parity sketches from `parity`.

Exact duplicates are collapsed first. The remaining texts are grouped into a *bucket* for each sketch cell they
share. Candidate pairs from each bucket are filtered by the Hamming distance of their bit sketches, then
verified against the actual shingles. No step introduces false negatives.
"""

import itertools
import math
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from flightlake.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batch,
    releasing_memory,
    slice_batches,
)
from flightlake.llm.parity import SKETCH_SCHEMA, JaccardSimilarity
from flightlake.llm.tables import (
    select_id_and_text,
    stored,
    materialize_in_small_batches,
    text_or_empty,
)
from flightlake.operators.graphs import connected_components
from flightlake.operators.joins import broadcast_if_small

# A bucket's pairwise comparisons are split into tiles of about TILE x TILE members, each in its own task.
TILE = 256

# Below this many remaining comparisons per bucket member, running them is cheaper than another pivot pass.
FEW_COMPARISONS = 256

# Hot keys are detected on a sample of the texts: a key is hot if it exceeds 1 / MAX_HOT_BUCKETS of the sampled keys.
TEXTS_PER_SAMPLED = 64
MAX_HOT_BUCKETS = 100_000

_SKETCHED_DOCUMENT_SCHEMA = f"doc_id long, digest binary, {SKETCH_SCHEMA}"
_OVERLAP_SCHEMA = "a long, b long, shared long, combined long"


class JaccardJoin:
    """Finds links (near-duplicate pairs) among the full texts of `documents`. The constructor sketches and buckets them.

    Words are compared after ASCII lowercasing. Null, empty and blank texts match nothing, not even
    each other, and the similarity threshold is inclusive. Every row is included regardless of its id,
    and null ids are ignored when choosing the smallest id. Empty input gives empty output.
    """

    def __init__(
        self, documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ):
        self._documents = documents
        self._similarity = similarity
        texts = select_id_and_text(documents, _digest().alias("digest"))
        sketched_rows = _compute_sketches(texts, similarity).withColumn(
            "node", monotonically_increasing_id()
        )
        self._rows = materialize_in_small_batches(sketched_rows, "sketches")

        min_id_aggs = F.min("node").alias("node"), F.min("doc_id").alias("first_id")
        self._nodes = stored(
            self._rows.filter("size > 0").groupBy("digest").agg(*min_id_aggs),
            "distinct-texts",
        )
        duplicates = stored(
            self._rows.select("node").join(self._nodes, "node", "left_anti"), "copies"
        )
        self._members = _get_bucket_members(
            self._rows.join(broadcast_if_small(duplicates), "node", "left_anti")
        )

        sketches = self._rows.select(
            "node", "digest", struct("size", "bits").alias("sketch")
        )
        self._sketches = stored(
            sketches.join(self._members.select("node").distinct(), "node"), "candidates"
        )
        candidates = broadcast_if_small(self._sketches.select("node", "digest"))
        self._texts = stored(
            texts.join(candidates, "digest").select("node", "text").distinct(),
            "candidate-texts",
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        return self._labelled_rows().select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def links(self) -> DataFrame:
        """Return all links between distinct texts: `left_id`, `right_id`, and `shared` and `combined` shingle counts.

        Exact duplicates are represented by their smallest id. Unlike `components`, this takes quadratic
        time and space in the size of a near-duplicate group.
        """
        members = _filter_cross_component_buckets(
            self._members.withColumn("component", col("node"))
        )
        ids = self._nodes.select("node", "first_id")
        return _join_pair_values(
            self._verified(self._pairs_in_tiles(members)), ids
        ).select(
            least("a_first_id", "b_first_id").alias("left_id"),
            greatest("a_first_id", "b_first_id").alias("right_id"),
            "shared",
            "combined",
        )

    def drop_near_copies(self) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each component and all of its columns.

        Rows tied for that id are all kept; use `drop_exact_duplicates` to remove repeated rows.
        """
        duplicates = self._labelled_rows().filter(
            ~col("doc_id").eqNullSafe(col("component_id"))
        )
        duplicate_keys = stored(
            duplicates.select(struct("doc_id", "digest").alias("identity")),
            "near-copies",
        )
        join_key = struct(
            col("doc_id").cast("long").alias("doc_id"), _digest().alias("digest")
        )
        keyed_rows = self._documents.select(
            join_key.alias("identity"), struct("*").alias("row")
        )
        return keyed_rows.join(
            broadcast_if_small(duplicate_keys), "identity", "left_anti"
        ).select("row.*")

    def _labelled_rows(self) -> DataFrame:
        nodes = stored(
            _with_component_labels(self._nodes, self._connect()), "components"
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        digest_labels = stored(
            nodes.join(stored(component_ids, "names"), "component").select(
                "digest", "component_id"
            ),
            "named",
        )
        fallback_id = when(col("size") == 0, col("doc_id"))
        return self._rows.join(digest_labels, "digest", "left").withColumn(
            "component_id", coalesce("component_id", fallback_id)
        )

    def _connect(self) -> DataFrame:
        """Compute the `component` of each bucketed `node`, skipping pairs that are already connected.

        Comparing a bucket's members with one pivot connects most of a near-duplicate group in linear time.
        The first pivot is the member with the highest `typicality`, since edited copies are closer to their original
        than to each other. Random pivots follow while they remain cost-effective. Finally, all remaining
        cross-component pairs are compared.
        """
        labels = self._sketches.selectExpr("node", "node AS component")
        members = self._members.withColumn("component", col("node"))
        prev_comparisons = math.inf
        for iteration in itertools.count():
            pivot_score = (
                xxhash64("node", lit(iteration)) if iteration else col("typicality")
            )
            labels = _merged(
                labels, self._verified(self._pairs_with_pivots(members, pivot_score))
            )
            members = _filter_cross_component_buckets(
                _with_component_labels(members.select("key", "node"), labels)
            )
            num_rows, num_comparisons = members.agg(
                count("*"), F.sum("outsiders")
            ).first()
            if not num_rows:
                return labels
            if (
                num_comparisons <= FEW_COMPARISONS * num_rows
                or 2 * num_comparisons > prev_comparisons
            ):
                break
            prev_comparisons = num_comparisons
        return _merged(labels, self._verified(self._pairs_in_tiles(members)))

    def _pairs_with_pivots(self, members: DataFrame, pivot_score: Column) -> DataFrame:
        pivot = F.max(struct(pivot_score, "node", "component")).alias("pivot")
        pivots = (
            members.groupBy("key")
            .agg(pivot)
            .selectExpr("key", "pivot.node AS b", "pivot.component AS other")
        )
        pairs = (
            members.join(stored(pivots, "pivots"), "key")
            .filter("component != other")
            .selectExpr("node AS a", "b")
        )
        return self._screened(
            _join_pair_values(pairs.distinct(), self._sketches.select("node", "sketch"))
        )

    def _pairs_in_tiles(self, members: DataFrame) -> DataFrame:
        """Pair nodes outside each bucket's largest component with members of other components, and filter by sketch."""

        def assign_tiles(
            df: DataFrame, side: str, size_col: str, other_size_col: str
        ) -> DataFrame:
            return df.select(
                "key",
                pmod(xxhash64("node"), ceil(col(size_col) / TILE)).alias(
                    f"{size_col}_tile"
                ),
                explode(sequence(lit(0), ceil(col(other_size_col) / TILE) - 1)).alias(
                    f"{other_size_col}_tile"
                ),
                col("node").alias(side),
                *(
                    col(name).alias(f"{side}_{name}")
                    for name in ("component", "outside", "sketch")
                ),
            )

        members = members.join(self._sketches, "node")
        left = assign_tiles(members.filter("outside"), "a", "outsiders", "members")
        pairs = left.join(
            assign_tiles(members, "b", "members", "outsiders"),
            ["key", "outsiders_tile", "members_tile"],
        )
        candidates = self._screened(
            pairs.filter("a_component != b_component AND (a < b OR NOT b_outside)")
        )
        return candidates.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()

    def _screened(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            self._similarity.may_link(col("a_sketch"), col("b_sketch"))
        ).select("a", "b")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        similarity = self._similarity
        schema = arrow_schema(_OVERLAP_SCHEMA)

        @releasing_memory
        def compute_overlaps(batches: Batches) -> Batches:
            get_shingles = lru_cache(maxsize=4)(similarity.shingles)
            for batch in batches:
                rows = []
                for a, b, *texts in zip(
                    batch["a"].to_pylist(), batch["b"].to_pylist(), *batch.columns[2:]
                ):
                    left, right = (get_shingles(text.as_py()) for text in texts)
                    intersection_size = len(left & right)
                    rows.append(
                        (
                            a,
                            b,
                            intersection_size,
                            len(left) + len(right) - intersection_size,
                        )
                    )
                yield rows_to_batch(rows, schema)

        texts = self._texts.select("node", col("text").cast("binary"))
        pairs = _join_pair_values(stored(pairs, "pairs"), texts)
        overlaps = pairs.select("a", "b", "a_text", "b_text").mapInArrow(
            compute_overlaps, _OVERLAP_SCHEMA
        )
        links = overlaps.filter(
            100 * col("shared") >= similarity.percent * col("combined")
        )
        return materialize_in_small_batches(links, "links")


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    schema = arrow_schema(_SKETCHED_DOCUMENT_SCHEMA)

    @releasing_memory
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["digest"].to_pylist(),
                similarity.sketches(batch["text"]),
            )
            yield rows_to_batch(
                ((doc_id, digest, *sketches) for doc_id, digest, sketches in rows),
                schema,
            )

    return texts.mapInArrow(sketch_batches, _SKETCHED_DOCUMENT_SCHEMA)


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `key`, `node` and `typicality` (how common the node's keys are) for cells shared by multiple nodes.

    Each node drops its most frequent keys, up to `spare` per band. These cells are empty or contain
    only boilerplate, so their buckets would be large and uninformative.
    """
    sampled_keys = _keys(
        nodes.filter(pmod(xxhash64("node"), lit(TEXTS_PER_SAMPLED)) == 0)
    )
    sample_counts = sampled_keys.groupBy("key").agg(count("*").alias("sampled"))
    hot_keys = broadcast(
        sample_counts.filter(
            col("sampled") > max(1, sampled_keys.count() / MAX_HOT_BUCKETS)
        )
    )

    # Hot keys are known to be shared, so their rows needn't be co-located. Counts only need to agree across nodes.
    window_count = count("*").over(
        Window.partitionBy("key", when(col("sampled").isNotNull(), col("node")))
    )
    key_count = coalesce(col("sampled") * TEXTS_PER_SAMPLED, window_count)
    shared_keys = (
        _keys(nodes)
        .join(hot_keys, "key", "left")
        .withColumn("count", key_count)
        .filter("count > 1")
    )
    band_window = Window.partitionBy("node", "band").orderBy(desc("count"), "key")
    full_band_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared_keys.withColumns(
        {
            "commonness": row_number().over(band_window),
            "typicality": F.sum("count").over(full_band_window) / col("offered"),
        }
    )
    return stored(
        ranked.filter("commonness > spare").select("key", "node", "typicality"),
        "members",
    )


def _keys(nodes: DataFrame) -> DataFrame:
    bands = nodes.select("node", inline("bands")).withColumn("offered", size("keys"))
    return bands.select(
        "node", "band", "spare", "offered", explode("keys").alias("key")
    )


def _filter_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Each row gets its bucket's `members` and `outsiders` counts, plus an `outside` flag that is true
    if the node is not in the bucket's largest component.
    """
    members = stored(members, "labelled-members")
    largest_component = F.max(struct("count", "component")).alias("largest")
    bucket_sizes = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("members"), largest_component)
    )
    buckets = bucket_sizes.selectExpr(
        "key",
        "members",
        "members - largest.count AS outsiders",
        "largest.component AS inside",
    )
    filtered_members = members.join(
        stored(buckets.filter("outsiders > 0"), "buckets"), "key"
    )
    return filtered_members.withColumn("outside", col("component") != col("inside"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update `labels` by merging the components connected by `links`, treating each component as a single node."""
    edges = _join_pair_values(links, labels).selectExpr(
        "a_component AS a", "b_component AS b"
    )
    component_mapping = connected_components(edges).selectExpr(
        "node AS component", "component AS joined"
    )
    relabelled = labels.join(component_mapping, "component", "left")
    return stored(
        relabelled.select("node", coalesce("joined", "component").alias("component")),
        "labels",
    )


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _join_pair_values(pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join the single value column of `node_values` to both sides of each pair (a, b), as `a_<name>` and `b_<name>`."""
    (value_col,) = set(node_values.columns) - {"node"}
    for side in "ab":
        pairs = pairs.join(
            node_values.select(
                col("node").alias(side), col(value_col).alias(f"{side}_{value_col}")
            ),
            side,
        )
    return pairs
