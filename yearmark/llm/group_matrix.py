"""Set similarity join over shingle sets using a token-group matrix (based on Li, Yu and Koudas, "LES3", 2021).

1. Partition similar sets into groups of bounded size. Each group stores the union of its shingles
   and computes the links among its members with a single matrix product.
2. Build the token-group matrix, which maps each shingle to the groups containing it, and use it to
   prune members that overlap too little with other groups. The number of rare shingles two groups
   share bounds the overlap between their members, so only qualifying group pairs are joined.
3. Verify each candidate pair. A member's overlap with the other group's union is an upper bound on
   its overlap with any set in that group, so only members whose bound qualifies are compared.

When there are many candidate pairs, each group is first compared with a small sample of partners.
This usually places them in the same connected component, so step 3 can skip those pairs.

Grouping quality affects only performance, never the result.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearmark.functions.lists import let
from yearmark.llm.components import connected_components, min_reachable_nodes
from yearmark.llm.shingles import ShingledTexts, digest
from yearmark.llm.token_groups import GROUP_FIELDS, TOKENS_PER_SPARE, Group, Links
from yearmark.llm.workers import expand_rows
from yearmark.operators.lookup import Lookup
from yearmark.runtime import materialize

# A shingle is treated as a hot key if it generates more candidate group pairs than this.
CROWDED_PAIRS = 4096
PARTNERS_PER_WAVE = 4

LINK_SCHEMA = "left bigint, right bigint, similarity double"
GROUP = f"group bigint, family bigint, members struct<{GROUP_FIELDS}>"


@dataclass(frozen=True)
class GroupJoin:
    """Self-join that links sets whose Jaccard similarity is at least `threshold`.

    If `every_link` is false, it returns only enough pairs to connect each component, without similarity scores.
    Groups known to be in the same component then share a `family` id and are not compared with each other.
    """

    threshold: Fraction
    group_members: int
    group_shingles: int
    every_link: bool

    def links(self, corpus: ShingledTexts) -> DataFrame:
        """Return (left, right, similarity) rows keyed by the corpus's distinct set ids. A link may appear twice."""
        cells = self._fill_cells(
            corpus, self._assign_cells(_with_anchors(corpus.linkable(self.threshold)))
        )
        links = cells.select(F.inline("links"))
        groups = self._face_outward(cells.select(F.inline("groups")))
        if not self.every_link:
            links, groups = self._unite_crowds(links, groups)
        return links.union(self._open(groups, self._all_pairs(groups)))

    def _assign_cells(self, sets: DataFrame) -> Lookup:
        """Assign each set to a `cell` by anchor, salting skewed anchors across multiple cells.

        The most central set of a skewed anchor is its leader, and stores the anchor's cell count in `leads`.
        """
        load = F.greatest(
            F.col("size") / self.group_shingles, F.lit(1 / self.group_members)
        )
        anchor_stats = sets.groupBy("anchor").agg(
            F.count("*").alias("n"),
            F.ceil(F.sum(load)).alias("n_cells"),
            F.min(F.struct("lonely", "id"))["id"].alias("leader"),
        )
        skewed_anchors = Lookup.of(
            anchor_stats.filter("n_cells > 1"), "anchor", uses="n"
        )
        salt = F.pmod(F.xxhash64("id"), F.coalesce("n_cells", F.lit(1)))
        assignments = skewed_anchors.attach(
            sets, "n_cells", "leader", how="left"
        ).select(
            "id",
            "anchor",
            F.xxhash64("anchor", salt).alias("cell"),
            F.when(F.col("id") == F.col("leader"), F.col("n_cells")).alias("leads"),
            F.lit(1).alias("n"),
        )
        return Lookup.of(assignments, "id", uses="n")

    def _fill_cells(self, corpus: ShingledTexts, places: Lookup) -> DataFrame:
        """Compute each cell's `groups` and internal `links` from the cell assignments in `places`.

        Leaders are replicated to all cells of their anchor, so each cell can find the leader's component independently.
        """
        member = F.struct(
            "id", corpus.per_set(np.ndarray.tobytes, "binary").alias("tokens")
        )
        members = places.attach(corpus.texts, "anchor", "cell", "leads").withColumn(
            "member", member
        )
        cells = materialize(
            members.groupBy("anchor", "cell").agg(
                F.collect_set("member").alias("members"),
                F.max(F.when(F.col("leads").isNotNull(), F.col("member"))).alias(
                    "leader"
                ),
                F.max("leads").alias("visits"),
            )
        )
        leaders = Lookup.of(
            cells.select("anchor", "leader", "visits").dropna(), "anchor", uses="visits"
        )
        cells_with_leaders = leaders.attach(
            cells.drop("leader", "visits"), "leader", how="left"
        )
        output_schema = (
            f"groups array<struct<{GROUP}>>, links array<struct<{LINK_SCHEMA}>>"
        )
        return materialize(
            expand_rows(cells_with_leaders, self._compare_within, output_schema)
        )

    def _compare_within(self, row: pa.StructScalar) -> Iterator[dict]:
        """Yield the groups and internal links of one cell.

        A cell forms a single group unless it has a leader and `every_link` is false. In that case it is
        split into the leader's connected component and any remaining members.
        """
        leader = row["leader"].as_py()
        non_leaders = [
            member
            for member in row["members"].as_py()
            if member["tokens"] and member != leader
        ]
        members = [leader, *non_leaders] if leader else non_leaders
        ids = np.array([member["id"] for member in members])
        sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
        cell_id = row["cell"].as_py()
        cell_group = Group.of(ids, sets)
        links = cell_group.links_within(self.threshold)
        groups = [(cell_id, cell_id, cell_group.fields())]
        if leader and not self.every_link:
            mask = min_reachable_nodes(len(ids), *links[:2]) == 0
            splits = (cell_id, digest(sets[0]), np.flatnonzero(mask)), (
                ~cell_id,
                ~cell_id,
                np.flatnonzero(~mask),
            )
            groups = [
                (
                    group_id,
                    family_id,
                    Group.of(
                        ids[indices], [sets[member] for member in indices]
                    ).fields(),
                )
                for group_id, family_id, indices in splits
                if len(indices)
            ]
        yield {"groups": groups, "links": self._report(cell_group, cell_group, links)}

    def _face_outward(self, groups: DataFrame) -> DataFrame:
        """Prune each group to its overlap with other groups, and add its `probes` and `postings`."""
        min_size = F.array_min("members.sizes").alias("least")
        matrix = groups.select(
            "group", min_size, F.explode("members.tokens").alias("token")
        )
        token_counts = Lookup.of(
            matrix.groupBy("token").count().filter("count > 1"), "token", uses="count"
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
        shared_tokens = (
            token_counts.attach(matrix, "count")
            .groupBy("group", "least")
            .agg(rarest_first.alias("shared"))
        )
        candidates = shared_tokens.filter(
            self._is_enough(F.size("shared"), F.col("least"))
        )

        def prune_group(row: pa.StructScalar) -> Iterator[dict]:
            if pruned := Group.read(row["members"]).facing_outward(
                row["shared"].values.to_numpy(), self.threshold
            ):
                members, probes, postings = pruned
                keys = {name: row[name].as_py() for name in ("group", "family")}
                yield keys | {
                    "members": members.fields(),
                    "probes": probes,
                    "postings": postings,
                }

        output_schema = f"{GROUP}, probes array<bigint>, postings array<bigint>"
        return materialize(
            expand_rows(
                groups.join(candidates.hint("merge"), "group"),
                prune_group,
                output_schema,
            )
        )

    def _unite_crowds(
        self, links: DataFrame, groups: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Iteratively verify sampled group pairs and merge the families they connect.

        Stop when no hot shingles remain or an iteration fails to halve the candidate pair count.
        """
        previous_total = math.inf
        for iteration in itertools.count():
            max_pairs, total_pairs = _count_candidate_pairs(groups)
            if max_pairs <= CROWDED_PAIRS or 2 * total_pairs > previous_total:
                return links, groups
            links = materialize(
                links.union(self._open(groups, self._few_pairs(groups, iteration)))
            )
            groups = _merge_families(groups, links)
            previous_total = total_pairs

    def _few_pairs(self, groups: DataFrame, seed: int) -> DataFrame:
        """Sample candidate pairs for each group on both sides of the join, without generating all pairs."""

        def sample(df: DataFrame, key: str) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(key).orderBy(F.xxhash64(F.lit(seed), *df.columns))
            )
            return (
                df.withColumn("place", row_number)
                .filter(F.col("place") <= PARTNERS_PER_WAVE)
                .drop("place")
            )

        probes, postings = _probes_and_postings(groups)
        matches = probes.join(sample(postings, "token"), "token").union(
            sample(probes, "token").join(postings, "token")
        )
        pairs = self._comparable(matches).select("group", "opened")
        return sample(pairs, "group").union(sample(pairs, "opened")).distinct()

    def _all_pairs(self, groups: DataFrame) -> DataFrame:
        """Return all cross-family (`group`, `opened`) pairs with enough matching probe tokens.

        The join runs at family level before expanding to groups, so same-family pairs are never generated.
        """
        probes, postings = _probes_and_postings(groups)
        matches = (
            probes.select("token", "family")
            .distinct()
            .join(postings, "token")
            .filter("family <> other.family")
        )
        pairs = self._comparable(matches.join(probes, ["token", "family"]))
        is_candidate = F.expr(
            f"count > least div {TOKENS_PER_SPARE}"
        ) | self._is_enough(F.col("count"), F.col("least"))
        return pairs.filter(is_candidate).select("group", "opened")

    def _comparable(self, matches: DataFrame) -> DataFrame:
        size_filter = (F.col("least") <= F.col("other.most")) & self._is_enough(
            F.col("most"), F.col("other.least")
        )
        pairs = matches.filter("family <> other.family").filter(size_filter)
        return pairs.groupBy(
            "group", "least", F.col("other.group").alias("opened")
        ).count()

    def _open(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and return the links from members of `group` to members of `opened`."""
        targets = groups.select(
            F.col("group").alias("opened"), F.col("members").alias("others")
        )
        pairs_with_members = pairs.join(
            groups.select("group", "members"), "group"
        ).join(targets, "opened")

        def verify_pair(row: pa.StructScalar) -> list[dict]:
            source = Group.read(row["members"])
            target = Group.read(row["others"])
            return self._report(source, target, source.links_to(target, self.threshold))

        return expand_rows(pairs_with_members, verify_pair, LINK_SCHEMA)

    def _is_enough(self, overlap: Column, size: Column) -> Column:
        return (
            overlap.cast("long") * self.threshold.denominator
            >= size * self.threshold.numerator
        )

    def _report(self, source: Group, target: Group, links: Links) -> list[dict]:
        """Convert links to rows. If `every_link` is false, link each member only to its smallest reachable id."""
        left, right, overlap = links
        edges = np.sort([source.ids[left], target.ids[right]], axis=0)
        if self.every_link:
            similarity = overlap / (source.sizes[left] + target.sizes[right] - overlap)
            return [
                {"left": a, "right": b, "similarity": s}
                for a, b, s in zip(*edges.tolist(), similarity)
                if a != b
            ]
        nodes, edges = np.unique(edges, return_inverse=True)
        roots = nodes[min_reachable_nodes(len(nodes), *edges)]
        return [
            {"left": a, "right": b}
            for a, b in zip(roots.tolist(), nodes.tolist())
            if a != b
        ]


def _probes_and_postings(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probe and posting sides of the token-group matrix, with each group's min and max set size."""
    cols = [
        "family",
        "group",
        F.array_min("members.sizes").alias("least"),
        F.array_max("members.sizes").alias("most"),
    ]
    probes = groups.select(*cols, F.explode("probes").alias("token"))
    return probes, groups.select(
        F.struct(*cols).alias("other"), F.explode("postings").alias("token")
    )


def _count_candidate_pairs(groups: DataFrame) -> tuple[float, float]:
    """Count cross-family group pairs per shingle, and return the maximum and the total."""
    sides = groups.select(
        "family", F.posexplode(F.array("probes", "postings")).alias("side", "tokens")
    )
    tokens = sides.select(
        "family", F.col("side").cast("double"), F.explode("tokens").alias("token")
    )
    counts = tokens.groupBy("token", "family").agg(
        F.expr("sum(1 - side) as probing"), F.expr("sum(side) as posting")
    )
    pair_counts = counts.groupBy("token").agg(
        F.expr("sum(probing) * sum(posting) - sum(probing * posting) as pairs")
    )
    return pair_counts.agg(F.max("pairs"), F.sum("pairs")).fillna(0).first()


def _merge_families(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a shared family id to groups whose members all belong to the same connected component of `links`."""
    members = groups.select("group", F.explode("members.ids").alias("node"))
    by_group = members.join(connected_components(links), "node", "left").groupBy(
        "group"
    )
    component = F.coalesce("component", "node")
    labels = by_group.agg(
        F.when(
            F.min(component) == F.max(component), F.xxhash64(F.min(component))
        ).alias("class")
    )
    return materialize(
        groups.join(labels, "group")
        .withColumn("family", F.coalesce("class", "family"))
        .drop("class")
    )


def _with_anchors(sets: DataFrame) -> DataFrame:
    """Add an `anchor` shingle to each set as a blocking key that similar sets are likely to share.

    The anchor is the set's lowest hash with near-median frequency, which avoids both unique edits and boilerplate.
    """
    candidates = sets.select("id", "size", "lonely", F.explode("lowest").alias("token"))
    token_counts = Lookup.of(
        candidates.groupBy("token").count().filter("count > 1"), "token", uses="count"
    )
    by_set = (
        token_counts.attach(candidates, "count", how="left")
        .fillna(1, ["count"])
        .groupBy("id", "size", "lonely")
    )
    ranked = by_set.agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("options")
    )

    def filter_typical(median: Column) -> Column:
        return F.filter(
            "options",
            lambda option: (2 * option["count"] > median)
            & (option["count"] <= 2 * median),
        )

    median = F.col("options")[F.shiftright(F.size("options"), 1)]["count"]
    return materialize(
        ranked.withColumn(
            "anchor", F.array_min(let(median, filter_typical)["token"])
        ).drop("options")
    )
