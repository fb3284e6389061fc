import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tests.llm.samples import EDGE_CASE_ROWS, corpus
from tests.support import collect_sorted_tuples
from yearmark.llm import jobs
from yearmark.llm.mixing import (
    weights_by_name,
    round_robin_weights,
    mix_sources,
    plan_mix,
)
from yearmark.llm.tables import read_documents

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_ROW_COUNTS = {"a": 6, "b": 1500, "c": 400, "é": 40, None: 300}
ROWS = [
    (n, "w " * random.Random(n).choice([1, 3, 10, 40]), source)
    for n, source in enumerate(
        source for source, count in SOURCE_ROW_COUNTS.items() for _ in range(count)
    )
]


def compute_reference_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(max_copies * sizes[s] for s in capped)
        scale = remaining / sum(weights[s] for s in sizes.keys() - capped)
        if not (
            over_cap := {
                s
                for s in sizes.keys() - capped
                if scale * weights[s] > max_copies * sizes[s]
            }
        ):
            return {
                s: max_copies * sizes[s] if s in capped else scale * weights[s]
                for s in sizes
            }
        capped |= over_cap


def assert_meets_targets(plan, source_by_doc_id: dict) -> None:
    sources = sorted(
        set(source_by_doc_id.values()), key=lambda source: (source is None, source)
    )
    rows_by_source = {
        source: [row for row in plan if source_by_doc_id[row.doc_id] == source]
        for source in sources
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source] and row.target == approx(targets[source])
            for row in rows
        )
        assert all(
            abs(row.copies - targets[source] / sizes[source]) < 1
            for row in rows
            if row.size
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        corpus(spark, ROWS, SCHEMA), round_robin_weights(5, 2, 1), fan_in=8
    ).collect()


def test_each_source_is_within_half_a_document_of_its_target(plan):
    assert len(plan) == len(ROWS)
    assert_meets_targets(plan, {doc_id: source for doc_id, _, source in ROWS})


def test_sampling_rate_is_independent_of_document_length(plan):
    source_rows = [row for row in plan if ROWS[row.doc_id][2] == "b"]
    expected_copies = source_rows[0].target / source_rows[0].source_size
    for size in 1, 3, 10, 40:
        assert np.mean(
            [row.copies for row in source_rows if row.size == size]
        ) == approx(expected_copies, abs=0.08)


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(
    spark, tight_spark, plan
):
    reordered_df = corpus(tight_spark, ROWS[::-1], SCHEMA).repartition(5)
    assert sorted(
        plan_mix(reordered_df, round_robin_weights(5, 2, 1), fan_in=8).collect()
    ) == sorted(plan)
    assert sorted(
        plan_mix(
            corpus(spark, ROWS, SCHEMA), round_robin_weights(5, 2, 1), fan_in=8, seed=1
        ).collect()
    ) != sorted(plan)


def test_mixing_upsamples_rows_up_to_max_copies(spark):
    unweighted_rows = [(9, "another source", "other"), (9, "no source", None)]
    docs_df = corpus(
        spark, [(*row, "kept") for row in EDGE_CASE_ROWS] + unweighted_rows, SCHEMA
    )
    mixed_df = mix_sources(docs_df, weights_by_name({"kept": 1}), share=5, max_copies=2)
    nonblank_rows = [
        row
        for row in collect_sorted_tuples(docs_df)
        if row[2] == "kept" and (row[1] or "").encode().split()
    ]
    assert mixed_df.columns == docs_df.columns and Counter(
        collect_sorted_tuples(mixed_df)
    ) == Counter(nonblank_rows * 2)


def test_empty_or_null_input_selects_no_rows(spark):
    assert (
        mix_sources(corpus(spark, [], SCHEMA), round_robin_weights(1)).collect() == []
    )
    assert collect_sorted_tuples(
        plan_mix(corpus(spark, [(None, None, None)], SCHEMA), round_robin_weights(1))
    ) == [(None, 0, 0, 0.0, 0)]


def test_source_mix_job_meets_targets(spark, folders):
    source_by_doc_id = dict(
        read_documents(spark, folders["sf0.001"]).select("doc_id", "source").collect()
    )
    plan = jobs.source_mix(spark, folders["sf0.001"]).collect()
    assert_meets_targets(plan, source_by_doc_id)
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)


def test_tree_pivotal_sampling_matches_sequential_reference(spark):
    docs_df = corpus(
        spark, [(n, "w " * (1 + 7 * n % 101), "only") for n in range(100)], SCHEMA
    )
    key_expr = "struct(doc_id, xxhash64(source, 0, text))"
    uniform_exprs = [
        f"shiftrightunsigned(xxhash64(xxhash64(0, {level}), {key_expr}), 11) / pow(2, 53)"
        for level in range(4)
    ]
    rows = docs_df.selectExpr(
        f"pmod(xxhash64(0, {key_expr}), 25)",
        "length(text) / 2",
        "doc_id",
        *uniform_exprs,
    ).collect()
    groups, selected_ids = defaultdict(list), set()
    for node, size, doc_id, *uniforms in rows:
        groups[node].append((size, doc_id, size * 0.375, uniforms))
    for level in range(4):
        level_groups, groups = groups, defaultdict(list)
        for node, (pivot, *candidates) in (
            (node, sorted(members, reverse=True))
            for node, members in level_groups.items()
        ):
            for candidate in candidates:
                mass = pivot[2] + candidate[2]
                lower = max(mass - candidate[0], 0)
                upper = min(mass, pivot[0])
                receiver, donor = (pivot, candidate)[
                    :: (
                        1
                        if candidate[3][level] * (upper - lower) < pivot[2] - lower
                        else -1
                    )
                ]
                if mass >= receiver[0]:
                    selected_ids.add(receiver[1])
                    receiver, mass = donor, mass - receiver[0]
                pivot = (*receiver[:2], mass, receiver[3])
            groups[node // 4].append(pivot)
    selected_ids |= {
        doc_id
        for size, doc_id, residual_mass, _ in groups[0]
        if 2 * residual_mass >= size
    }
    plan_df = plan_mix(docs_df, round_robin_weights(1), share=0.375, fan_in=4)
    assert {
        row.doc_id for row in plan_df.filter("copies = 1").collect()
    } == selected_ids and 25 < len(selected_ids) < 50
