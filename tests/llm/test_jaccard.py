"""The documents, and their exact and near copies, are made up for these tests."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pytest import approx

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, corpus, random_words
from tests.support import collect_sorted_tuples
from yearmark.llm import group_matrix
from yearmark.llm.components import connected_components
from yearmark.llm.group_matrix import GroupJoin
from yearmark.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
    similarity_join,
)
from yearmark.runtime import Limit, create_local_dataframe


def apply_random_edits(words: list[str], seed: int, edits: int) -> list[str]:
    draw, changed = random.Random(seed), list(words)
    for n in range(edits):
        at = draw.randrange(len(changed))
        changed[at : at + draw.randrange(2)] = [f"edit{seed}-{n}"] * draw.randrange(2)
    return changed


def documents() -> dict[int, str]:
    """A crowd of near copies, families near the threshold, a chain, a shared passage, and strangers."""
    texts = [apply_random_edits(random_words(0, 120), n, 1 + n % 5) for n in range(90)]
    texts += [
        apply_random_edits(random_words(n // 5, 20 + n), n, n % 5)
        for n in range(10, 160)
    ]
    texts += [
        random_words(500, 600)[start : start + 100] for start in range(0, 500, 11)
    ]
    texts += [random_words(501, 60) + random_words(600 + n, n // 2) for n in range(60)]
    texts += [random_words(700 + n, n) for n in range(30)] + [
        random_words(502, 44),
        random_words(502, 34),
        random_words(503, 44),
        random_words(503, 33),
    ]
    texts += [[word.replace("b", "B") for word in words] for words in texts[::15]]
    return dict(
        zip(
            random.Random(0).sample(range(-100, 2000), len(texts)), map(" ".join, texts)
        )
    )


def shingles(text: str, size: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[at : at + size])
        for at in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_links(sets: dict, threshold: float) -> dict:
    pairs = combinations(sorted(filter(sets.get, sets)), 2)
    scored = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    return {pair: value for pair, value in scored.items() if value >= threshold}


def brute_force_components(nodes, links) -> dict:
    component = {node: node for node in nodes}
    while apart := [(a, b) for a, b in links if component[a] != component[b]]:
        for a, b in apart:
            component[a] = component[b] = min(component[a], component[b])
    return component


@pytest.mark.parametrize(
    ("similarity", "crowded_pairs"),
    [(Similarity(group_members=8), 1), (Similarity(3, 0.5, group_shingles=700), 10**6)],
    ids=["in_waves", "at_once"],
)
def test_classes_equal_brute_force(spark, similarity, crowded_pairs, monkeypatch):
    monkeypatch.setattr(group_matrix, "CROWDED_PAIRS", crowded_pairs)
    monkeypatch.setattr(group_matrix, "PARTNERS_PER_WAVE", 1)
    sets = {key: shingles(text, similarity.words) for key, text in documents().items()}
    component = brute_force_components(
        sets, brute_force_links(sets, similarity.threshold)
    )
    found = near_duplicate_classes(corpus(spark, documents().items()), similarity)
    assert collect_sorted_tuples(found) == sorted(
        (key, len(sets[key]), component[key]) for key in sets
    )


def test_the_join_finds_every_link_also_beyond_the_broadcast_limit(tight_spark):
    sets = {
        key: shingles(text, 5)
        for key, text in sorted(documents().items(), reverse=True)
    }
    representative = {held: key for key, held in sets.items() if held}
    links, members = similarity_join(
        corpus(tight_spark, documents().items()), Similarity(group_members=8)
    )
    expected = brute_force_links(
        {key: sets[key] for key in representative.values()}, 0.75
    )
    assert collect_sorted_tuples(links) == [
        (*pair, approx(value)) for pair, value in expected.items()
    ]
    assert dict(members.collect()) == {
        key: representative.get(held) for key, held in sets.items()
    }


def test_groups_that_share_only_a_rare_phrase_are_not_brought_together(
    spark, monkeypatch
):
    # Filled-in templates whose values recur, so that every text has each of its phrases in common with some others.
    draw = random.Random(0)
    fillings = [[draw.randrange(60) for _ in range(40)] for _ in range(300)]
    fillings += [[*values[:-1], 60] for values in fillings[:5]]
    texts = {
        n: " ".join(f"{slot}={v} a b c d e{slot}" for slot, v in enumerate(own))
        for n, own in enumerate(fillings)
    }
    counts = {}

    def counting(step):
        def counted(*given):
            pairs = step(*given)
            counts[step.__name__] = pairs.count()
            return pairs

        return counted

    for step in GroupJoin._comparable, GroupJoin._all_pairs:
        monkeypatch.setattr(GroupJoin, step.__name__, counting(step))
    found = near_duplicate_classes(
        corpus(spark, texts.items()), Similarity(group_members=1)
    )
    component = brute_force_components(
        texts, brute_force_links({n: shingles(texts[n], 5) for n in texts}, 0.75)
    )
    assert {row.doc_id: row.component_id for row in found.collect()} == component
    assert (
        len(set(component.values())) == 300
        and 10 * counts["_all_pairs"] < counts["_comparable"]
    )


def test_one_row_of_each_class_stays_with_all_its_columns(spark):
    copies = [(20, "twice THE  same"), (21, f"{LONG_TEXT} with an ending")]
    kept = [(22, ""), (23, None), (None, "one text")]
    docs = corpus(spark, EDGE_CASE_ROWS + copies + kept)
    expected = {*EDGE_CASE_ROWS, copies[1], *kept} - {(2**63 - 1, LONG_TEXT)}
    remaining = drop_near_duplicates(docs)
    assert remaining.columns == docs.columns and Counter(
        collect_sorted_tuples(remaining)
    ) == Counter(collect_sorted_tuples(corpus(spark, expected)))


def test_an_empty_table_has_no_classes(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)


def test_components_are_the_same_on_both_sides_of_the_single_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(999, n) for n in range(200, 300)]
        + [(-2, -1), (-1, -2), (500, 500)]
    )
    expected = brute_force_components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    limited = spark.newSession()
    limited.conf.set(Limit.SINGLE_TASK_ROWS.setting, "60")
    for session in spark, limited:
        found = connected_components(
            create_local_dataframe(session, edges, "left bigint, right bigint")
        )
        assert dict(found.collect()) == expected
