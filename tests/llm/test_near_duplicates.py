"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from fourfold.llm import near_duplicates
from fourfold.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from fourfold.llm.queries import near_duplicate_components
from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.checks import assert_same_rows, fail_on_nth_call, collect_tuples


def brute_force_clusters(rows, width, min_percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
        shingle_sets.append(
            {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
    clusters = [{k} for k in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 100 * min_size >= min_percent * max_size
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= min_percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min((rows[k][0] for k in members if rows[k][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        collect_tuples(near_duplicate_components(spark, corpus_dir)),
        brute_force_clusters(corpus, 3, 85),
    )


def test_finds_all_matches_in_buckets_with_many_false_positives(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TURN_GROWTH", 6)
    variants = [
        apply_random_edits(generate_text(0, 150), seed, 3) for seed in range(120)
    ]
    chain = [generate_text(1, 150)]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    texts = (
        variants
        + [
            apply_random_edits(text, 1000 + k, 3)
            for k, text in enumerate(variants[:50])
        ]
        + chain
    )
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(3, 85)
    )
    assert_same_rows(collect_tuples(clusters_df), brute_force_clusters(rows, 3, 85))


def test_clusters_group_at_threshold_without_verifying_all_pairs(spark, monkeypatch):
    verify_calls = fail_on_nth_call(
        monkeypatch, near_duplicates._Suspects, "verified", 0
    )
    rows = [(k, apply_random_edits(generate_text(0, 140), k, 2)) for k in range(400)]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(3, 85)
    )
    assert_same_rows(collect_tuples(clusters_df), brute_force_clusters(rows, 3, 85))
    assert sum(candidates.rows for _, candidates in verify_calls) < 5 * 400


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    words = generate_text(0, 100).split()
    texts = [words, words[:85], words[16:], ["É", "a"], ["é", "a"], ["é\t", "A"]]
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(1, 85)
    )
    assert_same_rows(collect_tuples(clusters_df), brute_force_clusters(rows, 1, 85))
    assert [row.component_id for row in clusters_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_large_cluster_requires_few_comparisons(spark, monkeypatch):
    verify_calls = fail_on_nth_call(
        monkeypatch, near_duplicates._Suspects, "verified", 0
    )
    rows = [
        (k, apply_random_edits(generate_text(0, 200), k % 600, 1)) for k in range(900)
    ]
    assert {
        row.component_id
        for row in near_duplicate_classes(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(candidates.rows for _, candidates in verify_calls) < 10 * 600


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (None, other_text),
        (5, ""),
        (6, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "leader", "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")), [rows[1], *rows[4:]]
    )


@pytest.mark.parametrize(("percent", "halves"), [(85, 20), (80, 28), (100, 2)])
def test_n_halves_is_derived_from_threshold(percent, halves):
    assert SimilarityConfig(min_percent=percent).n_halves == halves
