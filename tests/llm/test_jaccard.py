"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from sunledger.llm import jaccard
from sunledger.llm.count_tree import CountTree, build_count_vectors
from sunledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    shingle_sets,
    with_link_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_sentence,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, collect_tuples


def shingles(text, width):
    tokens = tokenize_lowercase(text)
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def are_similar(a, b, threshold_percent):
    return bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)


def brute_force_clusters(sets, threshold_percent):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if labels[a] != labels[b] and are_similar(sets[a], sets[b], threshold_percent):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (
            doc_id,
            len(shingle_set),
            labels[doc_id],
            sets.index(shingle_set) if shingle_set else doc_id,
        )
        for doc_id, shingle_set in enumerate(sets)
    ]


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            generate_sentence(rng, 1)
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def generate_near_duplicates(rng):
    """Generate borderline near-duplicates, transitive chains, templated pages and texts sharing only a passage."""
    texts = [generate_sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    for size in (12, 40, 90, 90):
        original = generate_sentence(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(25)
        ]
    tokens = generate_sentence(rng, 400).split()
    texts += [
        " ".join(tokens[start : start + 60]) for start in rng.sample(range(340), 70)
    ]
    template = generate_sentence(rng, 70)
    texts += [
        f"{template} {generate_sentence(rng, rng.randint(4, 30))}" for _ in range(50)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", texts[0].upper()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tile_sets"), [(5, 80, 256), (5, 80, 3), (2, 60, 2)]
)
def test_groups_match_brute_force(spark, width, percent, tile_sets):
    texts = generate_near_duplicates(Random(tile_sets))
    sets = [shingles(text, width) for text in texts]
    result = jaccard_join(
        with_conflicting_columns(documents(spark, texts)), width, percent, tile_sets
    )
    assert_rows_equal(result.groups, brute_force_clusters(sets, percent))
    for a, b, n_common, n_union in collect_tuples(result.links):
        assert a < b and are_similar(sets[a], sets[b], percent)
        assert (n_common, n_union) == (len(sets[a] & sets[b]), len(sets[a] | sets[b]))


def test_every_link_between_distinct_sets_is_listed_once_and_counted(spark):
    texts = generate_near_duplicates(Random(8))
    sets = [shingles(text, 5) for text in texts]
    result = jaccard_join(
        with_conflicting_columns(documents(spark, texts)), tile_sets=4, every_link=True
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b], 80)
    ]
    expected_links = [
        (a, b)
        for a, b in similar_pairs
        if (a, b) == (sets.index(sets[a]), sets.index(sets[b]))
    ]
    assert_rows_equal(
        result.links,
        [
            (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            for a, b in expected_links
        ],
    )
    expected_groups = [
        (*group, sum(group[0] in pair for pair in similar_pairs))
        for group in brute_force_clusters(sets, 80)
    ]
    assert_rows_equal(with_link_counts(result), expected_groups)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    long_text = make_numbered_words("c", 30_000)
    texts = [
        make_numbered_words("a", 104),
        make_numbered_words("a", 84),
        make_numbered_words("b", 104),
        make_numbered_words("b", 83),
    ]
    texts += [
        long_text,
        f"{long_text} {make_numbered_words('d', 7000)}",
        f"{long_text} {make_numbered_words('e', 8000)}",
    ]
    groups = jaccard_join(documents(spark, texts)).groups
    assert_rows_equal(
        groups.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original = generate_sentence(Random(5), 120)
    texts = [f"{original} number {i}" for i in range(1500)] + [original] * 1500
    original_search = jaccard._search
    search_row_counts = []
    monkeypatch.setattr(
        jaccard,
        "_search",
        lambda *args: search_row_counts.append(args[0].count())
        or original_search(*args),
    )
    groups = jaccard_join(documents(spark, texts), tile_sets=32).groups
    assert_rows_equal(groups.select("component_id").distinct(), [(0,)])
    assert sum(search_row_counts) < 3 * 1500


def test_count_tree_finds_all_similar_pairs_with_few_false_positives():
    texts = [
        text for text in generate_near_duplicates(Random(6)) if tokenize_lowercase(text)
    ]
    hashed_sets = shingle_sets(pa.array(texts), 5)
    sets = [shingles(text, 5) for text in texts]
    count_vectors = build_count_vectors(hashed_sets, 64)
    tree = CountTree(count_vectors, hashed_sets.sizes)
    candidate_pairs = {
        (a, b)
        for a in range(len(sets))
        for b in tree.search(count_vectors[a], len(sets[a]), 80).tolist()
    }
    similar_pairs = {
        (a, b)
        for a in range(len(sets))
        for b in range(len(sets))
        if are_similar(sets[a], sets[b], 80)
    }
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(sets) ** 2 / 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_sentence(Random(7), 60)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, None),
        (4, None),
        (5, "a b"),
        (5, "c"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


@pytest.mark.parametrize("every_link", [False, True])
def test_handles_empty_input(spark, every_link):
    result = jaccard_join(documents(spark, []), every_link=every_link)
    assert result.groups.collect() == result.links.collect() == []
