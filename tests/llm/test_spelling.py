"""The words and misspellings in these tests are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import spelling
from fleetlens.llm.spelling import group_variants, extract_words
from tests.fleet import create_df
from tests.llm.texts import sort_rows


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    prefix_length = next(
        (pos for pos, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def brute_force_spelling_variants(words, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def make_occurrences_df(spark, words):
    words_df = create_df(spark, "word string", [(word,) for word in words])
    return words_df.withColumns(
        {name: F.lit("extra") for name in ("n", "key", "form", "root", "shard")}
    )


@pytest.mark.parametrize("filter_bytes", [32 << 20, 1200])
def test_dense_neighbourhoods_match_brute_force_in_single_or_multiple_passes(
    spark, filter_bytes
):
    rng = random.Random(filter_bytes)
    vocabulary = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randint(4, 8)))
        for _ in range(900)
    ]
    long_word = "".join(rng.choices("ab", k=30_000))
    vocabulary += [
        long_word[:size] for size in (62, 63, 64, 65, 66, 29_999, 30_000)
    ] + [f"é{long_word[1:]}"]
    words = [
        word
        for word in vocabulary
        for _ in range(rng.choice([2, 3, 3, 6, 12, 24, 50]) if len(word) < 9 else 3)
    ]
    words += [None, ""] * 3
    result = group_variants(
        make_occurrences_df(spark, words), filter_bytes=filter_bytes
    ).collect()
    assert sort_rows(result) == sort_rows(brute_force_spelling_variants(words))
    assert any(row.root not in (row.word, row.form) for row in result)


def test_preferred_form_requires_twice_the_count_and_ties_break_lexicographically(
    spark,
):
    counts = {
        "colour": 12,
        "color": 6,
        "colon": 6,
        "colox": 3,
        "coluor": 3,
        "dolor": 4,
        "rarely": 2,
        "tiny": 9,
    }
    result_df = group_variants(
        make_occurrences_df(spark, list(Counter(counts).elements()))
    )
    assert sorted(result_df.collect()) == [
        ("colon", None, "colon", 6, 2, None),
        ("color", "colour", "colour", 6, 5, 12),
        ("colour", None, "colour", 12, 1, None),
        ("colox", "colon", "colon", 3, 2, 6),
        ("coluor", "color", "colour", 3, 1, 6),
        ("dolor", None, "dolor", 4, 1, None),
    ]


def test_filters_prune_most_candidate_edits_and_join_drops_false_positives(
    spark, monkeypatch
):
    original_near_words = spelling._near_words
    candidate_counts = []
    monkeypatch.setattr(
        spelling,
        "_near_words",
        lambda *args: candidate_counts.append(args[0].count())
        or original_near_words(*args),
    )
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(2000)
    ]
    assert {
        row.n_near
        for row in group_variants(
            make_occurrences_df(spark, words), min_count=1
        ).collect()
    } == {0}
    assert 0 < candidate_counts[0] < 0.003 * len(words) * 12 * 13


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(corpus):
    rows = [
        (1, "ÉCOLE d'Été, x×Y2Zž"),
        (2, None),
        (3, ""),
        (None, "No"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(5, "Ab " * 400_000)]
    assert dict(extract_words(corpus(rows)).groupBy("word").count().collect()) == {
        "École": 1,
        "d": 1,
        "Été": 1,
        "x×y": 1,
        "z": 1,
        "no": 1,
        "twice": 2,
        "ab": 400_000,
    }


def test_empty_input_returns_no_rows(corpus):
    assert group_variants(extract_words(corpus([]))).collect() == []
