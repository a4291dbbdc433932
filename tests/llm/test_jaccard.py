from fractions import Fraction

import pytest

from fleetlens.llm import jaccard
from fleetlens.llm.blocks import BLOCK_BYTES_CONF
from fleetlens.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
    make_shingles,
    words_of,
)


def brute_force_jaccard(rows, width, threshold):
    rows = [
        (doc_id, make_shingles(words_of(text), width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    adjacency = [
        [
            j
            for j, (_, other_shingles) in enumerate(rows)
            if shingles
            and j != i
            and Fraction(len(shingles & other_shingles), len(shingles | other_shingles))
            >= Fraction(str(threshold))
        ]
        for i, (_, shingles) in enumerate(rows)
    ]
    component_ids = [doc_id for doc_id, _ in rows]
    for _ in rows:
        component_ids = [
            min(component_ids[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (doc_id, len(shingles), component_id, len(neighbours))
        for (doc_id, shingles), component_id, neighbours in zip(
            rows, component_ids, adjacency
        )
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(3, 0.9, True), (5, 0.8, True), (3, 0.9, False)],
)
def test_components_and_link_counts_match_brute_force(
    corpus, configure, width, threshold, count_links
):
    configure(BLOCK_BYTES_CONF, 90_000)
    long_text = generate_text(7, 20_000)
    chain_words = generate_text(8, 200).split()
    rows = [
        (i, replace_random_words(generate_text(1, 150), i, i % 4)) for i in range(90)
    ]
    rows += [(100 + i, " ".join(chain_words[4 * i : 4 * i + 100])) for i in range(20)]
    rows += [
        (200 + i, f"{generate_text(2, 40)} own{i} words{i} end{i}") for i in range(6)
    ]
    rows += [(300 + i, f"{generate_text(3, 40)} own{i}") for i in range(4)]
    rows += [
        (400 + i, f"{generate_text(4, 60)} {generate_text(400 + i, 60)}")
        for i in range(10)
    ]
    rows += [
        (500, long_text),
        (501, replace_random_words(long_text, 1, 90)),
        (502, generate_text(1, 150).replace("a", "A")),
        rows[5],
    ]
    rows += [*EDGE_CASE_ROWS, (905, "one"), (906, None), (907, "one two")]
    result_df = jaccard_components(corpus(rows), width, threshold, count_links)
    expected = [
        row if count_links else row[:3]
        for row in brute_force_jaccard(rows, width, threshold)
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_dense_clusters_need_few_comparisons_and_preserve_bridge_edges(
    corpus, configure, monkeypatch
):
    configure(BLOCK_BYTES_CONF, 120_000)
    original_verify = jaccard._verified_links
    input_sizes = []

    def verify_spy(cells_df, pairs_df, threshold):
        input_sizes.append((cells_df.count(), pairs_df.count()))
        return original_verify(cells_df, pairs_df, threshold)

    monkeypatch.setattr(jaccard, "_verified_links", verify_spy)
    chain_words = generate_text(1, 600).split()
    rows = [
        (i, replace_random_words(" ".join(chain_words[:300]), i, 2)) for i in range(500)
    ]
    rows += [
        (1000 + i, replace_random_words(" ".join(chain_words[300:]), 1000 + i, 2))
        for i in range(500)
    ]
    rows += [
        (2000 + start, " ".join(chain_words[start : start + 300]))
        for start in range(0, 301, 25)
    ]
    rows += [
        (3000 + i, replace_random_words(generate_text(2, 300), 3000 + i, 2))
        for i in range(50)
    ]
    result = jaccard_components(corpus(rows), count_links=False).collect()

    assert {row.doc_id: row.component_id for row in result} == {
        doc_id: doc_id // 3000 * 3000 for doc_id, _ in rows
    }
    cell_count = input_sizes[-1][0]
    assert (
        cell_count > 200
        and sum(pair_count for _, pair_count in input_sizes) < 10 * cell_count
    )


def test_two_families_linked_only_to_each_other_form_one_component(
    spark, corpus, configure, monkeypatch
):
    configure(BLOCK_BYTES_CONF, 60_000)
    families_df = spark.range(40).selectExpr("id AS node", "id div 20 * 20 AS family")
    monkeypatch.setattr(
        jaccard,
        "_families",
        lambda members_df, *_: families_df.join(members_df, "node", "left_semi"),
    )
    rows = [(i, replace_random_words(generate_text(1, 300), i, 2)) for i in range(40)]
    assert [row.doc_id for row in drop_near_duplicates(corpus(rows)).collect()] == [0]


def test_threshold_is_inclusive_and_lowest_id_is_kept(corpus):
    words = list("abcdefghijklmn")
    docs_df = corpus(
        [
            (3, " ".join(words)),
            (2, " ".join(words[:12])),
            (4, " ".join(words[3:])),
            (None, " ".join(words)),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {2, 4, None}


def test_handles_empty_input(corpus):
    assert jaccard_components(corpus([])).collect() == []
