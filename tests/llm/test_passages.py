from collections import Counter, defaultdict
from itertools import chain

import numpy as np

from fleetlens.llm.passages import CartesianForest, dedup_passages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    make_shingles,
    words_of,
)


def test_each_long_subsequence_maps_to_one_window_centred_on_its_minimum():
    values = np.random.default_rng(0).integers(0, 2**64, 150, np.uint64)
    bounds = np.array([0, 70, 70, 75, 150])
    windows = CartesianForest(bounds).nodes(values, 8).T.tolist()
    for doc_start, doc_end in zip(bounds, bounds[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + 8, doc_end + 1):
                matching_centres = [
                    centre
                    for left, centre, right in windows
                    if left <= start <= centre < end <= right
                ]
                assert matching_centres == [start + values[start:end].argmin()]


def test_windows_are_independent_of_batch_size():
    values = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    single_doc_windows = CartesianForest(np.array([0, 100])).nodes(values[:100], 8)
    batch_windows = CartesianForest(np.array([0, 100, 9000])).nodes(values, 8)
    assert (
        single_doc_windows.tolist() == batch_windows[:, batch_windows[0] < 100].tolist()
    )


def brute_force_duplicate_positions(rows):
    """Return each document's word positions covered by a 50-word passage with a near-duplicate in an earlier one."""
    set_sizes = []
    inverted_index = defaultdict(list)
    duplicate_positions = {}
    for doc_id, text in rows:
        words, duplicate_positions[doc_id] = words_of(text), set()
        shingle_sets = [
            make_shingles(words[start : start + 50], 5)
            for start in range(len(words) - 49)
        ]
        for start, shingles in enumerate(shingle_sets):
            overlaps = Counter(
                chain.from_iterable(inverted_index[shingle] for shingle in shingles)
            )
            if any(
                5 * overlap >= 4 * (len(shingles) + set_sizes[passage_id] - overlap)
                for passage_id, overlap in overlaps.items()
            ):
                duplicate_positions[doc_id].update(range(start, start + 50))
        for shingles in shingle_sets:
            for shingle in shingles:
                inverted_index[shingle].append(len(set_sizes))
            set_sizes.append(len(shingles))
    return duplicate_positions


def test_near_duplicates_match_brute_force(corpus, small_blocks):
    rows = []
    for doc_id in range(36):
        words = replace_random_words(
            generate_text(doc_id % 6, 110), doc_id, doc_id // 6 % 3
        ).split()
        shared_passage = " ".join(
            words[:60] + ["inserted"] * (doc_id > 24) + words[60:]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, doc_id)} {shared_passage} {generate_text(200 + doc_id, 15)}",
            )
        )
    expected = brute_force_duplicate_positions(rows)
    result = dedup_passages(corpus(rows[::-1])).collect()
    actual = {
        row.doc_id: {pos for start, end in row.spans for pos in range(start, end)}
        for row in result
    }
    assert actual == expected


def get_removed_word_positions(docs_df):
    result = dedup_passages(docs_df).collect()
    return {
        row.doc_id: {pos for start, end in row.spans for pos in range(start, end)}
        for row in result
    }


def test_many_single_edit_duplicates_match_brute_force(corpus, small_blocks):
    # The edits are synthetic. Most copies match the unedited text, but not the first copy.
    rows = [
        (doc_id, replace_random_words(generate_text(0, 60), doc_id, doc_id != 1))
        for doc_id in range(101)
    ]
    assert get_removed_word_positions(
        corpus(rows[::-1])
    ) == brute_force_duplicate_positions(rows)


def test_periodic_near_duplicates_match_brute_force(corpus, small_blocks):
    # The repetitions and edits are synthetic.
    rows = []
    for doc_id in range(60):
        period = (3, 11, 30, 43, 90)[doc_id % 5]
        periodic_text = " ".join(
            (generate_text(period, period).split() * 30)[doc_id % 7 : 80]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, doc_id % 9)} {replace_random_words(periodic_text, doc_id, 2 - doc_id % 3)}",
            )
        )
    assert get_removed_word_positions(
        corpus(rows[::-1])
    ) == brute_force_duplicate_positions(rows)


def test_handles_exact_duplicates_edge_cases_and_frequent_passage(corpus, small_blocks):
    passage = generate_text(0, 51)
    long_text = generate_text(1, 20_000)
    rows = [
        (i, f"{generate_text(10 + i, 80)}\n{passage}\n{generate_text(500 + i, 30)}")
        for i in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, long_text),
        (301, long_text),
        (302, generate_text(2, 50)),
        (302, generate_text(2, 50)),
    ]
    rows += [
        (303, generate_text(3, 49)),
        (304, generate_text(3, 49)),
        (None, long_text),
        (305, "again " * 3000),
    ]
    result = dedup_passages(corpus(rows)).collect()
    by_id = {row.doc_id: row for row in result}

    assert len(result) == len(rows)
    for row in map(by_id.get, range(1, 150)):
        [(start, end)] = row.spans
        assert 70 <= start <= 80 and 131 <= end <= 141 and passage not in row.text
        assert 0 in {match.source_id for match in row.passages}
    for doc_id in (0, 300, 303, 304, 305, 900, 901, 902, 903, 904):
        assert (by_id[doc_id].spans, by_id[doc_id].text) == (
            [],
            dict(rows)[doc_id] or "",
        )
    assert (by_id[301].passages, by_id[301].text) == ([(0, 20_000, 300)], "")
    assert {row.text for row in result if row.doc_id == 302} == {
        "",
        generate_text(2, 50),
    }
    assert {row.text for row in result if row.doc_id is None} == {"", "no id here"}


def test_detects_exact_duplicate_when_all_its_shingles_occur_earlier(corpus):
    passage = generate_text(0, 50).split()
    fragment_rows = [
        (
            pos,
            f"{generate_text(100 + pos, 60)} {' '.join(passage[pos : pos + 6])} {generate_text(200 + pos, 60)}",
        )
        for pos in range(45)
    ]
    rows = [
        *fragment_rows,
        (50, f"{' '.join(passage[3:])} {generate_text(1, 9)}"),
        (60, " ".join(passage)),
        (61, " ".join(passage)),
    ]
    removed_spans = {
        row.doc_id: row.spans
        for row in dedup_passages(corpus(rows)).collect()
        if row.spans
    }
    assert removed_spans[61] == [(0, 50)] and set(removed_spans) <= {60, 61}


def test_empty_input_returns_no_rows(corpus):
    assert dedup_passages(corpus([])).collect() == []
