import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import repeats, suffix_sort
from fleetlens.llm.blocks import BLOCK_BYTES_CONF, Blocks
from fleetlens.llm.corpus import select_text_columns
from fleetlens.llm.repeats import remove_repeats
from fleetlens.scratch import ScratchStorage
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
)


def brute_force_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[text[pos : pos + min_length]] > 1:
                repeat_mask[pos : pos + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(docs_df, rows, min_length):
    result = remove_repeats(docs_df, min_length).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, min_length))


def test_long_repeats_match_brute_force(corpus, configure):
    configure(BLOCK_BYTES_CONF, 24_000)
    passage = "".join(random.Random(0).choices("abcdefgh ", k=600))
    rows = [
        (i, replace_random_words(generate_text(i % 3, 400), i, i % 7))
        for i in range(20)
    ]
    rows += [
        (100 + i, f"{generate_text(100 + i, i)}{passage}{generate_text(200 + i, 9)}")
        for i in range(40)
    ]
    rows += [
        (300 + size, f"<{passage[::-1][:size]}>")
        for size in (150, 197, 198, 199, 200, 201)
    ]
    rows += [
        (600, passage[:120]),
        (601, passage[120:240]),
        (602, "é" * 101),
        (603, "z" * 200),
        (604, "tick " * 9000),
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (605, generate_text(5, 150_000)),
        (606, generate_text(6, 50)),
        (606, generate_text(6, 50)),
        (607, "\0" * 300),
    ]
    assert_matches_brute_force(corpus(rows), rows, 200)


@pytest.mark.parametrize("length", [3, 14])
def test_short_repeats_over_small_alphabet_match_brute_force(corpus, configure, length):
    configure(BLOCK_BYTES_CONF, 1500)
    rng = random.Random(length)
    alphabet = "ab" if length > 3 else "abcdefghijklmnopq"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(0, 300))))
        for doc_id in range(50)
    ]
    unique_text = "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(30_000))
    rows += [(50, "a" * 2500 + "b"), (51, unique_text * (length > 3))]
    assert_matches_brute_force(corpus(rows), rows, length)


def test_detects_minimum_length_repeats_at_any_block_offset(corpus):
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefghijklmnop", k=70_000))
    excerpts = [
        (start, f"<{text[start : start + 200]}>")
        for start in range(1, len(text) - 200, 201)
    ]
    assert_matches_brute_force(
        corpus([(0, text), *excerpts]), [(0, text), *excerpts], 200
    )


def test_suffix_ranks_match_lexicographic_order_across_blocks(
    spark, corpus, monkeypatch
):
    original_rank_samples = suffix_sort._SuffixSorter.rank_samples
    levels = []
    length = 20
    rng = random.Random(0)

    def capture_top_level(sorter, df, depth):
        ranked_df = original_rank_samples(sorter, df, depth)
        levels.extend(
            []
            if depth
            else (
                suffix_sort._Level.of(bytes(row.payload)) for row in ranked_df.collect()
            )
        )
        return ranked_df

    monkeypatch.setattr(suffix_sort._SuffixSorter, "rank_samples", capture_top_level)
    texts = [
        "".join(rng.choices("abé", [9, 3, 1], k=rng.randint(0, 400))) for _ in range(40)
    ]
    blocks = Blocks.of(
        select_text_columns(corpus(list(enumerate(texts)))),
        ScratchStorage(spark, "test"),
        1500,
    )
    suffix_sort.find_repeats(
        blocks, length, 10**6, lambda rows, _: {"doc_id": rows["doc_id"]}, "doc_id long"
    )

    substrings, merge_keys = [], []
    for level in levels:
        starts = np.array(
            [
                match.start()
                for match in re.finditer(b"(?=[^\xff]{%d})" % length, level.text)
            ],
            np.int64,
        )
        substrings += [level.text[start : start + length].tobytes() for start in starts]
        merge_keys.append(suffix_sort._build_merge_keys(level, 0, starts))
    [ranks] = suffix_sort._ranks(None, *map(np.concatenate, zip(*merge_keys)))
    expected = sorted(
        text[pos : pos + length]
        for text in map(str.encode, texts)
        for pos in range(len(text) - length + 1)
    )
    assert len(levels) > 4 and [substrings[i] for i in np.argsort(ranks)] == expected


@pytest.mark.parametrize("rows", [[], [(1, "nothing here repeats")]])
def test_handles_empty_input_and_text_without_repeats(corpus, rows):
    assert_matches_brute_force(corpus(rows), rows, 9)


def test_shared_passage_is_deduplicated_before_suffix_sort(corpus, monkeypatch):
    input_sizes = []
    original_find_repeats = repeats.find_repeats
    monkeypatch.setattr(
        repeats,
        "find_repeats",
        lambda blocks, *args: input_sizes.append(blocks.size)
        or original_find_repeats(blocks, *args),
    )
    rng = random.Random(2)
    passage = rng.randbytes(2500).hex()
    rows = [
        (doc_id, f"{rng.randbytes(150).hex()}{passage}{rng.randbytes(150).hex()}")
        for doc_id in range(20)
    ]
    assert_matches_brute_force(corpus(rows), rows, 200)
    assert 0 < input_sizes[0] < 5 * len(passage)
