from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm.arrays import factorize_keys, stable_argsort
from fleetlens.llm.blocks import Blocks, counts_elsewhere
from fleetlens.llm.corpus import select_text_columns
from fleetlens.llm.exchange import FAN_OUT_CONF, unpack_responses, pack, unpack
from fleetlens.llm.words import build_shingles, split_words, fingerprint_substrings
from fleetlens.scratch import ScratchStorage
from tests.llm.texts import generate_text, make_shingles, words_of


@settings(max_examples=200)
@given(
    st.lists(
        st.text("aA é\n\0", max_size=12) | st.text("ab", min_size=60, max_size=70),
        max_size=6,
    )
)
def test_fingerprints_uniquely_identify_words_and_shingles(texts):
    actual = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(actual.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.keys)))
        == len(set(expected))
        == len(set(actual.keys))
    )
    keys, offsets = build_shingles(actual, 3)
    shingle_counts = [
        len(set(keys[start:end])) for start, end in zip(offsets, offsets[1:])
    ]
    assert shingle_counts == [len(make_shingles(words_of(text), 3)) for text in texts]


@settings(max_examples=100)
@given(st.text("ab", max_size=80), st.integers(1, 40))
def test_substring_fingerprints_match_only_for_equal_substrings(text, length):
    keys = fingerprint_substrings(np.frombuffer(text.encode(), np.uint8), length)
    substrings = [
        text[start : start + length] for start in range(len(text) - length + 1)
    ]
    assert (
        len(set(zip(substrings, keys, strict=True)))
        == len(set(substrings))
        == len(set(keys))
    )


def test_pack_round_trip_preserves_values_and_dtypes_across_widths():
    wide = [
        np.array([-1, 2**62, 5]),
        np.zeros(3, np.int32),
        np.array([True, False, True]),
    ]
    narrow = [np.array([7]), np.array([300], np.int32), np.array([False])]
    columns, offsets = unpack([*pack(wide, [0, 0, 2, 3]), *pack(narrow, [0, 1])])
    assert offsets.tolist() == [0, 0, 2, 3, 4]
    assert [column.dtype for column in columns] == [column.dtype for column in wide]
    assert [column.tolist() for column in columns] == [
        [*wide_col, *narrow_col] for wide_col, narrow_col in zip(wide, narrow)
    ]


NON_NEGATIVE_LONGS = st.sampled_from(
    [0, 1, 2, 2**31, 2**62, 2**62 + 1]
) | st.integers(0, 2**63 - 1)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(NON_NEGATIVE_LONGS, st.integers(0, 3), NON_NEGATIVE_LONGS),
        max_size=40,
    )
)
def test_argsort_and_factorize_match_python_reference(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert stable_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    keys, codes = factorize_keys(columns[0] - columns[2])
    assert keys.tolist() == sorted({row[0] - row[2] for row in rows})
    assert keys[codes].tolist() == [row[0] - row[2] for row in rows]


@pytest.mark.parametrize("fan_out", [512, 3])
def test_blocks_receive_global_counts_with_and_without_relays(
    spark, corpus, small_blocks, configure, fan_out
):
    configure(FAN_OUT_CONF, fan_out)
    rows = [(doc_id, f"hot {generate_text(doc_id, 400)}") for doc_id in range(40)] + [
        (99, " " * 30_000),
        (100, ""),
    ]
    blocks = Blocks.of(select_text_columns(corpus(rows)), ScratchStorage(spark, "test"))

    def get_local_counts(batch):
        keys, codes = factorize_keys(split_words(batch["text"]).keys)
        return keys, np.bincount(codes)

    def get_global_counts(batch, responses):
        keys, counts = get_local_counts(batch)
        return {
            "key": keys.view(np.int64),
            "total": counts + unpack_responses(responses)[0],
        }

    responses = blocks.aggregate(
        get_local_counts, counts_elsewhere, keys_per_byte=0.5, passes=2
    )
    actual = set(
        blocks.visit(
            responses[::-1], get_global_counts, "key long, total long"
        ).collect()
    )
    expected = Counter(word for _, text in rows for word in words_of(text))
    assert sorted(row.total for row in actual) == sorted(expected.values())


def test_visit_shuffles_only_side_inputs(spark, corpus):
    blocks = Blocks.of(
        select_text_columns(
            corpus([(doc_id, generate_text(doc_id, 99)) for doc_id in range(20)])
        ),
        ScratchStorage(spark, "test"),
        1500,
    )
    side_input_df = spark.range(0, 1, 1, 2).toDF("block")
    result_df = blocks.visit(
        [side_input_df],
        lambda rows, side_rows: {"docs": [len(rows)], "met": [len(side_rows)]},
        "docs int, met int",
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert list(map(sum, zip(*result_df.collect()))) == [20, 1]
