import re

from pyspark.sql import functions as F

from fleetlens.llm.decontamination import decontaminate, find_contamination
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    generate_text,
    make_shingles,
)


def make_benchmark_df(spark, items):
    return (
        spark.createDataFrame(items, "item_id long, text string")
        .coalesce(1)
        .withColumn("doc_id", F.lit("extra"))
    )


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    for item_id, item_text in set(items):
        if width := min(len(tokenize(item_text)), 5):
            item_shingles = make_shingles(tokenize(item_text), width)
            for doc_id, text in set(rows):
                overlap = len(item_shingles & make_shingles(tokenize(text), width))
                if 5 * overlap >= 4 * len(item_shingles):
                    yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                        item_shingles
                    )


def test_contamination_matches_brute_force_across_item_sizes(spark, corpus):
    items = [
        (size, generate_text(size, size)) for size in (5, 6, 9, 14, 20, 36, 70, 300)
    ]
    rows = [
        (
            10 * size + edits,
            f"{generate_text(1000 + size, 40 * edits)} {replace_random_words(text, size, edits)}. {generate_text(2000 + size, 9)}",
        )
        for size, text in items
        for edits in range(4)
    ]
    item_words = generate_text(300, 300).split()
    rows += [
        (
            1,
            f"{generate_text(1, 30_000)} {generate_text(14, 14).replace(' ', ', ').replace('a', 'A')}",
        ),
        (2, generate_text(14, 12)),
    ]
    rows += [
        (3, generate_text(14, 11)),
        (4, " ".join([*item_words[150:], generate_text(4, 900), *item_words[:150]])),
        rows[0],
        *EDGE_CASE_ROWS,
    ]
    items += [
        (400, None),
        (401, "?!"),
        (None, "No id here"),
        items[2],
        (402, generate_text(9, 9)),
    ]
    result_df = find_contamination(corpus(rows), make_benchmark_df(spark, items))
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(rows, items)
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_removes_only_contaminated_rows(spark, corpus):
    item_text = generate_text(0, 20)
    clean_rows = [
        (2, generate_text(2, 100)),
        (2, generate_text(2, 100)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = corpus([(1, f"before {item_text} after"), (None, item_text), *clean_rows])
    result_df = decontaminate(docs_df, make_benchmark_df(spark, [(0, item_text)]))
    assert result_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in result_df.collect()) == sort_rows(clean_rows)


def test_short_item_matches_are_reported_but_removal_is_opt_in(spark, corpus):
    docs_df = corpus(
        [
            (1, f"{generate_text(1, 20)} in {generate_text(2, 20)}"),
            (2, "so be it"),
            (3, generate_text(3, 20)),
        ]
    )
    benchmark_df = make_benchmark_df(spark, [(0, "in"), (1, "So be it.")])
    assert sorted(
        row[:2] for row in find_contamination(docs_df, benchmark_df).collect()
    ) == [(1, 0), (2, 1)]
    assert decontaminate(docs_df, benchmark_df).count() == 3
    assert sorted(
        row.doc_id
        for row in decontaminate(docs_df, benchmark_df, shortest_item=3).collect()
    ) == [1, 3]


def test_handles_empty_inputs(spark, corpus):
    assert (
        find_contamination(
            corpus([]), make_benchmark_df(spark, [(0, generate_text(0, 20))])
        ).collect()
        == []
    )
    assert decontaminate(
        corpus(EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
