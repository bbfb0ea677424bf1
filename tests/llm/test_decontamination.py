"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import get_executed_plan, collect_dicts, collect_sorted_tuples
from tillhouse.llm.decontamination import find_contamination
from tillhouse.operators.frames import create_local_dataframe


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - size + 1):
            if matched_ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


def make_corpus():
    rng = random.Random(5)
    items = [
        (n, generate_text(rng, size))
        for n, size in enumerate([1, 2, 3, 5, 12, 13, 14, 40] * 2)
    ]
    repetitive_texts = [
        " ".join(rng.choices("ab", k=size)) for size in (30, 30, 400, 3_000)
    ]
    passages = [text for _, text in items]
    items += [
        (20, repetitive_texts[0]),
        (21, repetitive_texts[1]),
        (22, items[7][1]),
        items[6],
    ]
    items += [
        (None, "row that HAS"),
        (23, None),
        (24, "?!"),
        (25, "école"),
        (26, "😀😀"),
    ]

    def sample_passage():
        words = rng.choice(passages).split()
        return rng.choice([" ", ", ", "_\n"]).join(words[rng.randint(0, 1) :])

    texts = [
        " ".join(
            rng.choice([sample_passage(), generate_text(rng, 30)]) for _ in range(5)
        )
        for _ in range(60)
    ]
    passage_words = passages[5].split()
    texts += [
        " ".join(passage_words[:6]),
        " ".join(passage_words[6:]),
        *repetitive_texts[2:],
        *passages,
    ]
    texts.append(f"{generate_text(rng, 50_000)} {passages[7]}")
    return [*enumerate(texts), *EDGE_CASE_ROWS], items


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1_000])
def test_contamination_matches_brute_force(spark, shard_bytes):
    rows, items = make_corpus()
    docs = with_extra_columns(documents(spark, rows), "N_HIT", "hit_spans")
    result_rows = collect_dicts(
        find_contamination(
            docs, make_benchmark_df(spark, items), shard_bytes=shard_bytes
        )
    )
    assert len(result_rows) == len(rows)
    assert_extra_columns_preserved(result_rows)
    for row in result_rows:
        word_count, hit_positions, item_ids = expected_contamination(row["text"], items)
        span_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], row["n_hit"], span_positions) == (
            word_count,
            len(hit_positions),
            hit_positions,
        )
        assert row["item_ids"] == item_ids
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= word_count
        )


def test_five_percent_threshold_is_inclusive(spark):
    docs = documents(
        spark, [(1, "needle " + "hay " * 19), (2, "needle " + "hay " * 20)]
    )
    result_df = find_contamination(docs, make_benchmark_df(spark, [(1, "Needle")]))
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == [
        (1, True),
        (2, False),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )


def test_filter_evaluates_udf_once_without_shuffle(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = find_contamination(docs, make_benchmark_df(spark, [(1, "3")]))
    plan = get_executed_plan(result_df.filter("contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
