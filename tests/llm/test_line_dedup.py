"""Test line deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    brute_force_components,
    generate_text,
    replace_random_words,
    with_extra_columns,
)
from tests.support import collect_dicts
from tillhouse.llm.line_dedup import LineSimilarity, drop_repeated_lines

WHITESPACE = " \t\n\x0b\x0c\r"


def shingle_set(line):
    normalized = line.strip(WHITESPACE).lower()
    return {normalized[i : i + 7] for i in range(max(len(normalized) - 7, 0) + 1)}


def expected_texts(rows):
    shingle_sets = {
        (doc_id is None, doc_id or 0, text, position): shingle_set(line)
        for doc_id, text in rows
        for position, line in enumerate((text or "").split("\n"))
        if line.strip(WHITESPACE)
    }
    duplicate_keys = {
        key
        for key, component in brute_force_components(shingle_sets).items()
        if key != min(component)
    }
    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        removed_positions = tuple(
            i for i in lines if (doc_id is None, doc_id or 0, text, i) in duplicate_keys
        )
        deduplicated_text = "\n".join(
            line for i, line in lines.items() if i not in removed_positions
        )
        yield doc_id, None if text is None else deduplicated_text, removed_positions


def make_corpus():
    rng = random.Random(4)
    common_lines = [
        generate_text(rng, num_words) for num_words in (1, 3, 12, 25, 40, 60)
    ]
    long_line = generate_text(rng, 20_000)

    def generate_line():
        base_line = rng.choice(common_lines)
        random_line = generate_text(rng, rng.randint(1, 30))
        near_duplicate = replace_random_words(
            rng, base_line, min(rng.randint(1, 4), base_line.count(" "))
        )
        return rng.choice(
            [
                base_line,
                f"  {base_line.title()}\r",
                near_duplicate,
                near_duplicate,
                random_line,
                random_line,
                "",
                " ",
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(90)
    ]
    texts += [
        long_line,
        f"kept above\n{replace_random_words(rng, long_line, 200)}\nkept below\n",
        "echo\n" * 500,
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, f"{common_lines[2]}\nonly the nameless row has this"),
    ]


@pytest.mark.parametrize("block_bytes", [LineSimilarity.block_bytes, 3_000])
def test_keeps_first_line_of_each_component(spark, block_bytes):
    rows = make_corpus()
    docs = with_extra_columns(
        documents(spark, rows), "lines", "removed", "Removed_Lines"
    )
    result_rows = collect_dicts(
        drop_repeated_lines(docs, LineSimilarity(block_bytes=block_bytes))
    )
    actual = Counter(
        (row["doc_id"], row["text"], tuple(row["removed_lines"])) for row in result_rows
    )
    assert actual == Counter(expected_texts(rows))
    assert_extra_columns_preserved(result_rows, "lines", "removed")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n \n")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    result_rows = drop_repeated_lines(documents(spark, rows)).collect()
    assert sorted(map(tuple, result_rows)) == [(*row, []) for row in rows]
