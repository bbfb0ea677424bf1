"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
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
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm import minhash
from tillhouse.llm.buckets import shared_buckets, build_star_edges
from tillhouse.llm.frames import compute_digest
from tillhouse.llm.jaccard import is_similar, find_similarity_components
from tillhouse.llm.linking import find_verified_components
from tillhouse.llm.near_duplicates import (
    DocumentSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillhouse.llm.shingles import CharacterShingles, WordShingles, deduplicate_shingles


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def expected_groups(rows, shingle_size):
    shingle_sets = {
        i: shingle_set(text, shingle_size) for i, (_, text) in enumerate(rows)
    }
    components = brute_force_components(shingle_sets)
    for i, (doc_id, _) in enumerate(rows):
        min_doc_id = min({rows[j][0] for j in components[i]} - {None}, default=None)
        yield doc_id, len(shingle_sets[i]), min_doc_id, doc_id == min_doc_id


def make_corpus():
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *(replace_random_words(rng, base_text, i % 7) for i in range(80)),
        *edit_chain,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(40)),
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[: len(long_text) // 2] + generate_text(rng, 15_000),
        "a b c d e f g h",
        "A  B\tc d e f g",
        "a b c d e f",
        "Two words",
        "two\nWORDS",
        "the row that has no id",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_groups_match_brute_force(spark):
    rows = make_corpus()
    docs = with_extra_columns(documents(spark, rows), "component_id", "keys", "handle")
    groups_df = find_near_duplicate_groups(docs, DocumentSimilarity(shingle_words=4))
    assert Counter(collect_sorted_tuples(groups_df)) == Counter(
        expected_groups(rows, 4)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_corpus()
    result_rows = collect_dicts(
        drop_near_duplicates(with_extra_columns(documents(spark, rows), "kept"))
    )
    expected = {
        row for row, (*_, is_kept) in zip(rows, expected_groups(rows, 5)) if is_kept
    }
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(
        expected
    )
    assert_extra_columns_preserved(result_rows, "kept")


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_finds_all_matches_in_large_bucket_with_dissimilar_centre(spark):
    rng = random.Random(2)
    shared_prefix = generate_text(rng, 20)
    base_texts = [f"{shared_prefix} {generate_text(rng, 60)}" for _ in range(40)]
    texts = [
        *base_texts,
        *(replace_random_words(rng, text, 1) for text in base_texts[1:15]),
        *(replace_random_words(rng, base_texts[20], 1) for _ in range(30)),
    ]
    docs = documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "handle")
    single_bucket_df = docs.selectExpr(
        "-1 AS bucket", "handle", "0L AS centre", "false AS is_copy"
    )
    result_df = find_verified_components(
        single_bucket_df, docs, WordShingles(4), 0.8, block_bytes=6_000
    )

    components = brute_force_components(
        {compute_digest(t.encode()): shingle_set(t, 4) for t in texts}
    )
    root_by_duplicate = {
        key: min(members) for key, members in components.items() if key > min(members)
    }
    assert dict(collect_sorted_tuples(result_df)) == root_by_duplicate


def test_emits_rows_only_for_shared_buckets_and_exact_duplicates(spark):
    def compute_bucket_keys(batch):
        handles = batch["id"].to_numpy() % 2_990 + 1
        skewed_keys = np.where(handles % 3 == 0, 2**62, -handles << 20)
        yield handles, np.column_stack(
            [skewed_keys, -(handles // 2 + 2), handles << 40]
        )

    buckets_df = shared_buckets(
        spark.range(3_000).repartition(5), compute_bucket_keys, 9_000
    )
    assert set(collect_sorted_tuples(buckets_df, "bucket", "handle", "is_copy")) == {
        *((2**62, handle, False) for handle in range(3, 2_991, 3)),
        *((-(handle // 2 + 2), handle, False) for handle in range(2, 2_990)),
        *((handle, handle, True) for handle in range(1, 11)),
    }
    assert buckets_df.filter(f"bucket = {2**62} AND centre IS NOT NULL").count() < 50
    assert set(collect_sorted_tuples(build_star_edges(buckets_df))) == {
        *((handle, 3) for handle in range(3, 2_991, 3)),
        *((handle, handle // 2 * 2) for handle in range(2, 2_990)),
    }


@pytest.mark.parametrize("size", [5, 40, 1_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    num_pairs = 2_000
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, size), dtype=np.uint64
    )
    full_signatures, subset_signatures = (
        minhash.compute_signatures(
            elements[:, :count].ravel(), np.arange(num_pairs + 1) * count, 160
        )
        for count in (size, size * 4 // 5)
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        (
            minhash.compute_band_keys(full_signatures, 32)
            == minhash.compute_band_keys(subset_signatures, 32)
        )
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("seed", range(5))
def test_block_components_match_brute_force(seed):
    rng = random.Random(seed)
    sets = [set(rng.sample(range(16), rng.randint(0, 12))) for _ in range(150)]
    components = brute_force_components(dict(enumerate(sets)))
    actual = find_similarity_components(
        [np.array(sorted(elements), np.uint64) for elements in sets], Fraction(4, 5)
    )
    assert actual == [min(components[i]) for i in range(len(sets))]


def test_similarity_threshold_is_inclusive():
    assert is_similar(np.arange(80), np.arange(100), Fraction(4, 5))
    assert not is_similar(np.arange(79), np.arange(100), Fraction(4, 5))


def test_shingle_codes_are_exact_for_large_alphabets():
    text = (
        "".join(map(chr, random.Random(3).choices(range(0x4E00, 0x9000), k=5_000))) * 2
    )
    _, offsets = deduplicate_shingles(
        *CharacterShingles(7).codes(pa.array([text, "ab"]))
    )
    assert np.diff(offsets).tolist() == [5_000, 1]
