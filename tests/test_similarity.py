"""Test similarity joins against brute-force all-pairs comparison. The misspelled names are synthetic."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinmart.functions.kernels import matched_characters
from kinmart.operators import similarity
from kinmart.operators.blocking import (
    BlockingScheme,
    Members,
    join_blocks,
    choose_blocking_scheme,
)
from kinmart.operators.minhash import find_near_duplicates
from kinmart.operators.rows import literal_table
from kinmart.operators.similarity import (
    find_new_similar_pairs,
    build_index_keys,
    find_similar_between,
    find_similar_pairs,
    find_within_edit_distance,
)
from kinmart.plans.identity import approx_duplicate_people
from kinmart.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_duckdb_query,
    collect_rows,
)


def generate_misspelled_names(
    seed, lengths, letters="aabcdeefghilmnooprstuvxzAB é", rate=0.16
):
    """Generate variants of one random name per length, with up to roughly as many edits as a match allows."""
    rng, names = random.Random(seed), {""}
    for length in lengths:
        base = rng.choices(letters, k=length)
        for _ in range(7):
            variant = list(base)
            for _ in range(rng.randint(0, 1 + int(length * rate))):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                    letters, k=rng.randint(0, 1)
                )
            names.add("".join(variant))
    return sorted(names)


def make_names_df(spark, names, column="name"):
    return literal_table(spark, f"{column} string", [(name,) for name in names])


def compute_expected_pairs(names, cutoff=0.88):
    return [
        (*pair, score)
        for pair, score in brute_force.score_pairs(names, names, cutoff).items()
        if pair[0] != pair[1]
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text("abc ", max_size=24), st.text("abc ", max_size=24), st.integers(0, 24))
def test_matched_characters_agrees_with_standard_library(first, second, min_matches):
    expected = brute_force.count_matching_chars(first, second)
    assert matched_characters(first, second) == expected
    assert matched_characters(first, second, min_matches) == (
        expected if expected >= min_matches else 0
    )


@pytest.mark.parametrize("cutoff", [0.88, 0.7, 0.95])
def test_finds_all_similar_pairs_across_name_lengths(spark, cutoff):
    names = generate_misspelled_names(
        1, [*range(1, 45), 60, 64, 120, 128, 260], rate=1.5 * (1 - cutoff)
    )
    assert_same_rows(
        find_similar_pairs(make_names_df(spark, names), cutoff),
        compute_expected_pairs(names, cutoff),
    )


def test_finds_pairs_at_length_and_offset_bounds(spark):
    rng, names = random.Random(2), set()
    for scale in (1, 2, 3, 5, 10):
        short_base, long_base = (
            "".join(rng.choices("abcdefghij", k=size * scale)) for size in (11, 22)
        )
        padding = "".join(rng.choices("klmnopqrstuvwxyz", k=3 * scale))
        interleaved = list(short_base)
        for i, letter in enumerate(padding):
            interleaved.insert(4 * i + 1, letter)
        names |= {
            short_base,
            padding + short_base,
            short_base + padding,
            "".join(interleaved),
            padding + long_base,
            long_base + padding.upper(),
        }
    expected = compute_expected_pairs(names)
    assert sum(score == 0.88 for _, _, score in expected) >= 30
    assert_same_rows(find_similar_pairs(make_names_df(spark, names)), expected)


@pytest.mark.parametrize("masks", similarity.MASKS_PER_NAME[1:])
def test_finds_all_pairs_with_skewed_blocks_and_finer_keys(
    spark, as_if_large, monkeypatch, masks
):
    monkeypatch.setattr(similarity, "MASKS_PER_NAME", [masks])
    names = [
        f"Modas Beatriz{a}{b}" for a in "abcdefg" for b in "abcdef"
    ] + generate_misspelled_names(3, [8, 15, 30, 50])
    assert_same_rows(
        find_similar_pairs(make_names_df(spark, names), tile_rows=4),
        compute_expected_pairs(names),
    )


@pytest.fixture(scope="module")
def words(medium):
    query = "SELECT DISTINCT unnest(regexp_extract_all(marca, '[A-Za-z]{3,12}')) FROM stg_interesses ORDER BY 1"
    return [word for (word,) in run_duckdb_query(medium, query).fetchall()]


def generate_evenly_edited_names(seed, lengths, cutoff):
    """Generate names and variants with as many evenly spaced deletions and insertions as the cutoff allows."""
    rng, names = random.Random(seed), set()
    for length in lengths:
        base = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        names.add(base)
        for deletions in (
            0,
            int(length * (1 - cutoff)),
            int(length * (2 - 2 * cutoff) / (2 - cutoff)),
        ):
            insertions = int(2 * (length - deletions) / cutoff - 2 * length + deletions)
            variant = list(base)
            for n in range(deletions):
                variant[n * length // deletions] = ""
            for n in range(insertions):
                variant[(2 * n + 1) * length // (2 * insertions)] += rng.choice(
                    "AEORISN🌸"
                )
            names.add("".join(variant))
    return names


@pytest.mark.parametrize("cutoff, few", [(0.88, 10**9), (0.88, 0), (0.7, 0), (0.95, 0)])
def test_finds_all_long_name_pairs_with_either_token_strategy(
    spark, monkeypatch, cutoff, few
):
    monkeypatch.setattr(similarity, "FEW_LONG_CHARACTERS", few)
    long_threshold = int(31 / (2 - 2 * cutoff)) + 1
    lengths = [
        long_threshold - 9,
        long_threshold - 1,
        long_threshold,
        long_threshold + 9,
        2 * long_threshold - 5,
        2 * long_threshold + 30,
    ]
    names = {
        *generate_evenly_edited_names(9, lengths, cutoff),
        *generate_misspelled_names(9, lengths, rate=1.5 * (1 - cutoff)),
    }
    names |= {
        f"{'Comercio de Roupas ' * 3}{name}"
        for name in generate_misspelled_names(
            10, [long_threshold, long_threshold], rate=0.2
        )
    }
    expected = compute_expected_pairs(names, cutoff)
    assert sum(score < cutoff + 0.01 for _, _, score in expected) > 15
    assert_same_rows(find_similar_pairs(make_names_df(spark, names), cutoff), expected)


@pytest.mark.parametrize("ending", ["", " Comercio Varejista Ltda"])
def test_long_name_key_matches_grow_subquadratically(spark, words, ending):
    def count_key_matches(num_names):
        rng = random.Random(num_names)
        names = {
            " ".join(rng.choices(words, k=60))[: rng.randint(130, 200)] + ending
            for _ in range(num_names)
        }
        names_df = make_names_df(spark, names)
        longer_keys, shorter_keys = similarity._rarest_long_keys(
            names_df, names_df, similarity._CutoffBounds(0.88)
        )
        return longer_keys.join(shorter_keys, "block").count()

    matches_1k = count_key_matches(1_000)
    matches_2k = count_key_matches(2_000)
    assert matches_2k < 2.7 * matches_1k and matches_2k < 2_000**2 / 5


def test_index_returns_exactly_the_pairs_involving_new_names(spark, either_size):
    names = generate_misspelled_names(11, [5, 9, 14, 20, 36, 40, 70, 125, 140])
    existing_names = names[::2]
    new_names = names[1::2]
    index_keys = (
        materialize(build_index_keys(make_names_df(spark, subset), masks=21))
        for subset in (new_names, existing_names)
    )
    expected = [
        pair for pair in compute_expected_pairs(names) if {*pair[:2]} & {*new_names}
    ]
    assert len(expected) < len(compute_expected_pairs(names))
    assert_same_rows(
        find_new_similar_pairs(make_names_df(spark, names), *index_keys), expected
    )


def test_long_names_from_same_vocabulary_rarely_share_blocking_keys(spark, words):
    rng = random.Random(7)
    names = {
        " ".join(rng.choices(words, k=20))[: rng.randint(40, 60)] for _ in range(4_000)
    }
    scheme = similarity._build_blocking_scheme(
        similarity._CutoffBounds(0.88), similarity.MASKS_PER_NAME[0]
    )
    longer_keys, shorter_keys = (
        key_fn(make_names_df(spark, names)) for key_fn in scheme
    )
    assert longer_keys.join(shorter_keys, "block").count() < len(names) ** 2 / 100


def make_block_keying(blocking_key):
    def make_key_fn(id_alias):
        return lambda df: df.select(
            F.col("id").alias(id_alias), blocking_key.alias("block")
        )

    return BlockingScheme(make_key_fn("a"), make_key_fn("b"))


def test_finer_blocking_scheme_is_chosen_only_for_large_blocks(spark):
    coarse, fine, finest = (
        make_block_keying(F.floor(F.col("id") / size)) for size in (1_000, 10, 1)
    )
    large_input = Members.of(spark.range(50_000))
    small_input = Members.of(spark.range(500))
    assert (
        choose_blocking_scheme(large_input, large_input, [coarse, fine, finest]) is fine
    )
    assert (
        choose_blocking_scheme(small_input, small_input, [coarse, fine, finest])
        is coarse
    )


def test_tiled_join_emits_each_pair_once(spark):
    sides = Members.of(spark.range(70)), Members.of(spark.range(65))
    pairs = join_blocks(
        *sides, make_block_keying(F.col("id") < 60), F.lit(True), tile_rows=8
    )
    assert "_row" in get_physical_plan(pairs)
    assert_same_rows(
        pairs, [(a, b) for a in range(70) for b in range(65) if (a < 60) == (b < 60)]
    )


def test_similarity_join_between_two_tables(spark):
    names = generate_misspelled_names(4, [5, 9, 13, 14, 20, 36, 40, 70])
    left_names = names[::2] + names[1:9:2]
    right_names = names[1::2]
    expected = [
        (*pair, score)
        for pair, score in brute_force.score_pairs(left_names, right_names).items()
    ]
    assert_same_rows(
        find_similar_between(
            make_names_df(spark, left_names), make_names_df(spark, right_names)
        ),
        expected,
    )


def test_join_on_edit_distance(spark):
    hosts = generate_misspelled_names(
        5, [1, 2, 3, 6, 12, 18, 18, 25], letters="abcdemoz.-1çЖ🌸A", rate=0.1
    )
    distances = [
        (a, b, brute_force.edit_distance(a, b)) for a in hosts for b in hosts[::2]
    ]
    actual = find_within_edit_distance(
        make_names_df(spark, hosts), make_names_df(spark, hosts[::2]), 2
    )
    assert_same_rows(actual, [row for row in distances if row[2] <= 2])


@pytest.mark.parametrize("cutoff", [0.3, 1.0])
def test_rejects_unsupported_cutoffs(spark, cutoff):
    with pytest.raises(ValueError, match="cut-off"):
        find_similar_pairs(make_names_df(spark, ["a"]), cutoff)


def find_overlapping_pairs(texts):
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) > 2
    }
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    return {pair: jaccard for pair, jaccard in jaccard_scores.items() if jaccard >= 0.8}


@pytest.mark.parametrize("tile_rows", [1024, 2])
def test_near_duplicates_have_exact_scores_and_high_recall(spark, tile_rows):
    texts = generate_misspelled_names(
        6, [2, 3, *range(30, 100), 2000], letters="abcdefghilmnoprstu é🌸", rate=0.04
    )
    expected = find_overlapping_pairs(texts)
    actual = collect_rows(
        find_near_duplicates(make_names_df(spark, texts, "text"), 0.8, tile_rows)
    )
    assert all(expected[a, b] == jaccard for a, b, jaccard in actual)
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected) > 300


def test_splitting_every_bucket_preserves_recall(spark):
    texts = generate_misspelled_names(
        6, range(30, 100), letters="abcdefghilmnoprstu é🌸", rate=0.04
    )
    expected = find_overlapping_pairs(texts)
    actual = collect_rows(
        find_near_duplicates(make_names_df(spark, texts, "text"), 0.8, tile_rows=1)
    )
    assert all(expected[a, b] == jaccard for a, b, jaccard in actual)
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert_same_rows(
        find_near_duplicates(make_names_df(spark, texts, "text"), 0.8), actual
    )


def test_skew_from_shared_placeholder_does_not_reduce_recall(spark):
    # The placeholder name and email local parts are synthetic.
    rng = random.Random(8)
    placeholder = "consumidor final nao identificado loja "

    def generate_profiles(count, letters):
        return {
            placeholder + "".join(rng.choices("bhkpqvwxyz0123456789", k=letters))
            for _ in range(count)
        }

    texts = {placeholder, *generate_profiles(400, 9)}
    baseline_pairs = collect_rows(
        find_near_duplicates(make_names_df(spark, sorted(texts), "text"), 0.8)
    )
    pairs_with_skew = collect_rows(
        find_near_duplicates(
            make_names_df(spark, sorted(texts | generate_profiles(20_000, 18)), "text"),
            0.8,
        )
    )
    assert len(baseline_pairs) > 380 and {
        row for row in pairs_with_skew if {*row[:2]} <= texts
    } == set(baseline_pairs)


def test_approx_duplicate_people(spark, messy):
    query = """SELECT lower(nome || ' ' || split_part(email, '@', 1)), min(id) FROM stg_clientes
        WHERE id IS NOT NULL AND nome <> '' AND email <> '' GROUP BY 1"""
    id_by_profile = dict(run_duckdb_query(messy, query).fetchall())
    expected = {
        (a, b, id_by_profile[a], id_by_profile[b], jaccard)
        for (a, b), jaccard in find_overlapping_pairs(id_by_profile).items()
    }
    actual = set(collect_rows(approx_duplicate_people(spark, messy)))
    assert actual and actual <= expected and len(expected - actual) <= 2
