"""Tests for building a prefix trie from conversations. All chat turns are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from kinmart.llm import prefix_trie as peeling
from kinmart.llm.prefix_trie import build_prefix_trie
from kinmart.llm.reports import corpus_table, shared_prefixes
from kinmart.operators.rows import literal_table
from tests.llm import brute_force
from tests.llm.support import random_text, read_test_columns, add_colliding_columns
from tests.support import assert_same_rows, collect_rows


def make_turns_df(spark, rows):
    return literal_table(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def conversations_to_df(spark, conversations):
    return make_turns_df(
        spark,
        [
            (c, n, *turn)
            for c, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
    )


def ids(spark, values):
    return literal_table(spark, "conv_id long", [(value,) for value in values])


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "hello there")
    short_reply = ("bot", "hi")
    long_reply = ("bot", "how are you")
    trie = build_prefix_trie(
        conversations_to_df(
            spark,
            {
                7: [hello, long_reply],
                5: [hello, long_reply],
                9: [hello],
                3: [hello, short_reply],
                1: [short_reply],
            },
        )
    )
    expected = [
        (1, 0, None, 5, 2, 3, 9, 0),
        (1, 1, 1, 1, 0, 1, 0, 1),
        (3, 1, 1, 4, 2, 2, 9, 2),
    ]
    assert_same_rows(
        trie.nodes.drop("ending"),
        [*expected, (3, 2, 3, 1, 0, 1, 0, 1), (5, 2, 3, 2, 0, 1, 3, 3)],
    )
    terminal_nodes = (
        trie.ends.toDF("member", "ending")
        .join(trie.nodes, "ending")
        .select("member", "conv_id", "depth")
    )
    assert_same_rows(
        terminal_nodes, [(7, 5, 2), (5, 5, 2), (9, 3, 1), (3, 3, 2), (1, 1, 1)]
    )


@pytest.mark.parametrize("group_paths, page_turns", [(1, 100), (20, 3), (10_000, 2)])
def test_trie_is_independent_of_shuffle_count_and_page_size(
    spark, group_paths, page_turns
):
    rng = random.Random(1)
    turn_pool = [("user", "a"), ("user", "b c"), ("bot", "a")]
    conversations = {
        rng.randrange(-(10**5), 10**5): rng.choices(turn_pool, k=rng.randrange(7))
        for _ in range(600)
    }
    trie = build_prefix_trie(
        conversations_to_df(spark, conversations),
        ids(spark, conversations),
        group_paths,
        page_turns,
    )
    assert_same_rows(
        trie.with_end_digests().drop("words", "ending"),
        brute_force.build_trie_nodes(conversations),
    )


def test_hot_prefixes_and_duplicates_do_not_cause_task_skew(
    spark, as_if_large, monkeypatch
):
    prompt = [("system", f"rule {n}") for n in range(30)]
    max_subtree_sizes = []
    original_peeled_to = peeling._peeled_to
    conversations = {
        n: [*prompt, ("user", f"question {n}")] for n in range(0, 9_000, 9)
    }
    conversations |= {
        n: [prompt[0], ("user", f"question {n}")] for n in range(1, 9_000, 9)
    }
    conversations |= {
        n: [("user", "ping"), ("bot", "pong")] for n in range(2, 9_000, 9)
    }

    def record_max_subtree_size(pending, target_depth):
        subtrees = (
            pending.where(F.col("depth") > target_depth)
            .groupBy(F.substring("path", 1, 20 * (target_depth + 1)))
            .count()
        )
        max_subtree_sizes.append(
            (target_depth, subtrees.agg(F.max("count")).first()[0])
        )
        return original_peeled_to(pending, target_depth)

    monkeypatch.setattr(peeling, "_peeled_to", record_max_subtree_size)
    assert_same_rows(
        shared_prefixes(conversations_to_df(spark, conversations)),
        brute_force.build_trie_nodes(conversations),
    )
    assert max_subtree_sizes == [(31, 1), (2, 1), (1, 1)]


def test_handles_long_conversations_and_texts(spark):
    turns = [("user", f"turn {n % 5}") for n in range(20_000)]
    conversations = {
        1: turns,
        2: [*turns[:9_000], ("bot", random_text(1, 200_000))],
        3: turns[:8_192],
        4: turns,
    }
    conversations[5] = conversations[2]
    assert_same_rows(
        shared_prefixes(conversations_to_df(spark, conversations)),
        brute_force.build_trie_nodes(conversations),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 5, "a", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", "b"),
        (2, 1, "a", "b"),
    ]
    rows += [
        (3, 0, "ab", ""),
        (4, 0, "a", "b"),
        (5, 0, "", "1:a:b"),
        (None, 0, "a", "b"),
    ]
    empty, turn = ("", ""), ("a", "b")
    expected = {
        1: [empty, turn],
        2: [empty, turn, turn],
        3: [("ab", "")],
        4: [turn],
        5: [("", "1:a:b")],
        0: [],
    }
    turns = add_colliding_columns(
        make_turns_df(spark, rows), "path", "depth", "code", "ending", "n_convs"
    )
    assert_same_rows(
        shared_prefixes(turns, ids(spark, [0, 0, 1, None])),
        brute_force.build_trie_nodes(expected),
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 3, "user", "y"),
        (2, 3, "user", "x"),
    ]
    assert_same_rows(
        build_prefix_trie(make_turns_df(spark, rows)).nodes.select("depth", "n_convs"),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_handles_empty_input(spark):
    assert collect_rows(shared_prefixes(make_turns_df(spark, []))) == []
    assert_same_rows(
        shared_prefixes(make_turns_df(spark, []), ids(spark, [4])),
        brute_force.build_trie_nodes({4: []}),
    )


def test_report_matches_brute_force(spark, medium):
    conversations = {}
    for conv_id, _, role, text in sorted(
        read_test_columns(medium, "conversations", "conv_id", "turn", "role", "text")
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    result = shared_prefixes(corpus_table(spark, medium, "conversations"))
    assert_same_rows(result, brute_force.build_trie_nodes(conversations))


def test_conversations_can_be_reconstructed_from_nodes(spark, either_size):
    rng = random.Random(2)
    turn_pool = [
        ("user", "a"),
        ("bot", None),
        (None, "é b"),
        ("bot", random_text(1, 5_000)),
    ]
    conversations = {
        c: rng.choices(turn_pool, k=rng.randrange(6)) for c in range(60)
    } | {60: turn_pool[:3] * 40}
    turns = add_colliding_columns(
        conversations_to_df(spark, conversations | {None: turn_pool}),
        "depth",
        "before",
        "code",
    )
    trie = build_prefix_trie(turns, ids(spark, conversations))
    nodes = {(row.conv_id, row.depth): row for row in trie.with_turns(turns).collect()}
    terminal_nodes = {bytes(row.ending): row for row in nodes.values() if row.ending}

    def reconstruct_turns(node):
        return (
            [
                *reconstruct_turns(nodes[node.parent_conv_id, node.depth - 1]),
                (node.role, node.text),
            ]
            if node.depth
            else []
        )

    expected = {
        c: [(role or "", text or "") for role, text in conv_turns]
        for c, conv_turns in conversations.items()
    }
    assert {
        c: reconstruct_turns(terminal_nodes[terminal_key])
        for c, terminal_key in collect_rows(trie.ends)
    } == expected
    assert len(nodes) == len(
        {
            tuple(conv_turns[:depth])
            for conv_turns in expected.values()
            for depth in range(len(conv_turns) + 1)
        }
    )


def test_tied_turns_join_to_nodes_with_matching_word_counts(spark):
    turns = make_turns_df(
        spark, [(1, None, "user", "a " * n_words) for n_words in (1, 2, 2, 3, 4)]
    )
    nodes = collect_rows(
        build_prefix_trie(turns).with_turns(turns).select("words", "text")
    )
    assert_same_rows(
        nodes, [(0, None), *((n_words, "a " * n_words) for n_words in (1, 2, 2, 3, 4))]
    )
