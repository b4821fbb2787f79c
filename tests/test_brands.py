"""Test the brand jobs against brute-force pairwise matching and sequential alias assignment. The brands are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from kinmart.operators.rows import literal_table
from kinmart.plans import brands, marketing, mart_sql
from kinmart.plans.aliases import (
    ALIAS_LOG,
    ALIASES,
    KEY_INDEX,
    maintain_brand_aliases,
    update_aliases,
)
from kinmart.sources.default_spellings import SPELLINGS_SCHEMA
from kinmart.sources.mart import Mart
from kinmart.sources.schemas import INTERESTS
from tests import brute_force
from tests.brute_force import clean_text
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    make_staging,
    stopping_after,
    table,
)


@pytest.fixture(scope="module")
def interests(messy):
    return run_duckdb_query(
        messy, "SELECT id, origem, criado, marca FROM stg_interesses"
    ).fetchall()


@pytest.fixture(scope="module")
def seen(interests):
    return brute_force.get_first_seen_times(
        (brand, timestamp) for _, _, timestamp, brand in interests
    )


@pytest.fixture(scope="module")
def aliases(seen):
    return brute_force.build_aliases(seen)


@pytest.fixture(scope="module")
def caseless_counts(interests):
    return Counter(
        clean_text(brand).upper() for *_, brand in interests if clean_text(brand or "")
    )


def resolve_brand(spelling, aliases):
    return (
        None
        if spelling is None
        else aliases.get(clean_text(spelling), clean_text(spelling))
    )


def make_interest_staging(spark, spellings):
    rows = [
        {"marca": brand, "criado": at("2020-01-01") + timedelta(days)}
        for days, brand in enumerate(spellings)
    ]
    return make_staging(spark, stg_interesses=rows)


def test_canonical_spelling_precedence(spark):
    mutual_matches = {"Zolla": "Zola", "Zola": "Zola"}
    match_already_aliased = {
        "Brimavelo": "Brimavello",
        "Brimavello": "Brimavello",
        "Brimavel": "Brimavel",
    }
    one_hop = {
        "Tandurisu": "Tanduriso",
        "Tanduriso": "Tandurisso",
        "Tandurisso": "Tandurisso",
    }
    unmatched = {
        "Vexa": "Vexa",
        "VEXA": "VEXA",
        "Loja 1": "Loja",
        "123": "",
        None: None,
    }
    expected = mutual_matches | match_already_aliased | one_hop | unmatched
    result_df = brands.unify_brands(spark, make_interest_staging(spark, expected))
    assert dict(collect_rows(result_df.select("marca_raw", "marca"))) == expected


def test_assigns_aliases_across_long_match_chain(spark):
    spellings = ["a" * length for length in range(60, 8, -1)]
    expected = brute_force.build_aliases(
        {
            name: at("2020-01-01") + timedelta(days)
            for days, name in enumerate(spellings)
        }
    )
    result_df = (
        brands.brand_aliases(spark, make_interest_staging(spark, spellings))
        .select("name", "alias")
        .dropna()
    )
    assert len(expected) == len(spellings) // 2
    assert dict(collect_rows(result_df)) == expected


def test_similar_names(spark, messy, seen):
    best_matches = brute_force.find_best_matches(seen)
    pairs = [
        (a, b, score, best_matches[a] == b)
        for (a, b), score in brute_force.score_pairs(seen, seen).items()
        if a != b
    ]
    assert_same_rows(brands.similar_names(spark, messy), pairs)
    assert_same_rows(
        brands.best_name_match(spark, messy), [pair[:3] for pair in pairs if pair[3]]
    )


def test_brand_aliases(spark, messy, seen, aliases):
    best_matches = brute_force.find_best_matches(seen)
    expected = [
        (name, timestamp, best_matches.get(name), aliases.get(name))
        for name, timestamp in seen.items()
    ]
    assert_same_rows(brands.brand_aliases(spark, messy), expected)


def test_alias_chains(spark, messy, seen, aliases):
    def resolve_chain(name, hops=0):
        return (
            resolve_chain(aliases[name], hops + 1) if name in aliases else (name, hops)
        )

    assert_same_rows(
        brands.resolve_alias_chains(spark, messy),
        [(name, *resolve_chain(name)) for name in seen],
    )


def test_unify_brands(spark, messy, as_if_large, interests, aliases):
    assert_same_rows(
        brands.unify_brands(spark, messy),
        [(*row, resolve_brand(row[-1], aliases)) for row in interests],
    )


def test_unify_store_names(spark, messy):
    receipts = run_duckdb_query(
        messy, "SELECT transacaoid, data, loja FROM stg_transacoes"
    ).fetchall()
    aliases = brute_force.build_aliases(
        brute_force.get_first_seen_times(
            (store, timestamp) for _, timestamp, store in receipts
        )
    )
    assert_same_rows(
        brands.unify_store_names(spark, messy),
        [(*row, resolve_brand(row[-1], aliases)) for row in receipts],
    )


def test_brand_clusters(spark, messy, caseless_counts):
    counts = caseless_counts
    components = brute_force.find_connected_components(
        counts, brute_force.score_pairs(counts, counts)
    )
    expected = [
        (
            name,
            counts[name],
            min(component, key=lambda member: (-counts[member], member)),
            len(component),
        )
        for name, component in components.items()
    ]
    assert_same_rows(brands.brand_clusters(spark, messy), expected)


def test_match_brands_to_chains(spark, messy, caseless_counts):
    chains = run_duckdb_query(
        messy,
        "SELECT DISTINCT rede FROM d_contratos WHERE rede IS NOT NULL ORDER BY rede",
    ).fetchall()
    chains_by_key = {
        clean_text(chain).upper(): chain for (chain,) in chains if clean_text(chain)
    }
    scores = brute_force.score_pairs(caseless_counts, chains_by_key)
    best_matches = {
        name: (chain, score)
        for score, chain, name in sorted(
            (s, chains_by_key[key], n) for (n, key), s in scores.items()
        )
    }
    expected = [
        (name, count, *best_matches.get(name, (None, None)))
        for name, count in caseless_counts.items()
    ]
    assert_same_rows(brands.match_brands_to_chains(spark, messy), expected)


def test_brand_audience(spark, messy, aliases):
    query = f"""{mart_sql.mart_ctes()}
        SELECT marca, genero, faixa_etaria, userid, telefone FROM d_interesses JOIN d_clientes USING (userid)"""
    audiences = defaultdict(dict)
    for brand, gender, age_band, userid, phone in run_duckdb_query(
        messy, query
    ).fetchall():
        audiences[resolve_brand(brand, aliases), gender, age_band][userid] = (
            phone is not None
        )
    expected = [
        (*group_key, len(users), sum(users.values()))
        for group_key, users in audiences.items()
        if group_key[0]
    ]
    assert_same_rows(marketing.brand_audience(spark, messy), expected)


def test_transliteration(spark):
    expected = [
        ("Жарима Café", "Zharima Cafe", "Zharima Cafe", 1),
        ("ゾル", "zoru", "zoru", 1),
        ("シャープ", "shapu", "shapu", 1),
        ("サッポロ", "sapporo", "sapporo", 1),
        ("टाटा", "tata", "tata", 1),
        ("ουζο", "ouzo", "ouzo", 1),
        ("Łódź 기아", "Lodz gia", "Lodz gia", 1),
        ("店", "U5E97", "ULEPN", 1),
        ("小米 Store", "U5C0F U7C73 Store", "ULCGF UNCNJ Store", 1),
        ("华为 Store", "U534E U4E3A Store", "ULJKE UKEJA Store", 1),
        ("Θάλα", "Thala", "Thala", 1),
        ("Œil & Maß 2", "OEil & Mass 2", "OEil Mass", 1),
        ("Zola 🛍", "Zola Shopping Bags", "Zola", 1),
        ("🛍", "Shopping Bags", "Shopping Bags", 1),
        ("Plain", "Plain", "Plain", 2),
        ("", "", "", 1),
    ]
    source = make_interest_staging(
        spark, [None, "Plain", *(brand for brand, *_ in expected)]
    )
    assert_same_rows(brands.transliterate_brand_names(spark, source), expected)


def test_custom_transliteration_table_uses_longest_match(spark):
    mappings = [
        ("店", "dian", None),
        ("行", "xing", None),
        ("银行", "yinhang", None),
        ("行店", "overlapping", None),
    ]
    mappings_df = literal_table(spark, SPELLINGS_SCHEMA, mappings)
    result_df = brands.transliterate_brand_names(
        spark, make_interest_staging(spark, ["店", "银行店 行"]), mappings_df
    )
    assert_same_rows(result_df.select("name"), [("dian",), ("yinhangdian xing",)])


@pytest.mark.parametrize(
    "job",
    [brands.unify_brands, brands.brand_clusters, brands.transliterate_brand_names],
)
def test_empty_input(spark, empty, job):
    assert collect_rows(job(spark, empty)) == []


def test_incremental_alias_updates_match_full_recompute(
    spark, messy, interests, tmp_path
):
    cutoff_dates, expected, previous_states = (
        [date(2019, 1, 1), date(2019, 1, 1), date(2024, 1, 1)],
        [],
        {},
    )
    for run_no, cutoff_date in enumerate([*cutoff_dates, date.max], 1):
        first_seen = brute_force.get_first_seen_times(
            (brand, timestamp)
            for _, _, timestamp, brand in interests
            if (timestamp or datetime.min).date() < cutoff_date
        )
        best_matches, aliases = brute_force.find_best_matches(
            first_seen
        ), brute_force.build_aliases(first_seen)
        current_states = {
            name: (timestamp, best_matches.get(name), aliases.get(name))
            for name, timestamp in first_seen.items()
        }
        for name, state in current_states.items() - previous_states.items():
            change_type, previous_alias = (
                ("changed", previous_states[name][2])
                if name in previous_states
                else ("added", None)
            )
            expected.append((run_no, name, change_type, *state, previous_alias))
        previous_states = current_states
    assert any(row[2] == "changed" and row[-1] for row in expected)
    assert_same_rows(
        maintain_brand_aliases(spark, messy, tmp_path, cutoff_dates), expected
    )
    stored_df = Mart(spark, tmp_path).table(ALIASES).read().drop("score")
    assert_same_rows(
        stored_df, [(name, *state) for name, state in previous_states.items()]
    )


def test_alias_update_recovers_from_crashes_and_is_idempotent(spark, tmp_path):
    def run_update(run_no, *rows, **options):
        update_aliases(
            mart,
            table(
                spark,
                INTERESTS,
                [{"marca": brand, "criado": timestamp} for brand, timestamp in rows],
            ),
            run_no,
            **options,
        )

    mart = Mart(spark, tmp_path)
    created_at = at("2024-01-01")
    run_update(1, ("Zola", None), ("Zolla", None))
    for table_name in (KEY_INDEX, ALIAS_LOG):
        with stopping_after(table_name):
            run_update(2, ("Zolla", created_at), ("Bravolta", created_at))
    for run_no in (2, 2, 1):
        run_update(run_no, ("Zolla", created_at), ("Bravolta", created_at))
    expected = [
        (1, "Zola", "added", None, "Zolla", "Zolla", None),
        (1, "Zolla", "added", None, "Zola", None, None),
        (2, "Zola", "changed", None, "Zolla", None, "Zolla"),
        (2, "Zolla", "changed", created_at, "Zola", "Zola", None),
        (2, "Bravolta", "added", created_at, None, None, None),
    ]
    assert_same_rows(mart.table(ALIAS_LOG).read(), expected)
    with pytest.raises(ValueError, match="cut-off of 0.88"):
        run_update(3, cutoff=0.9)
