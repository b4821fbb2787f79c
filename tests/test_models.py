"""Test that model inputs match their specification and that the models perform well on held-out data.

The names and contact details in the small test cases are synthetic.
"""

import hashlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinmart.models import recommendations
from kinmart.models.buyers import customer_segments, predict_returning_buyers
from kinmart.models.gender import learn_gender_from_name
from kinmart.models.matching import learn_record_match
from kinmart.models.recommendations import recommend, recommend_brands
from kinmart.models.training import feature_vector, with_predicted_probability
from kinmart.operators.rows import literal_table
from kinmart.plans.marketing_sql import PURCHASES
from kinmart.plans.mart_sql import NEWEST_FIRST
from tests.brute_force import area_under_roc, clean_text
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    make_staging,
)


def test_held_out_labels_are_excluded_from_training(spark):
    rows = [(x, x > 0, False) for x in (-2, -1, 1, 2)] + [
        (x, x < 0, True) for x in (-2, 2) * 20
    ]
    input_df = literal_table(spark, "x int, outcome boolean, held_out boolean", rows)
    examples = input_df.select("*", feature_vector(F.col("x")))
    assert all(
        (p > 0.5) == (x > 0)
        for x, _, _, p in collect_rows(
            with_predicted_probability(examples, F.col("outcome"), "p")
        )
    )
    for outcome in (True, False):
        assert {
            p
            for *_, p in collect_rows(
                with_predicted_probability(examples, F.lit(outcome), "p")
            )
        } == {float(outcome)}


def test_gender_from_name(spark, medium):
    query = """
        SELECT lower(regexp_extract(trim(nome, ' '), '^[^ -]*')) AS name,
               CASE sign(count(*) FILTER (genero = 'FEMININO') - count(*) FILTER (genero = 'MASCULINO'))
                    WHEN 1 THEN 'FEMININO' WHEN -1 THEN 'MASCULINO' END,
               sha256(name) < '3'
        FROM stg_clientes WHERE name <> '' GROUP BY name"""
    result = collect_rows(learn_gender_from_name(spark, medium))
    assert_same_rows(
        [row[:3] for row in result], run_duckdb_query(medium, query).fetchall()
    )
    correct = [
        label == predicted
        for _, label, held_out, _, predicted in result
        if held_out and label
    ]
    assert len(correct) >= 100 and np.mean(correct) >= 0.8


def test_gender_from_name_edge_cases(spark):
    name_genders = [
        (" ZULMIRA-Lu x", "FEMININO"),
        ("zulmira", "F"),
        ("Érico", "MASCULINO"),
        ("Dani", "FEMININO"),
    ]
    name_genders += [
        ("Dani", "MASCULINO"),
        ("-x", "FEMININO"),
        ("  ", "FEMININO"),
        (None, "FEMININO"),
        ("Belmira", None),
    ]
    source = make_staging(
        spark,
        stg_clientes=[
            {"nome": name, "genero": gender} for name, gender in name_genders
        ],
    )
    result = learn_gender_from_name(spark, source)
    expected_labels = {
        "zulmira": "FEMININO",
        "érico": "MASCULINO",
        "dani": None,
        "belmira": None,
    }
    assert dict(collect_rows(result.select("first_name", "label"))) == expected_labels
    assert collect_rows(result.where("first_name = 'belmira'").select("predicted")) == [
        ("FEMININO",)
    ]


def test_record_match_ignores_blank_and_placeholder_contacts(spark, either_size):
    records = [
        {"id": f"A{n:02d}", "email": "fifty", "telefone": "fifty"} for n in range(50)
    ]
    records += [
        {"id": f"B{n}", "email": " ", "telefone": "fifty-one"} for n in range(51)
    ]
    records += [
        {"id": "C", "email": "", "telefone": " "},
        {"id": "D", "email": "", "telefone": " "},
    ]
    records += [
        {"id": None, "email": "fifty"},
        {"id": "C", "email": "fifty"},
        {"id": "E", "email": "fifty-one"},
    ]
    pairs = learn_record_match(spark, make_staging(spark, stg_clientes=records)).select(
        "id_a", "id_b", "p_match"
    )
    assert_same_rows(
        pairs, [(f"A{a:02d}", f"A{b:02d}", 0.5) for b in range(50) for a in range(b)]
    )


def test_buyer_models_at_date_boundaries(spark):
    purchase_dates = {
        "back": ["2024-06-30 23:59:59.999999", "2024-07-01"],
        "too late": ["2020-01-01", "2025-01-01"],
        "too new": ["2024-07-01"],
        "too old": ["2016-12-31"],
    }
    receipts = [
        {"transacaoid": buyer + day, "id": buyer, "data": at(day)}
        for buyer in purchase_dates
        for day in purchase_dates[buyer]
    ] * 2
    source = make_staging(
        spark,
        stg_transacoes=receipts,
        userid_registry=[{"id": buyer, "userid": buyer} for buyer in purchase_dates],
    )
    outcomes = predict_returning_buyers(spark, source).select("userid", "returned")
    assert_same_rows(outcomes, [("back", True), ("too late", False)])
    segment_rows = collect_rows(customer_segments(spark, source))
    assert {row[:4] for row in segment_rows} == {
        ("back", 184, 2, 0.0),
        ("too late", 0, 2, 0.0),
        ("too new", 184, 1, 0.0),
    }
    assert {row[4] for row in segment_rows} == {0, 1, 2}


def test_record_match(spark, medium):
    query = f"""
        WITH people AS (
            SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits,
                   CASE WHEN length(digits) = 11 AND digits <> repeat(digits[1], 11) THEN digits END AS tax_id
            FROM stg_clientes WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
        ), contacts AS (
            SELECT * FROM (SELECT id, tax_id, unnest([['email', email], ['phone', telefone]]) AS contact FROM people)
            WHERE trim(contact[2], ' ') <> '' QUALIFY count(*) OVER (PARTITION BY contact) <= 50
        )
        SELECT DISTINCT a.id, b.id, a.tax_id = b.tax_id, sha256(a.id) < '3'
        FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.id < b.id"""
    result = collect_rows(learn_record_match(spark, medium))
    assert_same_rows(
        [row[:4] for row in result], run_duckdb_query(medium, query).fetchall()
    )
    assert (
        area_under_roc((label, p) for _, _, label, held_out, p in result if held_out)
        >= 0.8
    )


def test_returning_buyers(spark, medium):
    query = f"""SELECT userid, bool_or(data >= '2024-07-01' AND data < '2025-01-01'), sha256(userid) < '3'
        FROM ({PURCHASES}) GROUP BY userid HAVING min(data) < '2024-07-01'"""
    result = collect_rows(predict_returning_buyers(spark, medium))
    assert_same_rows(
        [row[:3] for row in result], run_duckdb_query(medium, query).fetchall()
    )
    assert (
        area_under_roc((returned, p) for _, returned, held_out, p in result if held_out)
        >= 0.75
    )


def test_customer_segments(spark, medium):
    query = f"""SELECT userid, DATE '2025-01-01' - max(data)::DATE, count(*), coalesce(sum(valor), 0)
        FROM ({PURCHASES}) GROUP BY userid"""
    result = collect_rows(customer_segments(spark, medium))
    assert_same_rows(
        [row[:4] for row in result], run_duckdb_query(medium, query).fetchall()
    )
    segments = np.array([row[4] for row in result])
    features = np.log1p(np.maximum(np.array([row[1:4] for row in result]), 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.36 * (features**2).sum()
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        )
        >= 0.95
    )
    assert centroids[:, 2].argmin() == 0


def test_recommendations_beat_popularity_baseline(spark, medium):
    interests = run_duckdb_query(
        medium,
        "SELECT userid, marca FROM stg_interesses JOIN userid_registry USING (id)",
    ).fetchall()
    likes = {
        (userid, clean_text(brand).upper())
        for userid, brand in interests
        if clean_text(brand or "")
    }
    held_out = {
        like
        for like in likes
        if hashlib.sha256("".join(like).encode()).hexdigest() < "3"
    }
    train_brands = defaultdict(set)
    recs_by_user = defaultdict(list)
    for userid, brand in likes - held_out:
        train_brands[userid].add(brand)
    for userid, *rec in sorted(collect_rows(recommend_brands(spark, medium))):
        recs_by_user[userid].append(rec)
    assert recs_by_user.keys() == train_brands.keys()
    for userid, recs in recs_by_user.items():
        ranks, brands, scores = zip(*recs)
        assert ranks == (1, 2, 3, 4, 5) and len(set(brands) - train_brands[userid]) == 5
        assert list(scores) == sorted(scores, reverse=True)

    like_counts = Counter(brand for _, brand in likes - held_out)
    popular_brands = sorted(like_counts, key=lambda brand: (-like_counts[brand], brand))
    baseline = {
        (user, brand)
        for user in train_brands
        for brand in islice(
            (b for b in popular_brands if b not in train_brands[user]), 5
        )
    }
    recommended = {
        (user, brand) for user, recs in recs_by_user.items() for _, brand, _ in recs
    }
    assert len(recommended & held_out) > 1.2 * len(baseline & held_out)


def test_recommends_remaining_brands_when_user_likes_almost_all(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PLACES_PER_ROW", 7)
    likes = [("keen", f"B{number}") for number in range(60)] + [
        ("other", "X"),
        ("other", "Y"),
        ("other", "B1"),
    ]
    recs = collect_rows(
        recommend(literal_table(spark, "userid string, brand string", likes), 5)
    )
    assert {brand for userid, _, brand, _ in recs if userid == "keen"} == {"X", "Y"}
    assert sum(userid == "other" for userid, *_ in recs) == 5


@pytest.mark.parametrize(
    "job",
    [
        learn_gender_from_name,
        learn_record_match,
        recommend_brands,
        customer_segments,
        predict_returning_buyers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_rows(job(spark, empty)) == []
