"""Test reports against hand-computed results. All rows are synthetic."""

from datetime import date

from kinmart.plans.repairs import recover_lease_numbers
from kinmart.plans.wifi import wifi_peak_occupancy
from tests.support import assert_same_rows, at, make_staging


def test_leases_are_recovered_from_old_and_undated_receipts(spark):
    receipts = [
        {"empreendimento": "V", "contrato": "7", "data": at("2014-01-01")},
        {"empreendimento": "V", "contrato": "7"},
        {"contrato": " 8"},
        {"empreendimento": "V", "contrato": "0"},
    ]
    leases = [
        {"ue": "V", "contrato": "007", "rede": "A"},
        {"contrato": "08", "rede": "B"},
        {"ue": "V", "contrato": ""},
    ]
    actual = recover_lease_numbers(
        spark, make_staging(spark, stg_transacoes=receipts, d_contratos=leases)
    )
    assert_same_rows(actual, [("V", "7", 2, "007", "A"), (None, " 8", 1, "08", "B")])


def test_peak_occupancy_counts_visits_in_every_month_they_overlap(spark, either_size):
    intervals = [("2024-01-31 23:00", "2024-02-01 02:00")] * 5
    intervals += [
        ("2024-02-10 10:00", "2024-02-10 11:00"),
        ("2024-03-31 10:00", "2024-05-01 00:00"),
    ]
    sessions = [
        {"id": n, "empreendimento": "V", "started": at(start), "closed": at(end)}
        for n, (start, end) in enumerate(intervals)
    ]
    registry = [{"id": f"WIFI-{n}", "userid": str(n)} for n in range(len(intervals))]
    source = make_staging(
        spark, historico_acessos_individuais_wifi=sessions, userid_registry=registry
    )
    expected = [
        ("V", date(2024, 1, 1), 5, 5, at("2024-01-31 23:00")),
        ("V", date(2024, 2, 1), 1, 5, at("2024-02-01")),
        ("V", date(2024, 3, 1), 1, 1, at("2024-03-31 10:00")),
        ("V", date(2024, 4, 1), 0, 1, at("2024-04-01")),
        ("V", date(2024, 5, 1), 0, 1, at("2024-05-01")),
    ]
    assert_same_rows(wifi_peak_occupancy(spark, source), expected)
