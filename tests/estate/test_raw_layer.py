"""Tests for reloading the raw layer from small CSV files with synthetic data quality errors."""

import json
from pathlib import Path

import pytest

from martwright.estate import raw_layer
from martwright.estate.tables import (
    EXCHANGE_NAMES,
    OWNERS,
    PRICES,
    PROPERTIES,
    TRANSACTIONS,
    FileNames,
)
from martwright.operators.checks import IntegrityError
from martwright.sources.tables import column_types
from martwright.sources.warehouse import Namespace
from tests.support import rows, write_csv_files

VALID_LINES = {
    OWNERS: ["1,А,,,,,,", '2,"Б\n""В""",,,,,,'],
    PROPERTIES: ['1,"г. Ан, 1",Дом,50.0,,,,,[]'],
    PRICES: ["1,1,2015-01-01,100"],
    TRANSACTIONS: ["1,2024-01-01,1,1,2,900,", "2,,,,,,"],
}
INVALID_LINES = {
    OWNERS: [*VALID_LINES[OWNERS], "2,Я,,,,,,", ",Без ключа,,,,,,"],
    PROPERTIES: VALID_LINES[PROPERTIES],
    PRICES: [*VALID_LINES[PRICES] * 3, *["2,9,2015-01-01,100"] * 2],
    TRANSACTIONS: [*VALID_LINES[TRANSACTIONS], "3,,9,8,2,,", "4,,1,1,nobody,,"],
}


def read_report(spark, target):
    report_rows = rows(Namespace(spark, target).read(raw_layer.REPORT_TABLE))
    return {name: tuple(fields) for name, *fields, _ in report_rows}


def read_transactions_note(spark, target):
    notes = rows(
        Namespace(spark, target).read(raw_layer.REPORT_TABLE), "table_name", "note"
    )
    return dict(notes)[TRANSACTIONS]


def test_invalid_rows_are_counted_and_quarantined_until_valid_reload(
    spark, tmp_path, target
):
    raw_layer.load(spark, write_csv_files(tmp_path / "faulty", **INVALID_LINES), target)
    assert read_report(spark, target) == {
        OWNERS: ("loaded", 4, 2, 0, 2),
        PROPERTIES: ("loaded", 1, 0, 0, 1),
        PRICES: ("loaded", 5, 3, 1, 1),
        TRANSACTIONS: ("loaded", 4, 0, 2, 2),
    }
    namespace = Namespace(spark, target)
    assert rows(namespace.read(OWNERS), "owner_id", "full_name") == [
        (1, "А"),
        (2, 'Б\n"В"'),
    ]
    quarantined_rows = rows(namespace.read(raw_layer.QUARANTINE_TABLE))
    assert [row[:3] for row in quarantined_rows] == [
        (OWNERS, "null key", 1),
        (OWNERS, "repeated key", 1),
        (TRANSACTIONS, "unknown buyer_id", 1),
        (TRANSACTIONS, "unknown property_id, seller_id", 1),
        (PRICES, "repeated key", 1),
        (PRICES, "repeated key", 2),
        (PRICES, "unknown property_id", 1),
    ]
    assert json.loads(quarantined_rows[1][3]) == {"owner_id": 2, "full_name": "Я"}

    valid_source = write_csv_files(tmp_path / "sound", **VALID_LINES)
    counts = raw_layer.load(spark, valid_source, target, strict=True)
    assert (counts[TRANSACTIONS], counts[raw_layer.QUARANTINE_TABLE]) == (2, 0)


def test_missing_file_is_reported_and_existing_table_is_preserved(
    spark, tmp_path, target
):
    raw_layer.load(spark, write_csv_files(tmp_path / "all", **VALID_LINES), target)
    deals_only_source = write_csv_files(
        tmp_path / "deals", **{TRANSACTIONS: VALID_LINES[TRANSACTIONS][:1]}
    )
    raw_layer.load(spark, deals_only_source, target)
    report = read_report(spark, target)
    assert report[OWNERS] == ("missing", None, None, None, None)
    assert report[TRANSACTIONS] == ("loaded", 1, 0, 0, 1)
    assert Namespace(spark, target).row_count(OWNERS) == 2
    assert f"earlier {OWNERS}" in read_transactions_note(spark, target)

    fresh_target = str(tmp_path / "first")
    raw_layer.load(spark, deals_only_source, fresh_target)
    assert f"no {OWNERS}" in read_transactions_note(spark, fresh_target)


def test_single_files_with_external_names_load_under_canonical_names(
    spark, tmp_path, target
):
    for name, lines in VALID_LINES.items():
        header = ",".join(EXCHANGE_NAMES.headers.get(c, c) for c in column_types(name))
        csv_path = tmp_path / f"{EXCHANGE_NAMES.file_of(name)}.csv"
        csv_path.write_text("\n".join([header, *lines]), encoding="utf-8")
    raw_layer.load(
        spark, str(tmp_path), target, strict=True, names=FileNames.parse("exchange")
    )
    namespace = Namespace(spark, target)
    assert all(
        namespace.read(name).columns == list(column_types(name)) for name in VALID_LINES
    )
    assert rows(namespace.read(TRANSACTIONS), "deal_date") == [(None,), ("2024-01-01",)]


@pytest.mark.parametrize(
    ("files", "error"),
    [
        (INVALID_LINES, IntegrityError),
        ({OWNERS: VALID_LINES[OWNERS]}, FileNotFoundError),
    ],
)
def test_failed_strict_load_publishes_nothing(spark, tmp_path, target, files, error):
    with pytest.raises(error):
        raw_layer.load(spark, write_csv_files(tmp_path, **files), target, strict=True)
    assert Namespace(spark, target).manifest.tables == {}


def test_describe_sources_profiles_each_column(spark, tmp_path):
    profile_df = raw_layer.describe_sources(
        spark, write_csv_files(tmp_path, **VALID_LINES)
    )
    assert rows(
        profile_df.filter(f"table_name = '{TRANSACTIONS}' AND column_no IN (2, 6, 7)")
    ) == [
        (TRANSACTIONS, "deal_date", 2, "string", 1, 2),
        (TRANSACTIONS, "notary", 7, "string", 2, 2),
        (TRANSACTIONS, "price", 6, "bigint", 1, 2),
    ]


def read_layer_rows(spark, target):
    namespace = Namespace(spark, target)
    table_names = *VALID_LINES, raw_layer.QUARANTINE_TABLE, raw_layer.REPORT_TABLE
    return {name: rows(namespace.read(name)) for name in table_names}


@pytest.fixture
def parsed(monkeypatch):
    """Spy on ``infer_csv`` and record the names of the files it parses."""
    parsed_names, infer_csv = [], raw_layer.infer_csv

    def infer_csv_spy(spark, path, multiline):
        parsed_names.append(Path(path).stem)
        return infer_csv(spark, path, multiline)

    monkeypatch.setattr(raw_layer, "infer_csv", infer_csv_spy)
    return parsed_names


def test_unchanged_files_are_not_reparsed_and_produce_same_report(
    spark, tmp_path, target, parsed
):
    counts = raw_layer.load(
        spark, write_csv_files(tmp_path / "monday", **INVALID_LINES), target
    )
    rows_before = read_layer_rows(spark, target)
    folders_before = Namespace(spark, target).folders(TRANSACTIONS)
    parsed.clear()
    unchanged_source = write_csv_files(tmp_path / "tuesday", **INVALID_LINES)
    assert raw_layer.load(spark, unchanged_source, target) == counts
    assert (parsed, read_layer_rows(spark, target)) == ([], rows_before)
    assert Namespace(spark, target).folders(TRANSACTIONS) == folders_before
    with pytest.raises(IntegrityError):
        raw_layer.load(spark, unchanged_source, target, strict=True)


def test_parent_table_change_revalidates_foreign_keys_in_unchanged_files(
    spark, tmp_path, target, parsed
):
    raw_layer.load(spark, write_csv_files(tmp_path / "monday", **INVALID_LINES), target)
    parsed.clear()
    rekeyed_lines = {
        **INVALID_LINES,
        PROPERTIES: ["9" + INVALID_LINES[PROPERTIES][0][1:]],
    }
    updated_source = write_csv_files(tmp_path / "tuesday", **rekeyed_lines)
    raw_layer.load(spark, updated_source, target)
    assert parsed == [PROPERTIES]
    assert rows(Namespace(spark, target).read(PRICES), "price_history_id") == [(2,)]
    raw_layer.load(spark, updated_source, str(tmp_path / "fresh"))
    assert read_layer_rows(spark, target) == read_layer_rows(
        spark, str(tmp_path / "fresh")
    )


def test_unchanged_file_is_reparsed_when_header_mapping_changes(
    spark, tmp_path, target
):
    source = write_csv_files(tmp_path, **{OWNERS: VALID_LINES[OWNERS]})
    raw_layer.load(spark, source, target)
    raw_layer.load(spark, source, target, names=FileNames(headers={"mobile": "phone"}))
    assert "mobile" in Namespace(spark, target).read(OWNERS).columns
