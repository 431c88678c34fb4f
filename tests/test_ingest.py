"""Tests for ingesting CSV exports by batch overwrite and streaming append."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tests.support import Stop, bag, write_csv
from tillroll.plans.ingest import IngestRequest, UnknownModeError, ingest, ingest_all
from tillroll.registry import QUERIES
from tillroll.sources.csv_files import CsvExport
from tillroll.sources.landing import (
    LandingTable,
    MalformedExportError,
    UnknownDatasetError,
)
from tillroll.sources.tables import AppendLog

HEADER = "Transaction ID,Quantity Sold,Price per Unit"


@pytest.fixture
def warehouse(tmp_path) -> str:
    return f"{tmp_path}/warehouse"


@pytest.fixture
def landed(spark, warehouse) -> LandingTable:
    return LandingTable(spark, warehouse, "Sales_Data")


def get_transaction_ids(table: LandingTable) -> list[str | None]:
    return sorted((row.transaction_id for row in table.raw().collect()), key=str)


def test_batch_load_infers_numeric_types_and_keeps_ids_as_strings(landed, tmp_path):
    source = write_csv(
        tmp_path / "in/a.csv", f"{HEADER},Till ID,Points", "007,2,1.005,01,7", ""
    )
    assert landed.load(source) == 1
    types = dict(landed.read().dtypes)
    assert [types[name] for name in ("transaction_id", "till_id")] == [
        "string",
        "string",
    ]
    assert [types[name] for name in ("quantity_sold", "points")] == ["bigint", "bigint"]
    assert types["price_per_unit"] == "decimal(4,3)"
    assert get_transaction_ids(landed) == ["007"]


def test_batch_load_overwrites_previous_appends_and_loads(landed, tmp_path):
    landed.append(write_csv(tmp_path / "live/a.csv", f"{HEADER},Note", "T1,1,1,x"))
    landed.load(write_csv(tmp_path / "first/a.csv", f"{HEADER},Points", "T2,1,1,1"))
    landed.load(write_csv(tmp_path / "second/a.csv", HEADER, "T3,one,1"))
    assert get_transaction_ids(landed) == ["T3"]
    assert not {"note", "points"} & set(landed.read().columns)
    assert dict(landed.read().dtypes)["quantity_sold"] == "string"


def test_write_failure_on_first_load_preserves_appended_rows(
    landed, tmp_path, monkeypatch
):
    landed.append(write_csv(tmp_path / "live/a.csv", HEADER, "T1,1,1"))
    monkeypatch.setattr(
        CsvExport, "filled_field", lambda *_: F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        landed.load(write_csv(tmp_path / "full/a.csv", HEADER, "T2,1,1"))
    assert get_transaction_ids(landed) == ["T1"]


def test_write_failure_on_first_append_leaves_table_readable(
    landed, tmp_path, monkeypatch
):
    landed.load(write_csv(tmp_path / "full/a.csv", HEADER, "T1,1,1"))
    before = bag(landed.read())
    monkeypatch.setattr(
        CsvExport, "field", lambda *_: F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        landed.append(write_csv(tmp_path / "live/a.csv", HEADER, "T2,1,1"))
    assert bag(landed.read()) == before


def test_field_count_mismatch_rejects_entire_export(landed, tmp_path):
    landed.load(write_csv(tmp_path / "good/a.csv", HEADER, "T1,1,1"))
    write_csv(tmp_path / "bad/a.csv", HEADER, "T2,1,1")
    with pytest.raises(MalformedExportError, match="b.csv"):
        landed.load(write_csv(tmp_path / "bad/b.csv", HEADER, "T3,1"))
    assert get_transaction_ids(landed) == ["T1"]


@pytest.mark.parametrize("mode", ["batch", "realtime"])
def test_each_file_uses_its_own_header_regardless_of_input_splits(
    spark, warehouse, landed, tmp_path, mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [f"T{n:03}" for n in range(302)]
    lines = [f"{transaction_id},1,1" for transaction_id in expected[:300]]
    write_csv(
        tmp_path / "in/a.csv", f"\N{BYTE ORDER MARK}{HEADER}", *lines, line_end="\r\n"
    )
    source = write_csv(tmp_path / "in/b.csv", "Store_ID,Transaction_ID", "S1,T300")
    (tmp_path / "in/c.csv.gz").write_bytes(gzip.compress(b"Transaction ID\nT301"))
    assert ingest(session, warehouse, "Sales_Data", source, mode) == 302
    assert get_transaction_ids(landed) == expected


@pytest.mark.parametrize("mode", ["batch", "realtime"])
def test_single_file_ingest_ignores_sibling_files(
    spark, warehouse, landed, tmp_path, mode
):
    write_csv(tmp_path / "in/a.csv", HEADER, "T1,1,1")
    write_csv(tmp_path / "in/b.csv", HEADER, "T2,1,1")
    assert ingest(spark, warehouse, "Sales_Data", f"{tmp_path}/in/a.csv", mode) == 1
    assert get_transaction_ids(landed) == ["T1"]


def test_append_keeps_all_rows_with_string_values(landed, tmp_path):
    landed.load(write_csv(tmp_path / "full/a.csv", HEADER, "T0,1,1.50"))
    landed.append(write_csv(tmp_path / "live/a.csv", HEADER, "T1,,x,surplus", "T2", ""))
    assert set(
        bag(landed.read(), "transaction_id", "quantity_sold", "price_per_unit")
    ) == {
        ("T0", "1", "1.50"),
        ("T1", "", "x"),
        ("T2", None, None),
        (None, None, None),
    }


def test_interrupted_append_ingests_each_file_exactly_once(
    landed, tmp_path, monkeypatch
):
    write_csv(tmp_path / "in/a.csv", HEADER, "T1,1,1")
    source_dir = write_csv(tmp_path / "in/b.csv", HEADER, "T2,1,1")
    original_append = AppendLog.append

    def fail_before_commit(*args):
        original_append(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(AppendLog, "append", fail_before_commit)
        landed.append(source_dir, files_per_batch=1)
    assert len(get_transaction_ids(landed)) == 1

    landed.append(source_dir)
    assert landed.append(source_dir) == 0
    assert get_transaction_ids(landed) == ["T1", "T2"]


def test_append_ingests_late_arriving_file_with_old_mtime(landed, tmp_path):
    source_dir = write_csv(tmp_path / "in/new.csv", HEADER, "T1,1,1")
    landed.append(source_dir)
    write_csv(tmp_path / "in/old.csv", HEADER, "T2,1,1")
    os.utime(tmp_path / "in/old.csv", (10**9, 10**9))
    assert landed.append(source_dir) == 1


def test_invalid_arguments_are_rejected_before_any_write(spark, warehouse, tmp_path):
    source = write_csv(tmp_path / "in/a.csv", HEADER, "T1,1,1")
    with pytest.raises(UnknownDatasetError):
        ingest(spark, warehouse, "sales_data", source)
    with pytest.raises(UnknownModeError):
        ingest(spark, warehouse, "Sales_Data", source, "Batch")
    assert not (tmp_path / "warehouse").exists()


def test_ingest_all_continues_after_missing_export(spark, warehouse, tmp_path):
    source = write_csv(tmp_path / "in/a.csv", HEADER, "T1,1,1")
    requests = [
        IngestRequest(2, "Sales_Data", source),
        IngestRequest(1, "Sales_Data", f"{tmp_path}/nowhere"),
    ]
    failed, loaded = ingest_all(spark, warehouse, requests)
    assert failed[:-1] == (1, "sales", "failed", 0, 0) and "nowhere" in str(
        failed.cause
    )
    assert loaded == (2, "sales", "loaded", 1, 1, None)


@pytest.mark.parametrize(
    "name",
    ["ingest_sales_batch_overwrite", "ingest_products_batch_overwrite"],
)
def test_query_propagates_write_failure(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(
        CsvExport, "filled_field", lambda *_: F.raise_error("disk full")
    )
    with pytest.raises(ExceptionGroup, match="were not landed") as exc_info:
        QUERIES[name](spark, awkward_dir)
    assert all("disk full" in str(cause) for cause in exc_info.value.exceptions)


@pytest.mark.parametrize("source", ["in box", "in box/sales 1.csv"])
def test_append_reingests_rewritten_file_and_skips_unmodified_file(
    landed, tmp_path, source
):
    file = tmp_path / "in box/sales 1.csv"
    source = f"{tmp_path}/{source}"
    for lines in ([], ["T1,1,1"], ["T2,1,1"], ["T2,1,1"]):
        write_csv(file, HEADER, *lines)
        assert landed.append(source) == len(lines)
    assert landed.append(source) == 0
    assert get_transaction_ids(landed) == ["T1", "T2", "T2"]


def test_retry_after_interruption_ingests_rewritten_file_exactly_once(
    landed, tmp_path, monkeypatch
):
    write_csv(tmp_path / "in/untouched.csv", HEADER, "T0,1,1")
    landed.append(source_dir := write_csv(tmp_path / "in/a.csv", HEADER, "T1,1,1"))
    write_csv(tmp_path / "in/a.csv", HEADER, "T2,1,1")
    original_append = AppendLog.append

    def fail_after_append(*args):
        original_append(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(AppendLog, "append", fail_after_append)
        landed.append(source_dir)
    write_csv(tmp_path / "in/b.csv", HEADER, "T3,1,1")
    assert [landed.append(source_dir), landed.append(source_dir)] == [2, 0]
    assert get_transaction_ids(landed) == ["T0", "T1", "T2", "T3"]


def test_headerless_files_add_limited_columns_without_dropping_fields(landed, tmp_path):
    for n in range(40):
        first_line = f"a{n},b{n},{'c' * 200},z{n},z{n}"
        write_csv(tmp_path / f"in/{n}.csv", first_line, f"A{n},B{n},C,Y,Z{n}")
    landed.load(f"{tmp_path}/in")
    landed.append(f"{tmp_path}/in")
    rows = landed.read().collect()
    assert len(rows) == 80 and len(rows[0]) < 90
    for row in rows:
        fields = [value for value in row if isinstance(value, str)] + [
            *row.other_fields.values()
        ]
        assert sorted(field[0] for field in fields) == ["A", "B", "C", "Z"]
