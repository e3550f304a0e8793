"""Test syncing and loading compressed CSV exports that were written without Spark."""

import bz2
import csv
import gzip
from datetime import date

import pytest

from caretier.errors import ChecksFailed
from caretier.operators.cohort import label_cohort
from caretier.plans.ingest.exports import load_export, measure_export, sync_export
from caretier.plans.profiling.claims import column_profile, event_density
from caretier.schemas import CLAIMS_COLUMNS
from caretier.sources.exports import read_export
from caretier.sources.tables import read_tables
from tests.support import run_sql, collect_sorted_tuples

# Synthetic dosage instructions that exercise CSV parsing edge cases.
EDGE_CASE_DOSAGE_TEXTS = [
    '"extra" dose, then rest',
    "two\nlines",
    "old\r\nstyle\rbreaks",
    " padded\t",
    "a\\b\\",
    '\\"',
    "#1",
    "毎朝 ½ 𝒜",
    "null",
    "long " * 5000,
]


def write_csv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    opener = bz2.open if path.suffix == ".bz2" else gzip.open
    with opener(path, "wt", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def test_read_export_preserves_text_and_matches_columns_by_name(spark, tmp_path):
    header = [
        "SIG",
        "DRUG_SOURCE_VALUE",
        "EXTRA",
        "DRUG_EXPOSURE_START_DATE",
        "DRUG_EXPOSURE_ID",
    ]
    rows = [
        (text, "0389", "", "20080229", row_id)
        for row_id, text in enumerate(EDGE_CASE_DOSAGE_TEXTS)
    ]
    write_csv(tmp_path / "CDM_DRUG_EXPOSURE.csv.bz2", header, rows)
    write_csv(tmp_path / "CDM_DRUG_EXPOSURE5.2.2.csv.bz2", header, rows)
    write_csv(tmp_path / "CDM_LOCATION.csv.bz2", ["LOCATION_ID"], [])

    tables = read_export(spark, str(tmp_path), "prefixed", required=[])
    assert list(tables) == ["drug_exposure", "member_location"]
    assert tables["drug_exposure"].columns == [name.lower() for name in header]
    assert collect_sorted_tuples(tables["drug_exposure"]) == sorted(
        (text, "0389", None, date(2008, 2, 29), row_id)
        for row_id, text in enumerate(EDGE_CASE_DOSAGE_TEXTS)
    )


def test_loaded_export_produces_same_labels_as_source(spark, small_data, tmp_path):
    for name in CLAIMS_COLUMNS:
        table = run_sql(f"FROM {name}", small_data)
        rows = [row.values() for row in table.to_pylist()]
        write_csv(tmp_path / "export" / f"{name}.csv.gz", table.column_names, rows)
    write_csv(
        tmp_path / "export/measurement.csv.gz", ["person_id"], [[20000000001]] * 4
    )
    typed_dir = str(tmp_path / "typed")
    load_export(spark, str(tmp_path / "export"), typed_dir)

    loaded_tables = read_tables(spark, typed_dir)
    assert {
        name: dict(table.dtypes) for name, table in loaded_tables.items()
    } == CLAIMS_COLUMNS
    assert collect_sorted_tuples(label_cohort(loaded_tables)) == collect_sorted_tuples(
        label_cohort(read_tables(spark, small_data))
    )
    sig_profile_df = column_profile(spark, typed_dir).filter("column_name = 'sig'")
    sig_values = list(
        filter(None, run_sql("FROM drug_exposure", small_data)["sig"].to_pylist())
    )
    expected = (len(set(sig_values)), sum(map(len, sig_values)))
    assert collect_sorted_tuples(sig_profile_df, "distinct_count", "text_chars") == [
        expected
    ]
    density_df = event_density(spark, typed_dir).filter("measure_name = 'measurement'")
    assert collect_sorted_tuples(
        density_df, "table_rows", "members_with_any", "max_value"
    ) == [(4, 1, 4)]


@pytest.mark.parametrize(
    ("folder", "layout", "error", "message"),
    [
        (".", "zipped", ValueError, "unknown export layout"),
        ("absent", "plain", FileNotFoundError, "no export folder"),
        (".", "prefixed", FileNotFoundError, r"no \*.csv.bz2 files"),
        (".", "plain", FileNotFoundError, "member_location, observation_period"),
    ],
)
def test_invalid_export_is_rejected(spark, tmp_path, folder, layout, error, message):
    write_csv(tmp_path / "person.csv.gz", ["person_id"], [[1]])
    with pytest.raises(error, match=message):
        read_export(spark, str(tmp_path / folder), layout)


def test_sync_copies_only_missing_or_truncated_files(spark, tmp_path):
    export_dir = tmp_path / "the export"
    raw_dir = tmp_path / "raw zone"
    file_names = ["person.csv.gz", "note.csv.gz/a.csv.gz", "note.csv.gz/b.csv.gz"]
    for name in file_names:
        write_csv(export_dir / name, ["id", "text"], enumerate(EDGE_CASE_DOSAGE_TEXTS))

    def sync_and_verify():
        sync_df = sync_export(spark, str(export_dir), str(raw_dir), expected_tables=2)
        report_df = sync_df.join(measure_export(spark, str(raw_dir)), "table_name")
        assert all(
            (raw_dir / name).read_bytes() == (export_dir / name).read_bytes()
            for name in file_names
        )
        assert report_df.filter("landed_bytes = export_bytes").count() == 2
        return collect_sorted_tuples(
            report_df, "table_name", "action", "copied_files", "landed_rows"
        )

    assert sync_and_verify() == [("note", "copied", 2, 20), ("person", "copied", 1, 10)]
    (raw_dir / file_names[1]).write_bytes(b"")
    assert sync_and_verify() == [
        ("note", "copied", 1, 20),
        ("person", "skipped", 0, 10),
    ]
    with pytest.raises(ChecksFailed, match="expected 9 tables but saw 2"):
        sync_export(spark, str(export_dir), str(raw_dir))


def test_sync_replaces_landed_export_when_files_are_renamed_or_removed(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    exports = [{"a": [1], "b": [2]}, {"c": [1], "d": [2, 3]}, {"d": [2, 3]}]
    for index, (parts, expected_surplus) in enumerate(zip(exports, [0, 2, 3])):
        export_dir = tmp_path / f"export-{index}"
        for name, ids in parts.items():
            write_csv(
                export_dir / f"person.csv.gz/{name}.csv.gz", ["person_id"], zip(ids)
            )
        report_df = sync_export(spark, str(export_dir), raw_dir, expected_tables=1)
        stats = report_df.join(measure_export(spark, raw_dir), "table_name").first()
        expected_rows = [(person_id,) for ids in parts.values() for person_id in ids]
        assert (
            collect_sorted_tuples(
                read_export(spark, raw_dir, "plain", required=[])["person"]
            )
            == expected_rows
        )
        assert (stats.surplus_files, stats.landed_rows) == (
            expected_surplus,
            len(expected_rows),
        )
        assert stats.landed_bytes == stats.export_bytes


def test_measure_export_counts_records_without_spark_csv_scan(spark, tmp_path, capsys):
    ragged_rows = [
        [1],
        [2, "two\nlines", "extra"],
        *enumerate(EDGE_CASE_DOSAGE_TEXTS * 400),
    ]
    write_csv(tmp_path / "CDM_NOTE.csv.bz2/a.csv.gz", ["id", "text"], ragged_rows)
    write_csv(tmp_path / "CDM_NOTE.csv.bz2/b.csv.bz2", ["id", "text"], [])
    (tmp_path / "CDM_DEATH.csv.bz2").write_bytes(bz2.compress(b""))
    (tmp_path / "CDM_PERSON.csv.bz2").write_bytes(
        bz2.compress(b'id,height\r\n1,5"\r\n\r\n2,6')
    )
    stats_df = measure_export(spark, str(tmp_path), "prefixed")
    stats_df.explain()
    assert "FileScan csv" not in capsys.readouterr().out
    row_counts = collect_sorted_tuples(stats_df, "table_name", "landed_rows")
    assert row_counts == [("death", 0), ("note", 4002), ("person", 2)]
