"""Tests for table publishing, catalog tables, the feature store and the shared folder."""

from types import SimpleNamespace

import pytest

from caretier.errors import ChecksFailed
from caretier.operators.frames import create_local_df
from caretier.plans.datasets.feature_store import (
    get_current_with_version_counts,
    feature_store_ingest,
    feature_store_put,
    reconcile,
)
from caretier.plans.datasets.publishing import publish_tables
from caretier.runtime import shared_folder
from caretier.schemas import TRAINING_COLUMNS
from caretier.sources import catalog, files
from caretier.sources.feature_store import FeatureGroup
from caretier.sources.formats import (
    read_csv,
    read_training_table,
    save_csv,
    save_matrix,
)
from caretier.sources.publishing import verify_copy, publish, publish_splits, split_path
from tests.support import collect_sorted_tuples


def make_visits_df(spark, *rows):
    return create_local_df(spark, rows, "person_id bigint, visits bigint")


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        "a,b",
        "two\nlines",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\\N",
        "é𝒜",
    ]
    df = create_local_df(
        spark, [(text, 1, text) for text in texts], "a string, n int, b string"
    )
    assert collect_sorted_tuples(
        save_csv(df, str(tmp_path / "table"))
    ) == collect_sorted_tuples(df)


def test_save_matrix_writes_headerless_csv_with_id_first(spark, tmp_path):
    encoded_df = create_local_df(
        spark, [(7, [1.0, 1234567.0])], "id bigint, features array<double>"
    )
    assert collect_sorted_tuples(
        save_matrix(encoded_df, str(tmp_path / "m"), 2, ["id"])
    ) == collect_sorted_tuples(encoded_df)
    assert (
        "".join(part.read_text() for part in tmp_path.glob("m/*.csv"))
        == "7,1.0,1234567.0\n"
    )


def test_read_training_table_resolves_columns_by_name(spark, tmp_path):
    columns = ["er_visits", *reversed(TRAINING_COLUMNS)]
    path = tmp_path / "table.csv"
    path.write_text(
        f"{','.join(columns).upper()}\n{','.join(map(str, range(len(columns))))}\n"
    )
    df = read_training_table(spark, str(path))
    assert dict(df.dtypes) == TRAINING_COLUMNS
    assert collect_sorted_tuples(df, "person_id", "split") == [(25, "2")]

    path.write_text("person_id\n1\n")
    with pytest.raises(ValueError, match="lacks the columns age, "):
        read_training_table(spark, str(path))


@pytest.mark.parametrize(
    ("copy", "verified"),
    [
        ([(2, None), (1, 5)], True),
        ([(1, 5)], False),
        ([(1, 5), (2, 0)], False),
        ([(1, 5), (None, 2)], False),
    ],
)
def test_verify_copy_compares_row_values(spark, copy, verified):
    comparison_df = verify_copy(
        "t", make_visits_df(spark, (1, 5), (2, None)), make_visits_df(spark, *copy)
    )
    assert comparison_df.first().verified is verified


def test_publish_overwrites_previous_copy_and_reports_missing_sources(spark, tmp_path):
    publish({"a": make_visits_df(spark, (1, 1), (2, 2))}, str(tmp_path))
    latest_df = make_visits_df(spark, (3, 3))
    with pytest.raises(ChecksFailed, match="b has no source; c has no source"):
        publish({"b": None, "a": latest_df, "c": None}, str(tmp_path))
    assert collect_sorted_tuples(
        read_csv(spark, f"{tmp_path}/a", latest_df.schema)
    ) == [(3, 3)]


def test_publish_tables_writes_available_tables_before_raising_on_missing_source(
    spark, built_table, tmp_path
):
    with pytest.raises(ChecksFailed, match="member_features has no source"):
        publish_tables(spark, built_table, str(tmp_path))
    assert not read_training_table(
        spark, f"{tmp_path}/published/training_table"
    ).isEmpty()


def test_splits_are_independently_readable_and_overwritten_on_rerun(spark, tmp_path):
    schema = "person_id bigint, split string"
    folder = str(tmp_path / "splits")
    publish_splits(create_local_df(spark, [(1, "train"), (2, "test")], schema), folder)
    publish_splits(create_local_df(spark, [(3, "train")], schema), folder)
    assert collect_sorted_tuples(
        read_csv(spark, split_path(folder, "train"), schema)
    ) == [(3, "train")]
    assert (
        collect_sorted_tuples(read_csv(spark, split_path(folder, "test"), schema)) == []
    )


def test_register_table_is_idempotent_and_refreshes_files(spark, tmp_path):
    database = catalog.database_for(str(tmp_path))
    path = f"{tmp_path}/my table"

    def register(location):
        catalog.create_database(spark, database, str(tmp_path))
        schema = "person_id bigint, visits bigint"
        options = {"header": "true"}
        return catalog.register_table(
            spark, database, "t", location, schema, "csv", options
        )

    for row in [(1, 1), (2, 2)]:
        save_csv(make_visits_df(spark, row), path)
        assert collect_sorted_tuples(spark.table(register(path))) == [row]
    with pytest.raises(ValueError, match="already exists"):
        register(f"{tmp_path}/elsewhere")


def test_late_and_duplicate_batches_do_not_overwrite_newer_records(spark, tmp_path):
    initial_df = make_visits_df(spark, (1, 10), (2, None), (None, 5))
    assert FeatureGroup.recreate(str(tmp_path), like=initial_df).put(
        initial_df, 100
    ) == (2, 1)

    group = FeatureGroup.open(spark, str(tmp_path))
    group.put(make_visits_df(spark, (1, 30), (1, 30)), 300)
    group.put(make_visits_df(spark, (1, 20), (3, 20)), 200)
    group.put(make_visits_df(spark, (1, 30)), 300)
    assert collect_sorted_tuples(get_current_with_version_counts(group)) == [
        ("1", 30, 300.0, 3),
        ("2", 0, 100.0, 1),
        ("3", 20, 200.0, 1),
    ]

    recreated_group = FeatureGroup.recreate(str(tmp_path), like=initial_df)
    assert recreated_group.history().isEmpty() and recreated_group.current().isEmpty()


def test_single_upsert_rewrites_one_bucket_and_skips_other_history_partitions(
    spark, tmp_path
):
    initial_df = make_visits_df(spark, *((member, 1) for member in range(200)))
    group = FeatureGroup.recreate(str(tmp_path), like=initial_df, buckets=8)
    group.put(initial_df, 100)
    files_before = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in tmp_path.glob("history/*/*.parquet"):
        path.write_text("made unreadable for the test")

    group.put(make_visits_df(spark, (7, 2)), 200)
    files_after = set(tmp_path.rglob("*.parquet"))
    assert sorted(
        path.relative_to(tmp_path).parts[0] for path in files_after ^ set(files_before)
    ) == [
        "current",
        "history",
    ]
    for path in tmp_path.glob("history/event_time=100.0/*.parquet"):
        path.write_bytes(files_before[path])
    assert collect_sorted_tuples(group.current().groupBy("visits").count()) == [
        (1, 199),
        (2, 1),
    ]

    database = catalog.database_for(str(tmp_path))
    catalog.create_database(spark, database, str(tmp_path))
    history_df = spark.table(group.register(database, "records"))
    assert collect_sorted_tuples(history_df.groupBy("event_time").count()) == [
        (100, 200),
        (200, 1),
    ]


def test_put_with_later_event_time_creates_second_version(spark, built_table, tmp_path):
    member_count = feature_store_ingest(
        spark, built_table, str(tmp_path), event_time=1
    ).count()
    current_df = feature_store_put(spark, built_table, str(tmp_path), event_time=2)
    assert collect_sorted_tuples(
        current_df.groupBy("event_time", "versions").count()
    ) == [(2.0, 2, member_count)]


def test_interrupted_put_completes_on_retry(spark, tmp_path, monkeypatch):
    group = FeatureGroup.recreate(str(tmp_path), like=make_visits_df(spark))
    group.put(make_visits_df(spark, (1, 10)), 100)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_document", raise_interrupted)
        group.put(make_visits_df(spark, (1, 20)), 200)
    assert collect_sorted_tuples(group.current()) == [("1", 10, 100.0)]

    group.put(make_visits_df(spark, (1, 20)), 200)
    assert collect_sorted_tuples(get_current_with_version_counts(group)) == [
        ("1", 20, 200.0, 2)
    ]


def test_reconcile_detects_changed_missing_and_extra_records(spark, tmp_path):
    def make_training_df(visits):
        rows = [(member, "Low", "test", count) for member, count in visits.items()]
        schema = (
            "person_id bigint, risk_class string, split string, total_visits bigint"
        )
        return create_local_df(spark, rows, schema)

    group = FeatureGroup.recreate(str(tmp_path), like=make_training_df({}))
    group.put(make_training_df({1: 1, 2: 2, 4: 4}), 1)
    result_df = reconcile(
        group, spark.range(1, 6).toDF("person_id"), make_training_df({1: 1, 2: 9, 3: 3})
    )
    assert collect_sorted_tuples(
        result_df.filter("matches_source"), "person_id", "found"
    ) == [(1, True), (5, False)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
