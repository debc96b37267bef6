"""Tests for versioned table storage and delimited file I/O."""

import itertools
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from termwise.errors import StoreError
from termwise.operators.relational import literal_frame
from termwise.sources.delimited import read_delimited, write_delimited
from termwise.sources.partitioned import KeyedTable, PartitionedTable
from termwise.sources.store import StoredTable, VersionedFolder, with_readback_check
from tests.building import Stopped
from tests.comparing import assert_rows


def make_key_value_frame(spark, *rows):
    return literal_frame(spark, rows, "key string, value int")


def test_read_before_publish_raises(spark, output):
    with pytest.raises(StoreError, match="nothing has been published"):
        StoredTable(spark, output).read()


def test_publish_replaces_table_without_affecting_existing_readers(spark, output):
    table = StoredTable(spark, output)
    first_version = table.publish(make_key_value_frame(spark, ("a", 1)))
    snapshot_df = table.read()
    table.publish(make_key_value_frame(spark, ("b", 2)))
    assert_rows(StoredTable(spark, output).read(), [("b", 2)])
    assert_rows(snapshot_df, [("a", 1)])
    assert table.superseded() == [first_version]


def test_finds_latest_version_after_each_commit(spark, output):
    folder = VersionedFolder(spark, output)
    for number in range(1, 31):
        folder.commit(lambda path: None, label=f"run-{number}")
        assert folder.last_label() == f"run-{number}"
    assert [version.number for version in folder.versions()] == list(range(1, 31))


def test_uncommitted_write_is_not_visible(spark, output, stop_at_commit):
    table = StoredTable(spark, output)
    table.publish(make_key_value_frame(spark, ("a", 1)))
    stop_at_commit(output)
    with pytest.raises(Stopped):
        table.publish(make_key_value_frame(spark, ("b", 2)))
    assert_rows(table.read(), [("a", 1)])
    table.publish(make_key_value_frame(spark, ("c", 3)))
    assert_rows(table.read(), [("c", 3)])


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.limit(1), "wrote 2 rows"),
        (lambda df: df.drop("key"), "wrote columns"),
    ],
)
def test_failed_readback_check_prevents_publish(spark, output, damage, message):
    table = StoredTable(spark, output)
    df, check = with_readback_check(make_key_value_frame(spark, ("a", 1), ("b", 2)))
    with pytest.raises(StoreError, match=message):
        table.publish(df, check=lambda stored_df: check(damage(stored_df)))
    assert not table.exists()


@pytest.mark.parametrize("max_layers", [2, 16])
def test_upsert_replaces_all_rows_per_key_with_or_without_compaction(
    spark, output, max_layers
):
    table = KeyedTable(spark, output, ["key"], max_layers=max_layers)
    table.upsert(
        make_key_value_frame(
            spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1), (None, 1)
        )
    )
    table.upsert(
        make_key_value_frame(spark, ("a", 3), (None, 2)),
        cleared=make_key_value_frame(spark, ("a", 0), ("b", 0)),
    )
    table.upsert(make_key_value_frame(spark, ("d", 1), ("e", 1)))
    table.upsert(
        make_key_value_frame(spark, (None, 3), (None, 4)),
        cleared=make_key_value_frame(spark, ("d", 0)),
    )
    expected = [("a", 3), ("c", 1), ("c", 1), ("e", 1), (None, 3), (None, 4)]
    assert_rows(KeyedTable(spark, output, ["key"]).read(), expected)
    assert len(table.live()) <= max_layers


@pytest.mark.parametrize("kind", [PartitionedTable, partial(KeyedTable, key=["key"])])
def test_compaction_preserves_appended_rows_and_last_label(spark, output, kind):
    table = kind(spark, output)
    for batch in range(3):
        table.append(make_key_value_frame(spark, ("a", batch)), label=str(batch))
    table.compact()
    assert_rows(table.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert [version.label for version in table.live()] == ["2"]


def test_reading_upserted_table_requires_key(spark, output):
    for value in range(2):
        KeyedTable(spark, output, ["key"]).upsert(
            make_key_value_frame(spark, ("a", value))
        )
    for table_class in (StoredTable, PartitionedTable):
        with pytest.raises(StoreError, match="KeyedTable"):
            table_class(spark, output).read()


def test_only_changed_partitions_are_read_and_compacted(spark, output):
    table = KeyedTable(spark, output, ["key"], "length(key)", max_layers=3)
    table.publish(
        make_key_value_frame(spark, ("a", 0), ("b", 0), ("quiet", 0), (None, 0))
    )
    unchanged_dirs = table.folders([0, 5])
    for value in range(1, 8):
        table.upsert(make_key_value_frame(spark, ("a", value)))
        assert len(table.folders([1])) <= 3
    assert table.folders([0, 5]) == unchanged_dirs and len(unchanged_dirs) == 2

    matched_df = KeyedTable(spark, output, ["key"]).rows_of(
        make_key_value_frame(spark, ("a", None))
    )
    assert all("/_part=1/" in file for file in matched_df.inputFiles())
    assert_rows(matched_df, [("a", 7)])
    assert_rows(table.read(), [("a", 7), ("b", 0), ("quiet", 0), (None, 0)])


def test_emptied_partition_stays_empty_after_compaction(spark, output):
    table = KeyedTable(spark, output, ["key"], "length(key)", max_layers=1)
    table.publish(make_key_value_frame(spark, ("a", 0), ("bb", 0)))
    table.upsert(
        make_key_value_frame(spark), cleared=make_key_value_frame(spark, ("a", 0))
    )
    assert_rows(table.read(), [("bb", 0)])
    assert table.read([1]).collect() == [] and not table.folders([1])


def test_delimited_round_trip_preserves_special_characters(spark, output):
    # Generate every short combination of the characters that commonly break CSV parsers.
    special_chars = '",\\\n\r\t #\0\ufeff\u2028\U0001f393N'
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    texts += [None, "null", "NULL", "007", "x" * 100_000]
    owners = ["A/B", "a/b", "..", "Zoë", "#1", "x" * 400, None]
    rows = [
        (owner, text, text, Decimal("1.500"))
        for owner, text in zip(itertools.cycle(owners), texts)
    ]
    schema = "owner string, middle string, last string, amount decimal(9,3)"
    df = literal_frame(spark, rows, schema).select("owner", "middle", "amount", "last")

    write_delimited(df, output, folder_per="owner")

    assert_rows(read_delimited(spark, output, df.schema), df.collect())
    assert len([path for path in Path(output).iterdir() if path.is_dir()]) == len(
        owners
    )
