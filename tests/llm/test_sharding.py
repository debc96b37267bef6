from collections import Counter

import pytest

from termwise.llm import queries
from termwise.llm.sharding import assign_shards, write_shards
from tests.comparing import rows_of
from tests.llm.corpora import read_column_by_key, make_documents, with_colliding_columns

MIXTURE = {"huge": 1500, "medium": 400, "small": 45, None: 20, "single": 1}


@pytest.fixture(scope="module")
def mixed(spark):
    sources = [source for source, count in MIXTURE.items() for _ in range(count)]
    rows = [
        (doc_id, f"text {doc_id % 7}", source) for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == i) for i in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_every_shard_matches_source_distribution(mixed):
    rows = assign_shards(mixed, 7).collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(MIXTURE.values())))
    assert_balanced_and_contiguous(rows, 7)
    row_counts = Counter((row.shard, row.source) for row in rows)
    for source, count in MIXTURE.items():
        assert all(
            abs(row_counts[shard, source] - count / 7) <= 2 for shard in range(7)
        )


def test_assignment_depends_on_seed_but_not_partitioning(mixed):
    baseline = rows_of(assign_shards(mixed, 4, seed=1))
    assert rows_of(assign_shards(mixed.repartition(5), 4, seed=1)) == baseline
    assert rows_of(assign_shards(mixed, 4, seed=2)) != baseline


def test_single_row_sources_are_distributed_across_shards(spark):
    df = spark.range(2000).selectExpr(
        "id doc_id", "'' text", "greatest(id, 1599) source"
    )
    row_counts = Counter(
        row.shard for row in assign_shards(df, 4).where("source > 1599").collect()
    )
    assert min(row_counts[shard] for shard in range(4)) > 60


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    input_rows = (
        [(None, None)] * 5 + [(1, "same")] * 4 + [(1, "other"), (2, "x" * 10**6)]
    )
    documents = with_colliding_columns(
        make_documents(spark, input_rows), "shard", "stratum", "draw"
    )
    result = assign_shards(documents, 16)
    assert result.columns == [*documents.columns, "slot"]
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert_balanced_and_contiguous(rows, 16)
    assert assign_shards(make_documents(spark, []), 16).collect() == []


def test_written_shards_are_in_slot_order(spark, mixed, output):
    write_shards(assign_shards(mixed, 3), output)
    files = sorted(spark.read.parquet(f"{output}/shard=1").inputFiles())
    slots = [row.slot for file in files for row in spark.read.parquet(file).collect()]
    assert slots == list(range(sum(MIXTURE.values()) // 3))


def test_query_shards_every_document(spark, sample):
    rows = queries.stratified_shards(spark, sample).collect()
    assert {row.doc_id for row in rows} == read_column_by_key(
        sample, "documents", "doc_id", "text"
    ).keys()
    assert_balanced_and_contiguous(rows, queries.NUM_SHARDS)
