from termwise.llm.__main__ import main
from tests.comparing import rows_of
from tests.llm.corpora import make_documents


def test_writes_query_result_to_output_directory(spark, tmp_path, output):
    make_documents(spark, ["hello world", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_counts", "--input", str(tmp_path), "--output", output])
    assert rows_of(spark.read.parquet(output), "doc_id", "n_tokens") == [(0, 2), (1, 0)]


def test_writes_identical_fingerprints_for_identical_texts(spark, tmp_path, output):
    texts = ["one text", "one text", "another", None]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    main(["chunk_fingerprints", "--input", str(tmp_path), "--output", output])
    fingerprints = dict(spark.read.parquet(output).collect())
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2] and fingerprints[3] == []
    )
