import json
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from termwise.llm import queries
from termwise.llm.tokenizing import (
    Vocabulary,
    count_tokens,
    encode_token_ids,
    whole_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    make_documents,
    generate_prose,
    with_colliding_columns,
)

TOKENIZERS = (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)


def make_edge_case_texts():
    rng = Random(0)
    fragments = [*"  \n\t  ́\x1c\x85'<|.aAs1é語", " ", "'re", "<|endoftext|>", "the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(rng, 150_000),
        "x" * 20_000,
        "same",
        "same",
    ]


def reference_token_ids(vocabulary, texts):
    tokenizer = vocabulary.tokenizer()
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_reference_tokenizer(spark, vocabulary, texts):
    counts_df = count_tokens(
        with_colliding_columns(make_documents(spark, texts), "n_tokens"), vocabulary
    )
    rows = sorted(
        counts_df.select(
            "doc_id", "n_tokens", encode_token_ids("text", vocabulary)
        ).collect()
    )
    expected = reference_token_ids(vocabulary, texts)
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    assert [np.frombuffer(row[2], "<u4").tolist() for row in rows] == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_and_ids_match_reference_tokenizer(spark, name):
    assert_matches_reference_tokenizer(
        spark, Vocabulary.load(name), make_edge_case_texts()
    )


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(spark):
    config = json.loads(Vocabulary.load(queries.PACKING_TOKENIZER).definition)
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    assert_matches_reference_tokenizer(
        spark, Vocabulary(json.dumps(config)), EDGE_CASE_TEXTS
    )


def test_whole_tokens_excludes_entries_unreachable_by_bpe_merges(spark):
    token_to_id = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    vocabulary = Vocabulary(tokenizer.to_str())
    assert whole_tokens(vocabulary) == token_to_id.keys() - {"abc"}
    assert (
        count_tokens(make_documents(spark, ["abc ab bc"]), vocabulary).first().n_tokens
        == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents(spark, []), Vocabulary.load(TOKENIZERS[0])
        ).collect()
        == []
    )


def test_token_counts_query_covers_every_document(spark, sample):
    texts = read_column_by_key(sample, "documents", "doc_id", "text")
    expected_ids = reference_token_ids(
        Vocabulary.load(queries.COUNTING_TOKENIZER), texts.values()
    )
    assert sorted(map(tuple, queries.token_counts(spark, sample).collect())) == sorted(
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 2048)
        for (doc_id, text), token_ids in zip(texts.items(), expected_ids)
    )
