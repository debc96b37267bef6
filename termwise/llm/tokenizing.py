"""Compute exact token ids and token counts without running the tokenizer on every word.

Texts are split into fragments at spaces that no token can span. Each distinct fragment is
tokenized once, and results are kept in a bounded per-worker cache.

Counting has a single-token fast path. Before the job starts, every vocabulary string is run through
the BPE merges to check whether it encodes to one token on its own. Vocabulary membership is not
enough, because a higher-priority merge can produce a different segmentation. A verified pre-token
counts as one token, and only the others go through the merges.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from termwise.llm.texts import TextBatch, lengths_to_offsets, map_texts

SLICE_BYTES = 10 << 20
FRAGMENTS_PER_CALL = 32
MAX_CACHED_FRAGMENTS = 400_000
MAX_CACHED_FRAGMENT_LENGTH = 48

# The two preprocessing pipelines in which a space before non-whitespace is a token boundary.
BYTE_LEVEL_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Possible leading bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """The JSON definition of a `tokenizers` BPE tokenizer."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a tokenizer file from `folder`, which defaults to $TOKENIZER_DIR."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@lru_cache(maxsize=2)
def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the pre-tokens that the BPE merges encode as exactly one token."""
    tokenizer = vocabulary.tokenizer()
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    candidates = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with each text's token count, excluding BOS and EOS tokens.

    A special token appearing in a text counts as one. Null and empty texts count as 0, long texts
    are not truncated, and duplicate rows are counted independently. An existing `n_tokens` column
    is replaced, all others are kept, and empty input gives empty output. No shuffle is required.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, whole_tokens(vocabulary))
    )

    def count_batch(texts: TextBatch) -> pa.Array:
        vocabulary, single_tokens = broadcast.value
        return pa.array(_get_encoder(vocabulary).counts(texts, single_tokens))

    return documents.withColumn(
        "n_tokens", map_texts(text, count_batch, "long", SLICE_BYTES)
    )


def encode_token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as packed little-endian uint32 token ids, excluding BOS and EOS tokens."""
    broadcast = SparkSession.active().sparkContext.broadcast(vocabulary)
    return map_texts(
        text,
        lambda texts: _get_encoder(broadcast.value).ids(texts),
        "binary",
        SLICE_BYTES,
    )


class _Encoder:
    """A per-worker tokenizer that caches token ids and counts by fragment."""

    def __init__(self, vocabulary: Vocabulary):
        config = json.loads(vocabulary.definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._tokenizer = vocabulary.tokenizer()
        self._known_ids: dict[bytes, bytes] = {}
        self._known_counts: dict[bytes, int] = {}
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._added_are_literal = not any(
            token["normalized"] for token in config["added_tokens"]
        )
        self._opens_fragment = np.full(256, _can_split_at_spaces(config))
        self._opens_fragment[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        # Byte-level tokens reproduce the text exactly, with one character per byte.
        self._spells_text = _get_preprocessing_steps(config) == BYTE_LEVEL_STEPS
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token.encode() if token in added_tokens else token)
            for token in token_to_id
        ]

    def ids(self, texts: TextBatch) -> pa.Array:
        fragments, text_offsets = self._fragments(texts)
        fragment_tokens = _get_or_compute(fragments, self._known_ids, self._encode)
        ids = TextBatch.of(
            pa.array(fragment_tokens, pa.large_binary()).take(fragments.indices)
        )
        return (
            TextBatch(ids.data, ids.offsets[text_offsets]).to_arrow().cast(pa.binary())
        )

    def counts(self, texts: TextBatch, single_tokens: frozenset[str]) -> np.ndarray:
        fragments, text_offsets = self._fragments(texts)
        fragment_counts = _get_or_compute(
            fragments, self._known_counts, partial(self._count, single_tokens)
        )
        counts = np.array(fragment_counts, np.int64)[fragments.indices.to_numpy()]
        return np.diff(lengths_to_offsets(counts)[text_offsets])

    def _fragments(self, texts: TextBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all fragments in order, and the index of each text's first fragment."""
        is_boundary = self._cuts(texts)
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary)
        fragments = TextBatch(texts.data, starts).to_arrow().dictionary_encode()
        return fragments, np.searchsorted(starts, texts.offsets)

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return a per-byte mask of the spaces that no token can span."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(texts.data[:-1] == 0x20)
        is_boundary[spaces] = self._opens_fragment[texts.data[spaces + 1]]
        is_boundary[texts.offsets - 1] = False
        return is_boundary

    def _encode(self, fragments: list[str]) -> Iterable[bytes]:
        """Return each fragment's token ids, batching calls for byte-level tokenizers."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        if not self._spells_text:
            return (
                np.array(encode(fragment).ids, "<u4").tobytes()
                for fragment in fragments
            )
        batch = TextBatch.of(pa.array(fragments, pa.large_string()))
        is_chunk_boundary = ~self._cuts(batch)[batch.offsets]
        is_chunk_boundary[::FRAGMENTS_PER_CALL] = True
        chunks = TextBatch(batch.data, batch.offsets[is_chunk_boundary])
        ids = np.fromiter(
            chain.from_iterable(encode(chunk.decode()).ids for chunk in chunks), "<u4"
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), batch.offsets
        )
        return TextBatch(ids.view(np.uint8), token_offsets * ids.itemsize)

    def _count(
        self, single_tokens: frozenset[str], fragments: list[str]
    ) -> Iterable[int]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        use_fast_path = pre_tokenizer is not None and self._added_are_literal
        for fragment in fragments:
            if use_fast_path and not self._added.search(fragment):
                normalized = (
                    fragment
                    if normalizer is None
                    else normalizer.normalize_str(fragment)
                )
                pre_tokens = pre_tokenizer.pre_tokenize_str(normalized)
                yield sum(
                    [
                        1 if word in single_tokens else len(tokenize(word))
                        for word, _ in pre_tokens
                    ]
                )
            else:
                yield len(self._tokenizer.encode(fragment, add_special_tokens=False))


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


def _get_or_compute(
    fragments: pa.DictionaryArray,
    cache: dict,
    compute_fn: Callable[[list[str]], Iterable],
) -> list:
    """Return the value for each distinct fragment, caching short ones that occur more than once.

    A full cache evicts its newer half, since the older half holds the common fragments.
    """
    keys = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
    frequencies = np.bincount(fragments.indices.to_numpy()).tolist()
    values = list(map(cache.get, keys))
    cache_misses = [index for index, value in enumerate(values) if value is None]
    computed = compute_fn(
        [keys[index].decode(errors="replace") for index in cache_misses]
    )
    for index, value in zip(cache_misses, computed, strict=True):
        values[index] = value
        if frequencies[index] > 1 and len(keys[index]) <= MAX_CACHED_FRAGMENT_LENGTH:
            cache[keys[index]] = value
    if len(cache) > MAX_CACHED_FRAGMENTS:
        while len(cache) > MAX_CACHED_FRAGMENTS // 2:
            cache.popitem()
    return values


def _get_preprocessing_steps(config: dict) -> list[dict]:
    """Return the normalizer and pre-tokenizer steps that run before the BPE merges."""
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(steps_key, [config[stage]])
    return [{key: step[key] for key in step if key != "trim_offsets"} for step in steps]


def _can_split_at_spaces(config: dict) -> bool:
    """Return whether texts can safely be split into fragments. If not, they are encoded whole."""
    return _get_preprocessing_steps(config) in (
        BYTE_LEVEL_STEPS,
        WORD_LEVEL_STEPS,
    ) and not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
