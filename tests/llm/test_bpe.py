"""Test that the BPE codec matches the tokenizers library. All texts are synthetic."""

import json
import os
from functools import cache
from hashlib import sha256
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankweave.llm import bpe, queries
from rankweave.llm.bpe import BytePairCodec
from rankweave.llm.kernels import rank_array
from rankweave.llm.kernels.runs import lengths_to_offsets
from rankweave.llm.kernels.text import Texts
from rankweave.session import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows

WORD_ENDS, BYTES = FILES = "word_bpe_49k.json", "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0",
    *map(chr, [0x1680, 0x2003, 0x2028, 0x205F, 0x3000, 0x301, 0x338]),
    *".,;!?'<|>=1²éàßİΣрж漢🙂",
    *[
        "  ",
        "the",
        "The",
        "ing",
        "'s",
        "'LL",
        "</w>",
        chr(0x1100) + chr(0x1161),
        "ΟΔΟΣ",
        "aaa",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def load_tokenizer_definition(name: str) -> dict:
    return json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
    )


@cache
def both(name: str) -> tuple[BytePairCodec, Tokenizer]:
    definition = load_tokenizer_definition(name)
    return BytePairCodec.of(definition), Tokenizer.from_str(json.dumps(definition))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def round_trip_with_library(
    tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return packed(ids), tokenizer.decode(ids, skip_special_tokens=False)


def round_trip_with_codec(
    codec: BytePairCodec, batch: list[str]
) -> list[tuple[bytes, str]]:
    ids = codec._encode(Texts.of(pa.array(batch, pa.string())))
    return list(zip(ids.to_pylist(), codec._decode(Texts.of(ids)).to_pylist()))


@pytest.mark.parametrize("name", FILES)
@deterministic_settings
@given(some=st.lists(texts, min_size=1, max_size=8))
def test_matches_library_on_arbitrary_text(name, some):
    codec, tokenizer = both(name)
    assert round_trip_with_codec(codec, some) == [
        round_trip_with_library(tokenizer, text) for text in some
    ]


@pytest.mark.parametrize("name", FILES)
def test_matches_library_on_all_fragment_triples(name):
    codec, tokenizer = both(name)
    batch = [
        "".join(a + b + c + "x" for c in FRAGMENTS)
        for a in FRAGMENTS
        for b in FRAGMENTS
    ]
    assert round_trip_with_codec(codec, batch) == [
        round_trip_with_library(tokenizer, text) for text in batch
    ]


@deterministic_settings
@given(
    words=st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=14), max_size=6),
    pairs=st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=25, unique=True
    ),
    short_bytes=st.sampled_from([0, 5, 256]),
)
def test_array_and_heap_merges_match_brute_force(words, pairs, short_bytes):
    merges = {pair: 2 + rank % 4 for rank, pair in enumerate(pairs)}

    def brute_force_merge(symbols: list[int]) -> list[int]:
        adjacent = enumerate(zip(symbols, symbols[1:]))
        if not (
            candidates := [
                (pairs.index(pair), pos) for pos, pair in adjacent if pair in merges
            ]
        ):
            return symbols
        rank, pos = min(candidates)
        return brute_force_merge(
            [*symbols[:pos], merges[pairs[rank]], *symbols[pos + 2 :]]
        )

    table = rank_array.MergeTable.of((*pair, merges[pair]) for pair in pairs)
    tokens = np.array(sum(words, []))
    offsets = lengths_to_offsets([*map(len, words)])
    with mock.patch.object(rank_array, "SHORT_WORD_BYTES", short_bytes):
        ids, counts = rank_array.merge_words(tokens, offsets, table)
    assert ids.tolist() == sum(map(brute_force_merge, words), [])
    assert counts.tolist() == [len(brute_force_merge(word)) for word in words]


@pytest.mark.parametrize("name", FILES)
def test_handles_edge_case_rows_and_very_long_words(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 20_000)
    codec, tokenizer = both(name)
    rows = [
        *make_edge_case_rows(),
        (1, "ab" * 100_000 + " " + "=" * 70_001),
        (2, "x<|endoftext|>y"),
    ]
    expected = [(row[0], *round_trip_with_library(tokenizer, row[1])) for row in rows]
    assert_same_rows(codec.round_trip(corpus(spark, rows)), expected)
    assert codec.round_trip(corpus(spark, [])).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    codec = both(BYTES)[0]
    rows = make_edge_case_rows()
    decoded_df = codec.decode(codec.encode(corpus(spark, rows)))
    assert_same_rows(decoded_df, [(row[0], row[1] or "") for row in rows])


@pytest.mark.parametrize("name", FILES)
def test_decode_handles_unknown_ids_invalid_utf8_and_nulls(spark, name):
    codec, tokenizer = both(name)
    id_lists = [
        [],
        [2**32 - 1],
        [158, 60_000, 224, 262],
        [172, 253, 32],
        [49407, 50256],
    ]
    rows = [(None, None), *enumerate(map(packed, id_lists))]
    expected = [
        (None, ""),
        *enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False)),
    ]
    assert_same_rows(
        codec.decode(create_small_dataframe(spark, rows, "doc_id bigint, ids binary")),
        expected,
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    codec = both(BYTES)[0]
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert codec.round_trip(malformed_df).first().decoded == "a�b"


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_texts_are_not_split_when_pre_tokenizer_crosses_word_boundaries(change):
    definition = load_tokenizer_definition(BYTES)
    definition["pre_tokenizer"] |= change
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    batch = ["one two,\nthree.", "", "word"]
    expected = [round_trip_with_library(tokenizer, text) for text in batch]
    assert round_trip_with_codec(BytePairCodec.of(definition), batch) == expected


def test_rejects_unsupported_tokenizer_definitions():
    definition = load_tokenizer_definition(BYTES)
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec.of(definition | {"model": definition["model"] | {"dropout": 0.1}})
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.of(definition | {"pre_tokenizer": None})


def test_query_matches_library_digests_and_preserves_session_config(spark, small_dir):
    spark = spark.newSession()
    original_conf, expected = spark.conf.getAll, []
    for doc_id, text in collect_rows(
        queries.read_corpus(spark, small_dir).select("doc_id", "text")
    ):
        ids, decoded = round_trip_with_library(both(WORD_ENDS)[1], text)
        digests = (sha256(value).hexdigest() for value in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(queries.encode_and_decode(spark, small_dir), expected)
    assert spark.conf.getAll == original_conf
