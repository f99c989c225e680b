import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby
from math import prod
from operator import le, sub

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankweave.llm import queries, tokens
from rankweave.llm.kernels.bin_packing import PackingLimits, pack_examples
from rankweave.llm.kernels.text import Texts
from rankweave.llm.packing import pack_conversations, pack_documents
from rankweave.session import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    corpus,
    make_edge_case_rows,
    random_text,
)

FRAGMENTS = [*"aZ.,'s#1 \n\v\u00a0\u0301Σ漢🙂\0", "'ll", "<|endoftext|>", "word", ". "]


def load_tokenizer(name: str = queries.VOCABULARY_FILE) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encode():
    tokenizer = load_tokenizer()
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_vocabulary(spark)


def group_contiguous_pieces(
    pieces: list[dict], key_col: str, position_col: str
) -> list[list[dict]]:
    """Group pieces by example or sequence and assert that each group is contiguous."""
    ordered = sorted(pieces, key=lambda piece: (piece[key_col], piece[position_col]))
    groups = [
        list(group) for _, group in groupby(ordered, lambda piece: piece[key_col])
    ]
    for group in groups:
        ends = np.cumsum([piece["length"] for piece in group]).tolist()
        assert [piece[position_col] for piece in group] == [0, *ends[:-1]]
    return groups


def unpack_examples(pieces: list[dict], name: str, limits: PackingLimits) -> Counter:
    """Assert that every sequence is within the limits, then reassemble the examples."""
    for sequence in group_contiguous_pieces(pieces, "sequence_id", "offset"):
        assert len(sequence) <= limits.segments
        assert sum(piece["length"] for piece in sequence) <= limits.tokens
        assert sum(sum(piece["loss_mask"]) for piece in sequence) <= limits.loss_tokens
    examples = Counter()
    for example in group_contiguous_pieces(pieces, "example_id", "start"):
        ids, mask = (
            b"".join(piece[field] for piece in example)
            for field in ("ids", "loss_mask")
        )
        assert example[0]["n_tokens"] == len(mask)
        examples[example[0][name], tuple(np.frombuffer(ids, "<u4").tolist()), mask] += 1
    return examples


def make_chat_df(spark, rows: list[tuple]):
    """Build a DataFrame of chat turns with extra columns whose names collide with the packer's."""
    turns = create_small_dataframe(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    extra_columns = (
        *CONFLICTING_COLUMNS,
        "doc_id",
        "part",
        "weight",
        "n",
        "texts",
        "shard",
    )
    return turns.selectExpr("*", *(f"'other' AS `{name}`" for name in extra_columns))


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 20)
    tokenizer = load_tokenizer(name)
    encoder = tokens.Encoder(tokenizer.to_str())

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_same_token_ids(texts):
        encoded = encoder.encode(Texts.of(pa.array(texts))).each()
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected

    assert_same_token_ids()


def test_wordwise_encoding_matches_tokenizer_for_plain_letter_pairs(encode):
    letters = tokens.PLAIN_LETTERS
    rng = np.random.default_rng(0)
    words = [
        f"{prefix}{letter}!"
        for letter in letters
        for prefix in rng.choice([*letters], 20)
    ]
    encoder = tokens.Encoder(load_tokenizer().to_str())
    assert encoder._is_wordwise
    ids = encoder.encode(Texts.of(pa.array([" ".join(words)]))).data
    assert tuple(np.frombuffer(ids, "<u4").tolist()) == encode(" ".join(words))[:-1]


def test_dot_product_heuristic_pairs_complementary_examples():
    """Two examples contain only loss tokens and two contain none; a sequence fits one of each."""
    loss_mask = np.repeat([True, True, False, False], 5)
    limits = PackingLimits(tokens=10, segments=2, loss_tokens=5, max_padding=None)
    placements = list(pack_examples(np.arange(0, 21, 5), loss_mask, limits))
    assert placements == [(0, 5, 0, 0), (10, 15, 0, 5), (5, 10, 1, 0), (15, 20, 1, 5)]


@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=6), min_size=1, max_size=20)
)
@settings(deadline=None)
def test_each_step_selects_feasible_example_with_largest_dot_product(examples):
    limits = (16, 4, 7)
    offsets = np.cumsum([0, *map(len, examples)])
    pending = {
        start: (len(mask), 1, sum(mask)) for start, mask in zip(offsets, examples)
    }
    total_demands = map(sum, zip(*pending.values()))
    weights = [
        Fraction(demand, limit**3) for demand, limit in zip(total_demands, limits)
    ]

    def score_candidates(capacity: tuple) -> dict:
        feasible = {
            start: demand
            for start, demand in pending.items()
            if all(map(le, demand, capacity))
        }
        return {
            start: sum(map(prod, zip(weights, capacity, demand)))
            for start, demand in feasible.items()
        }

    placements = pack_examples(
        offsets, np.concatenate(examples), PackingLimits(*limits, max_padding=None)
    )
    for _, pieces in groupby(placements, lambda piece: piece[2]):
        capacity = limits
        for start, end, _, offset in pieces:
            assert score_candidates(capacity)[start] == max(
                score_candidates(capacity).values()
            )
            assert (offset, end - start) == (limits[0] - capacity[0], pending[start][0])
            capacity = tuple(map(sub, capacity, pending.pop(start)))
        assert not score_candidates(capacity)
    assert not pending


@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=30), min_size=1, max_size=20),
    st.builds(PackingLimits, *[st.integers(1, 12)] * 3, st.none() | st.integers(0, 3)),
)
@settings(deadline=None)
def test_every_token_is_packed_once_within_limits(examples, limits):
    offsets = np.cumsum([0, *map(len, examples)])
    loss_mask = np.concatenate(examples)
    placements = list(pack_examples(offsets, loss_mask, limits))
    covered = [
        token for start, end, *_ in sorted(placements) for token in range(start, end)
    ]
    assert covered == list(range(offsets[-1]))
    assert set(offsets[:-1]) <= {start for start, *_ in placements}
    for _, pieces in groupby(placements, lambda piece: piece[2]):
        masks = [loss_mask[start:end] for start, end, *_ in pieces]
        assert len(masks) <= limits.segments and all(map(len, masks))
        assert (
            sum(map(len, masks)) <= limits.tokens
            and sum(map(sum, masks)) <= limits.loss_tokens
        )


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, encode, as_if_huge):
    rows = (
        make_edge_case_rows()
        + [(n, random_text(n, 3 * n)) for n in range(60)]
        + [(77, random_text(77, 30))] * 60
    )
    limits = PackingLimits(tokens=512, segments=6, loss_tokens=512)
    pieces = pack_documents(corpus(spark, rows), vocabulary, limits, shard_bytes=8000)
    expected = Counter(
        (row[0], ids := encode(row[1]), b"\1" * len(ids)) for row in rows
    )
    assert unpack_examples(pieces.toArrow().to_pylist(), "doc_id", limits) == expected


def test_packing_is_independent_of_partitioning(spark, vocabulary):
    rows = [(n, random_text(n, 5 * n)) for n in range(80)]
    single_partition_result, multi_partition_result = (
        pack_documents(corpus(spark, rows, n), vocabulary, shard_bytes=40_000)
        for n in (1, 7)
    )
    assert_same_rows(single_partition_result, collect_rows(multi_partition_result))


def test_conversations_are_not_split_and_loss_applies_only_to_assistant_turns(
    spark, vocabulary, encode
):
    # Synthetic chat turns.
    conversations = {
        n: (random_text(n, 1 + n % 7), random_text(100 + n, 1 + n % 11))
        for n in range(50)
    }
    rows = [
        (n, t, ("user", "assistant")[t], conversations[n][t])
        for t in (1, 0)
        for n in conversations
    ]
    rows += [rows[0], (None, 0, "assistant", "stray"), (3, None, None, None)]
    limits = PackingLimits(tokens=128, segments=4, loss_tokens=64, max_padding=None)
    pieces = (
        pack_conversations(make_chat_df(spark, rows), vocabulary, limits)
        .toArrow()
        .to_pylist()
    )

    expected = Counter(
        [(None, encode("stray"), b"\1" * len(encode("stray"))), (3, (2,), b"\0")]
    )
    for n, (prompt, response) in conversations.items():
        mask = bytes(len(encode(prompt))) + b"\1" * len(encode(response))
        expected[n, encode(prompt) + encode(response), mask] += 1
    assert unpack_examples(pieces, "conv_id", limits) == expected
    assert len(pieces) == len(expected)


def test_conversation_is_split_only_when_it_exceeds_sequence_limits(
    spark, vocabulary, encode
):
    # Synthetic chat turns.
    rows = [(1, 1023, "user", "why"), (1, 1024, "assistant", "because")] * 200
    rows += [(2, 0, "assistant", random_text(0, 20_000))]
    rows += [(3, n, "user", random_text(n, 2)) for n in range(300)]
    limits = PackingLimits(tokens=64, segments=4, loss_tokens=48, max_padding=None)
    pieces = pack_conversations(
        make_chat_df(spark, rows), vocabulary, limits, shard_bytes=20_000
    )
    examples = defaultdict(list)
    for conv_id, ids, _ in unpack_examples(
        pieces.toArrow().to_pylist(), "conv_id", limits
    ).elements():
        examples[conv_id].append(ids)

    assert examples[1] == [encode("why") + encode("because")]
    assert pieces.filter("conv_id = 1").count() == 1
    assert examples[2] == [encode(random_text(0, 20_000))]
    remaining_ids = sum((encode(random_text(n, 2)) for n in range(300)), ())
    for _ in examples[3]:
        remaining_ids = remaining_ids[
            len(next(ids for ids in examples[3] if remaining_ids[: len(ids)] == ids)) :
        ]
    assert len(examples[3]) in (4, 5) and not remaining_ids


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_rows(pack_documents(corpus(spark, []), vocabulary)) == []
    assert collect_rows(pack_conversations(make_chat_df(spark, []), vocabulary)) == []


def test_document_query_has_correct_checksums_and_low_padding(spark, small_dir, encode):
    token_ids = {
        row[0]: encode(row[1])
        for row in collect_rows(queries.read_corpus(spark, small_dir))
    }
    pieces = queries.pack_corpus(spark, small_dir).toArrow().to_pylist()
    for doc_id, start, length, checksum, doc_tokens, *_ in map(dict.values, pieces):
        assert doc_tokens == len(token_ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert len(group_contiguous_pieces(pieces, "doc_id", "start")) == len(token_ids)
    assert sum(piece["length"] for piece in pieces) == n_tokens
    assert (
        len(group_contiguous_pieces(pieces, "sequence_id", "offset"))
        <= n_tokens / 4088 + 1
    )


def test_conversation_query_packs_every_token(spark, small_dir, encode):
    turns = collect_rows(
        queries.read_corpus(spark, small_dir, "conversations").select("text")
    )
    pieces = queries.pack_instructions(spark, small_dir).toArrow().to_pylist()
    examples = unpack_examples(
        pieces, "conv_id", PackingLimits(segments=16, loss_tokens=3584)
    )
    assert sum(len(ids) for _, ids, _ in examples) == sum(
        len(encode(text)) for [text] in turns
    )
