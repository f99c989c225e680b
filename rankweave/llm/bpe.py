"""Byte-pair encoding (BPE) of documents and decoding of token ids.

Output matches the ``tokenizers`` library for a byte-level BPE definition, with no special token
insertion, truncation or padding. The vocabulary is serialized with each task, and no shuffle is
needed. Each task splits its texts into chunks (:mod:`~rankweave.llm.kernels.pretokenizer`), applies
BPE merges to the words of each distinct chunk (:mod:`~rankweave.llm.kernels.rank_array`) and reuses
the resulting ids for every occurrence.

Token ids are a binary column of little-endian unsigned 32-bit integers, as in packed sequences.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from rankweave.kernels.arrays import Batches
from rankweave.llm.corpus import doc_id, bind_to_text_session, text_or_empty
from rankweave.llm.kernels.pretokenizer import (
    BYTE_TO_UNICODE,
    Pretokenizer,
    ByteLevelWords,
    flatten_steps,
)
from rankweave.llm.kernels.rank_array import MergeTable, merge_words
from rankweave.llm.kernels.runs import (
    count_per_group,
    lengths_to_offsets,
    slices_by_size,
)
from rankweave.llm.kernels.text import Texts, block_slices
from rankweave.llm.tokens import ID_TYPE

BLOCK_BYTES = 2**21
UNSUPPORTED_MODEL_OPTIONS = "dropout", "continuing_subword_prefix", "ignore_merges"
UNSUPPORTED_TOKEN_OPTIONS = "single_word", "lstrip", "rstrip", "normalized"


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder for a single vocabulary.

    Each input row produces one output row, so duplicates are preserved and empty input gives empty
    output. Null texts and ids are treated as empty, a null ``doc_id`` is passed through, and other
    columns are ignored. Ties in merge rank within a word go to the leftmost pair. Texts of any
    length are merged block by block, but each text and its results are held fully in memory, which
    takes about ten times the size of the text.
    """

    pretokenizer: Pretokenizer
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str) -> BytePairCodec:
        """Load a codec from a ``tokenizers`` file, which only needs to exist on the driver."""
        return cls.of(json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def of(cls, definition: dict) -> BytePairCodec:
        """Build a codec from a parsed definition, raising if it cannot be reproduced exactly."""
        _require_supported(definition)
        vocab = definition["model"]["vocab"]
        merge_rules = definition["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in merge_rules
        )
        merges = MergeTable.of(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )

        tokens = {token_id: token for token, token_id in vocab.items()}
        tokens |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        to_bytes, separator = (
            (_make_token_decoder(), b"")
            if definition["decoder"]
            else (str.encode, b" ")
        )
        token_bytes = [
            to_bytes(tokens[n]) if n in tokens else None for n in range(max(tokens) + 2)
        ]
        token_bytes = pa.array(token_bytes, pa.large_binary())
        return cls(Pretokenizer(definition), merges, token_bytes, separator)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, ids)`` for each text. Added tokens in a text map to their own ids."""
        return _map_values(
            docs, _valid_text(), lambda texts: [self._encode(texts)], "ids binary"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``, skipping unknown ids.

        With a byte-level decoder, this restores the original text. If the definition has no
        decoder, the raw vocabulary tokens are joined with spaces.
        """
        return _map_values(
            encoded, col("ids"), lambda ids: [self._decode(ids)], "text string"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one pass, returning ``(doc_id, ids, decoded)``."""

        def encode_and_decode(texts: Texts) -> list[pa.Array]:
            ids = self._encode(texts)
            return [ids, self._decode(Texts.of(ids))]

        return _map_values(
            docs, _valid_text(), encode_and_decode, "ids binary, decoded string"
        )

    def _encode(self, texts: Texts) -> pa.Array:
        chunks = self.pretokenizer.cut(texts)
        parts = [pa.array([], pa.binary())]
        for block in slices_by_size(chunks.ends - chunks.starts, 2 * BLOCK_BYTES):
            block_chunks = chunks._replace(
                starts=chunks.starts[block], ends=chunks.ends[block]
            )
            distinct, codes = block_chunks.encode()
            parts.append(
                self._encode_chunks(distinct.cast(pa.large_string())).take(codes)
            )
        data, offsets = Texts.of(pa.concat_arrays(parts))
        return Texts(data, offsets[chunks.offsets]).column()

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = self.pretokenizer.is_plain(chunks)
        plain_ids = self._merge(self.pretokenizer.spell_plain(chunks.filter(is_plain)))
        other_ids = self._merge(self.pretokenizer.spell(chunks.filter(~is_plain)))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _merge(self, words: ByteLevelWords) -> pa.Array:
        ids, counts = merge_words(words.tokens, words.word_offsets, self.merges)
        chunk_offsets = lengths_to_offsets(counts)[words.chunk_offsets]
        return Texts.of_numbers(ids.astype(ID_TYPE), chunk_offsets).column()

    def _decode(self, encoded: Texts) -> pa.Array:
        if (encoded.offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"ids must take {ID_TYPE.itemsize} bytes each")
        ids = np.minimum(np.frombuffer(encoded.data, ID_TYPE), len(self.spellings) - 1)
        is_known = self.spellings.is_valid().to_numpy(zero_copy_only=False)[ids]
        offsets = lengths_to_offsets(
            count_per_group(is_known, encoded.offsets // ID_TYPE.itemsize)
        )
        tokens = pa.LargeListArray.from_arrays(
            offsets, self.spellings.take(ids[is_known])
        )
        joined = pc.binary_join(tokens, pa.scalar(self.separator, pa.large_binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            # A token can end partway through a multi-byte character, leaving invalid UTF-8.
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


def _map_values(
    rows: DataFrame,
    value: Column,
    kernel: Callable[[Texts], list[pa.Array]],
    schema: str,
) -> DataFrame:
    names = ["doc_id", *(column.split()[0] for column in schema.split(","))]

    def apply_kernel(batches: Batches) -> Batches:
        for doc_ids, values in (batch.columns for batch in batches):
            for block in block_slices(values, BLOCK_BYTES):
                yield pa.record_batch(
                    [doc_ids[block], *kernel(Texts.of(values[block]))], names
                )

    projected = bind_to_text_session(rows.select(doc_id(), value))
    return projected.mapInArrow(apply_kernel, f"doc_id bigint, {schema}")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _make_token_decoder() -> Callable[[str], bytes]:
    """Build a token-to-bytes decoder. Tokens outside the byte-level alphabet fall back to UTF-8."""
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}

    def decode_token(token: str) -> bytes:
        byte_values = [char_to_byte.get(char) for char in token]
        return token.encode() if None in byte_values else bytes(byte_values)

    return decode_token


def _require_supported(definition: dict) -> None:
    model = definition["model"]
    steps = flatten_steps(definition["pre_tokenizer"])
    if model.get("type") != "BPE" or not steps or steps[-1]["type"] != "ByteLevel":
        raise ValueError("the definition is not that of a byte-level BPE tokenizer")
    unsupported = [name for name in UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in definition["added_tokens"]:
        unsupported += [name for name in UNSUPPORTED_TOKEN_OPTIONS if token.get(name)]
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"{definition['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
