"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from rankweave.llm.corpus import apply_text_kernel
from rankweave.llm.kernels.runs import lengths_to_offsets, concat_ranges
from rankweave.llm.kernels.text import WORD_CLASSES, Texts

ID_TYPE = np.dtype("<u4")
ENCODER_BLOCK_BYTES = 2**20
WORDS_PER_CALL = 256
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_BYTES = 64

# Latin, Greek and Cyrillic letters that normalize to a single letter regardless of context.
PLAIN_LETTERS = "".join(
    char
    for char in map(chr, [*range(0x180), *range(0x386, 0x460)])
    if char.lower().isalpha()
)
PLAIN_WORD = re.compile(f"[{PLAIN_LETTERS}]+")
PUNCTUATION_CLASSES = bytes(byte in b"!#$%&*,.:;?" for byte in range(256))
ASCII_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))

# Sample text used to detect whether a tokenizer encodes each word independently.
PROBE_TEXT = (
    "It's 12.50, isn't it?!\n\tÉcole  naïve,\r\nMcCoy ΟΔΟΣ İs end. 漢字 (a+b)=c; "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer broadcast to the executors, and its end-of-text token id."""

    shared: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Read and broadcast a vocabulary file, which only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(spark.sparkContext.broadcast({"definition": definition}), end_id)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` after each text, and the token count per text.

        Runs inside a task.
        """
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        encoded = state["encoder"].encode(texts)
        offsets = encoded.offsets // ID_TYPE.itemsize
        ids = np.insert(np.frombuffer(encoded.data, ID_TYPE), offsets[1:], self.end_id)
        return ids, np.diff(offsets) + 1

    def count(self) -> Column:
        """Return the token count of ``text``, including ``end_id``. A null text counts as 1."""
        return apply_text_kernel(
            lambda texts: pa.array(self.encode(texts)[1]), "bigint", ENCODER_BLOCK_BYTES
        )


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer drops whitespace and splits off punctuation, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded once, and words made of plain letters are
    passed directly to the tokenizer's model. Together these make encoding several times faster.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in PLAIN_LETTERS
        }
        probe = Texts.of(pa.array([PROBE_TEXT]))
        self._is_wordwise = self._by_word(probe).data == self._by_text(probe).data

    def encode(self, texts: Texts) -> Texts:
        """Return the token ids of each text as little-endian bytes."""
        return self._by_word(texts) if self._is_wordwise else self._by_text(texts)

    def _by_text(self, texts: Texts) -> Texts:
        strings = [text.decode(errors="replace") for text in texts.each()]
        encoded = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encoded]
        return Texts.of(pa.array(ids, pa.binary()))

    def _by_word(self, texts: Texts) -> Texts:
        words = texts.split_runs(_classify_word_bytes(texts))
        vocabulary, codes = words.encode()
        distinct_words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct_words))
        cache_misses = [code for code, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            chunk = cache_misses[start : start + WORDS_PER_CALL]
            for code, encoded in zip(
                chunk, self._encode_words([distinct_words[code] for code in chunk])
            ):
                ids[code] = encoded
                if len(distinct_words[code]) <= MAX_CACHED_WORD_BYTES:
                    self._known[distinct_words[code]] = encoded
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries: common words appear early, so these are least likely to recur.
            while len(self._known) > MAX_CACHED_WORDS * 3 // 4:
                self._known.popitem()
        encoded_words = Texts.of(pa.array(ids, pa.large_binary()).take(codes))
        return Texts(encoded_words.data, encoded_words.offsets[words.offsets])

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        strings = [word.decode(errors="replace") for word in words]
        tokenize = self._model.tokenize
        is_plain = list(map(PLAIN_WORD.fullmatch, strings))
        fallback_ids = iter(
            self._in_full([word for word, plain in zip(strings, is_plain) if not plain])
        )

        def encode_with_model(word: str) -> bytes:
            ids = [token.id for token in tokenize(word.translate(self._spelling))]
            return struct.pack(f"<{len(ids)}I", *ids)

        return [
            encode_with_model(word) if plain else next(fallback_ids)
            for word, plain in zip(strings, is_plain)
        ]

    def _in_full(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        ids = np.array(encoded.ids, ID_TYPE).tobytes()
        return Texts(ids, lengths_to_offsets(counts) * ID_TYPE.itemsize).each()

    def _as_model_input(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def _classify_word_bytes(texts: Texts) -> np.ndarray:
    """Classify bytes so that punctuation between a letter and whitespace forms a separate word."""
    byte_classes = texts.classify(WORD_CLASSES).copy()
    punctuation = texts.split(PUNCTUATION_CLASSES)
    after_letter = texts.classify(ASCII_LETTERS)[punctuation.starts - 1] == 1
    is_trailing = after_letter & (byte_classes.take(punctuation.ends, mode="clip") == 0)
    byte_classes[
        concat_ranges(
            punctuation.starts[is_trailing],
            (punctuation.ends - punctuation.starts)[is_trailing],
        )
    ] = 2
    return byte_classes
