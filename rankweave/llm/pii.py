"""Pseudonymize PII and secrets with realistic surrogate values.

Names, e-mail and IP addresses, phone, card, account and social security numbers, passwords and
keys are replaced with synthetic values of the same type, format, script and gender. The following
guarantees hold across the corpus:

- an entity always maps to the same surrogate, regardless of spacing or capitalization;
- distinct entities map to distinct surrogates;
- no surrogate matches an entity found in the corpus, except for initials, which are permuted.

Surrogates are derived from a keyed hash and reveal nothing about the originals without the key.
Tables on shared storage contain only keyed digests and entity shapes, never the raw values.
"""

import hmac
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from rankweave.kernels.arrays import Batches
from rankweave.llm.corpus import (
    DOC_KEY,
    Workspace,
    doc_id,
    doc_key,
    bind_to_text_session,
    bloom_filter_join,
    apply_text_kernel,
)
from rankweave.llm.kernels.entities import (
    Mention,
    find_mentions,
    drop_overlapping_spans,
)
from rankweave.llm.kernels.name_words import GIVEN_NAMES
from rankweave.llm.kernels.names import (
    INITIAL,
    NameRecognizer,
    NameWord,
    fold_case_and_accents,
)
from rankweave.llm.kernels.surrogates import (
    generate_surrogate,
    substitute_initial,
    render_surrogate,
    get_mention_shape,
)
from rankweave.llm.kernels.text import Texts
from rankweave.llm.person_names import NameFinder
from rankweave.operators.joins import skew_join
from rankweave.storage import materialize

FORMAT_COLUMNS = ["kind", "kept", "shape"]
SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
# ``standing`` and the fields after it are null except for words in candidate name spans.
MENTIONS_TYPE = pa.list_(
    pa.struct(
        SPAN_FIELDS
        + [(name, pa.string()) for name in ("kept", "shape", "entity", "standing")]
        + [("is_supported", pa.bool_()), ("span", pa.int32()), ("key", pa.int64())]
    )
)
RESULT_SCHEMA = "doc_id bigint, text string, entities array<struct<start: int, end: int, kind: string>>"


class OutOfSurrogatesError(RuntimeError):
    """Raised when the corpus uses so many values of one format that no unused surrogate remains."""


@dataclass(frozen=True)
class Pseudonymizer:
    """Replaces entities with surrogates derived from a secret ``key``.

    Names are detected by a preceding title, a leading word in ``given_names`` (lowercase names
    mapped to "f" or "m"), or corpus-wide word statistics (:mod:`~rankweave.llm.person_names`).
    Their words are then replaced in all texts. If two entities generate the same surrogate, it is
    assigned to the one with the smaller digest. :class:`OutOfSurrogatesError` is raised if
    collisions remain after ``max_attempts`` attempts.
    """

    key: bytes = field(repr=False)
    given_names: Mapping[str, str] = field(default_factory=GIVEN_NAMES.copy, repr=False)
    max_attempts: int = 40

    def __post_init__(self):
        if not self.key:
            raise ValueError("surrogates need a secret key")

    def replace(self, docs: DataFrame) -> DataFrame:
        """Pseudonymize every row and return ``(doc_id, text, entities)``.

        ``entities`` holds the surrogate spans in the output text. Texts without entities, including
        null and empty ones, are returned unchanged.
        """
        texts = bind_to_text_session(
            docs.select(doc_id(), *doc_key(), col("text").cast("string"))
        )
        with Workspace(docs.sparkSession) as workspace:
            mentions = self._mentions(texts, workspace)
            entities = mentions.where(f"kind != '{INITIAL}'").groupBy("entity")
            entities = entities.agg(F.max(struct(FORMAT_COLUMNS)).alias("form")).select(
                "entity", "form.*"
            )
            surrogates = self._assign(workspace.keep(entities), workspace)
            edits = collect_set(struct("start", "end", "kind", "surrogate")).alias(
                "edits"
            )
            edits = (
                skew_join(mentions, surrogates, "entity", "left")
                .groupBy(DOC_KEY)
                .agg(edits)
            )
            edits = materialize(workspace.keep(edits))
        return bloom_filter_join(texts, edits, DOC_KEY, "left").mapInArrow(
            self._rewrite, RESULT_SCHEMA
        )

    def _mentions(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        finder = NameFinder(
            partial(self._digest, "name", ""), int(self._digest("words")[:16], 16)
        )
        detect = partial(self._find, NameRecognizer(self.given_names), finder)
        mentions = texts.withColumn(
            "found",
            apply_text_kernel(detect, from_arrow_type(MENTIONS_TYPE).simpleString()),
        )
        mentions = workspace.keep(mentions.select(*DOC_KEY, inline("found")).distinct())
        names = finder.mentions(mentions.where("span IS NOT NULL"), texts, workspace)
        names = names.withColumn("kept", lit(""))
        return workspace.keep(
            mentions.where("span IS NULL").select(names.columns).union(names)
        )

    def _assign(self, entities: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign a unique surrogate to each entity and return ``(entity, surrogate)``.

        Candidates that collide with a real entity or an assigned surrogate are regenerated.
        """
        pending = entities
        used_digests = entities.selectExpr("entity AS digest")
        assignments = []
        for attempt in range(self.max_attempts):
            candidates = pending.withColumn("attempt", lit(attempt)).mapInArrow(
                self._draw, "entity string, surrogate string, digest string"
            )
            deduped = candidates.groupBy("digest").agg(
                F.min(struct("entity", "surrogate")).alias("to")
            )
            accepted = workspace.keep(
                deduped.join(used_digests, "digest", "anti").select("digest", "to.*")
            )
            assignments.append(accepted.drop("digest"))
            used_digests = used_digests.union(accepted.select("digest"))
            pending = workspace.keep(pending.join(accepted, "entity", "anti"))
            if pending.isEmpty():
                return reduce(DataFrame.union, assignments)
        raise OutOfSurrogatesError(
            f"no surrogate is left for an entity ({pending.first().kind})"
        )

    def _digest(self, *parts: object) -> str:
        return hmac.digest(self.key, "\0".join(map(str, parts)).encode(), "sha256")[
            :16
        ].hex()

    def _find(
        self, recognizer: NameRecognizer, finder: NameFinder, texts: Texts
    ) -> pa.ListArray:
        def mention_to_row(mention: Mention, evidence: tuple = (None,) * 4) -> tuple:
            entity = self._digest(mention.kind, mention.kept, mention.value)
            return *mention[:4], get_mention_shape(mention), entity, *evidence

        def name_word_to_row(word: NameWord) -> tuple:
            kind = INITIAL if word.role == INITIAL else "name"
            evidence = (
                word.standing,
                word.is_supported,
                word.span,
                finder.key(word.value),
            )
            return mention_to_row(
                Mention(*word[:2], kind, "", word.value, word.role), evidence
            )

        mentions = (
            [
                *map(mention_to_row, find_mentions(text)),
                *map(name_word_to_row, recognizer.words(text)),
            ]
            for text in texts.decoded()
        )
        return pa.array(mentions, MENTIONS_TYPE)

    def _draw(self, batches: Batches) -> Batches:
        def generate_candidate(
            entity: str, kind: str, kept: str, shape: str, attempt: int
        ) -> dict:
            rng = Random(self._digest("draw", entity, attempt))
            value = generate_surrogate(
                kind, kept, shape, attempt, rng, self.given_names
            )
            digest = self._digest(
                kind, kept, fold_case_and_accents(value) if kind == "name" else value
            )
            return {"entity": entity, "surrogate": value, "digest": digest}

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [generate_candidate(**row) for row in batch.to_pylist()]
            )

    def _rewrite(self, batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            spans = []
            for row_idx, edits in enumerate(batch["edits"].to_pylist()):
                spans.append([])
                if edits:
                    text, spans[row_idx] = self._edited(
                        texts[row_idx].decode(errors="replace"), edits
                    )
                    texts[row_idx] = text.encode()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.binary()).view(pa.string()),
                    "entities": pa.array(spans, pa.list_(pa.struct(SPAN_FIELDS))),
                }
            )

    def _edited(self, text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
        """Apply ``edits`` and return the new text with its surrogate spans.

        When spans overlap, other entities such as addresses and keys take precedence over names,
        and longer names take precedence over shorter ones.
        """

        def precedence(edit: tuple) -> tuple:
            start, end, kind, _ = edit
            return kind in ("name", INITIAL), start - end, start

        sorted_edits = sorted((tuple(edit.values()) for edit in edits), key=precedence)
        parts, spans, read_pos, write_pos = [], [], 0, 0
        for start, end, kind, surrogate in drop_overlapping_spans(
            sorted_edits, len(text)
        ):
            if kind == INITIAL:
                letter = fold_case_and_accents(text[start:end])[-1]
                surrogate = substitute_initial(
                    letter, Random(self._digest(INITIAL))
                ).upper()
            parts += [
                text[read_pos:start],
                render_surrogate(kind, text[start:end], surrogate),
            ]
            write_pos += len(parts[-2]) + len(parts[-1])
            spans.append((write_pos - len(parts[-1]), write_pos, kind))
            read_pos = end
        return "".join([*parts, text[read_pos:]]), spans
