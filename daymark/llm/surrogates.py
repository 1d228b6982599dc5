"""Pseudonymize personal data with surrogates that are consistent across a corpus.

All mentions of an entity map to the same surrogate. Surrogates are unique per entity and never
match a real value in the corpus. Each one is derived from the key, the entity and its collision
count, so the work folder only ever stores keyed fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.corpus import document_key
from daymark.llm.entities import (
    ENTITY_PREFILTER_PATTERN,
    Mention,
    find_mentions,
    replace_mentions,
)
from daymark.llm.lookalikes import (
    Entity,
    format_surrogate,
    fingerprint,
    identify_entity,
    generate_surrogate,
)
from daymark.llm.tasks import Columns, map_batches
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage

_ENTITY_FIELD = "entity struct<kind: string, fingerprint: binary, shape: string>"
_MENTIONS_SCHEMA = (
    f"document struct<doc_id: bigint, text_hash: bigint>, {_ENTITY_FIELD}"
)
_RESULT_SCHEMA = "doc_id bigint, text string, spans array<struct<start: int, end: int, kind: string>>"

# Arrow compiles the regex on every call, so use larger chunks to amortize the cost.
_CHUNK_BYTES = 8 << 20


def replace_entities(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the surrogate ``spans`` for each input row.

    See the ``entities`` module for what is detected. Numbers keep their punctuation and have valid
    checksums; names keep their script and gender. Spans are zero-based, end-exclusive code point
    offsets. Keep ``key`` secret: it can be used to confirm a guess at an original value.

    Texts without entities are unchanged, and null texts stay null. Texts are scanned in full
    regardless of length. A row's result depends only on its text, so ids may be null or duplicated.
    Other columns are dropped because they have not been sanitized.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    texts = documents.select(document_key().alias("document"), "text")
    mentions = map_batches(
        texts, partial(_extract_mentions, key), _MENTIONS_SCHEMA, _CHUNK_BYTES
    )
    mentions = stage(mentions, "mentions")
    retried_entities = _resolve_surrogate_collisions(
        stage(mentions.select("entity").distinct(), "entities"), key
    )
    retries = (
        lookup_join(mentions, retried_entities, "entity")
        .distinct()
        .groupBy("document")
        .agg(F.collect_list(F.struct("entity", "attempt")).alias("retries"))
    )
    texts_with_retries = lookup_join(
        texts, stage(retries, "retries"), "document", "left"
    )
    return map_batches(
        texts_with_retries, partial(_rewrite_batch, key), _RESULT_SCHEMA, _CHUNK_BYTES
    )


def _resolve_surrogate_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the entities whose first surrogate collides, with the ``attempt`` that resolves it.

    Each iteration generates a candidate for every pending entity. Candidates that match a real
    value or an assigned surrogate are rejected. If entities share a candidate, only one gets it.
    """

    def generate_candidates(attempt: int, batch: pa.RecordBatch) -> Columns:
        surrogates = (
            generate_surrogate(key, Entity(**entity), attempt)
            for entity in batch["entity"].to_pylist()
        )
        return batch["entity"], [
            fingerprint(key, surrogate) for surrogate in surrogates
        ]

    pending = entities
    reserved = entities.selectExpr("entity.fingerprint AS wish")
    assignments = []
    for attempt in count():
        candidates = map_batches(
            pending,
            partial(generate_candidates, attempt),
            f"{_ENTITY_FIELD}, wish binary",
        )
        winners = (
            lookup_join(candidates, reserved, "wish", "anti")
            .groupBy("wish")
            .agg(F.min("entity").alias("winner"))
        )
        results = stage(lookup_join(candidates, winners, "wish", "left"), "wishes")
        assigned = results.where("entity = winner")
        assignments.append(assigned.select("entity", F.lit(attempt).alias("attempt")))
        reserved = reserved.union(assigned.select("wish"))
        pending = results.where("NOT entity <=> winner").select("entity")
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments).where("attempt > 0")


def _scan_texts(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and mentions for each text that matches the entity prefilter."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, ENTITY_PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        yield row_idx, text, find_mentions(text)


def _extract_mentions(key: bytes, batch: pa.RecordBatch) -> Columns:
    row_indices, entities = [], []
    for row_idx, text, mentions in _scan_texts(batch["text"]):
        row_entities = {identify_entity(key, text, mention) for mention in mentions}
        row_indices += [row_idx] * len(row_entities)
        entities += row_entities
    return batch["document"].take(pa.array(row_indices, pa.int32())), entities


def _rewrite_batch(key: bytes, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    spans = [[] for _ in range(len(batch))]
    for row_idx, text, mentions in _scan_texts(batch["text"]):
        retries = batch["retries"][row_idx].as_py() or []
        attempts = {Entity(**retry["entity"]): retry["attempt"] for retry in retries}
        replacements, offset = [], 0
        for mention in mentions:
            entity = identify_entity(key, text, mention)
            original = text[mention.start : mention.end]
            surrogate = format_surrogate(
                original,
                mention.kind,
                generate_surrogate(key, entity, attempts.get(entity, 0)),
            )
            replacements.append(surrogate)
            start = mention.start + offset
            spans[row_idx].append((start, start + len(surrogate), mention.kind))
            offset += len(surrogate) - len(original)
        texts[row_idx] = replace_mentions(text, mentions, replacements)
    return batch["document"].field("doc_id"), texts, spans
