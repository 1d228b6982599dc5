"""Corpus-wide removal of exact and near-duplicate lines, such as headers and licences."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm import minhash
from daymark.llm.banding import Banding
from daymark.llm.buckets import find_shared_buckets
from daymark.llm.corpus import document_key, is_blank, pack, unpack
from daymark.llm.jaccard import Similarity
from daymark.llm.linking import find_similar_groups
from daymark.llm.shingles import character_shingles
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage

# The false negative rate is about 1e-3 at a similarity of 0.8, and 1e-6 at 0.9.
LINE_BANDING = Banding(bands=20, rows=5)


def drop_repeated_lines(
    documents: DataFrame,
    shingle_chars: int = 7,
    min_percent: int = 80,
    banding: Banding = LINE_BANDING,
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    Text is split on line feeds. Each line is trimmed, ASCII-lowercased and converted to a set of
    shingles of ``shingle_chars`` characters; a shorter line is a single shingle. Lines that share a
    MinHash band are linked if their Jaccard similarity is at least ``min_percent``. Only the first
    line of each connected component is kept, ordered by ``doc_id`` and then by position.

    Blank lines are always kept. Null text stays null and has no lines, and a document that loses
    all its lines is kept with empty text. Lines are never truncated. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last. Other columns pass
    through unless an output column has the same name.
    """
    similarity = Similarity(
        partial(character_shingles, width=shingle_chars), min_percent
    )

    def compute_band_keys(batch: pa.RecordBatch) -> pa.ListArray:
        return banding.keys(
            minhash.signatures(similarity.shingles(batch["text"]), banding.slots)
        )

    lines = _explode_lines(documents)
    first_seen = stage(
        lines.groupBy("node").agg(
            F.min("place").alias("place"), F.count("*").alias("copies")
        ),
        "lines",
    )
    n_lines = first_seen.agg(F.sum("copies")).first()[0] or 0
    texts = lines.select("node", "text")
    groups = find_similar_groups(
        find_shared_buckets(texts, compute_band_keys, n_lines * banding.bands),
        lambda nodes: lookup_join(texts, nodes, "node", "semi").distinct(),
        similarity,
    )
    first_per_group = (
        first_seen.join(groups, "node")
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    lines_to_keep = (
        first_seen.join(groups, "node", "anti")
        .select("place")
        .union(first_per_group.select("place"))
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_list("place.line_no").alias("kept"))
        .select(F.struct("doc_id", "text_hash").alias("document"), "kept")
    )
    return _rebuild_texts(documents, lines_to_keep)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``place`` as its sort key within the corpus.

    ``node`` is the line's 64-bit hash, so identical lines share a node. At 100 billion lines, about
    one in 400 million is affected by a hash collision.
    """
    masked_lines = F.transform(
        F.split("text", "\n"), lambda line: F.when(~is_blank(line), line)
    )
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .select(
            "doc_id", "text_hash", F.posexplode(masked_lines).alias("line_no", "text")
        )
        .where("text IS NOT NULL")
        .selectExpr(
            "xxhash64(text) AS node",
            "struct(doc_id IS NULL AS is_unnamed, doc_id, text_hash, line_no) AS place",
            "text",
        )
    )


def _rebuild_texts(documents: DataFrame, lines_to_keep: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the line numbers listed in ``lines_to_keep``."""
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(is_blank(line), i))
    )
    keep_indices = F.sort_array(F.concat(blank_indices, F.coalesce("kept", F.array())))
    rebuilt = (
        pack(documents, document=document_key())
        .join(lines_to_keep, "document", "left")
        .select("row", "kept", F.split("row.text", "\n").alias("lines"))
        .select("row", "lines", keep_indices.alias("staying"))
        .selectExpr(
            "row",
            r"array_join(transform(staying, i -> lines[i]), '\n') AS text",
            "bigint(coalesce(array_size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(lines) - array_size(staying), 0)) AS n_dropped_lines",
        )
    )
    return unpack(rebuilt, "text", "n_lines", "n_dropped_lines")
