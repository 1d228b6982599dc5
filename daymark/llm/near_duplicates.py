"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm import superminhash
from daymark.llm.banding import Banding
from daymark.llm.buckets import find_shared_buckets
from daymark.llm.corpus import document_key, pack, unpack
from daymark.llm.jaccard import Similarity
from daymark.llm.linking import find_similar_groups
from daymark.llm.shingles import word_shingles
from daymark.llm.tasks import Columns, map_batches
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage

# The false negative rate is one pair in twenty million at a Jaccard similarity of 0.8.
DOCUMENT_BANDING = Banding(bands=32, rows=4)

_SKETCH_SCHEMA = """document struct<doc_id: bigint, text_hash: bigint>, digest binary,
               n_shingles bigint, keys array<bigint>"""


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = DOCUMENT_BANDING,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` per row.

    Each text is ASCII-lowercased and converted to a set of shingles of ``shingle_words`` words; a
    shorter text is a single shingle. Two documents are linked if their exact Jaccard similarity is
    at least ``min_percent`` percent. ``component_id`` is the smallest id in a document's connected
    component, and the document with that id is kept.

    Null texts and texts without words are never linked. Long texts are not truncated. Duplicate
    rows each get the same result. A row with a null id is kept only if every id in its group is
    null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, min_percent, banding
    ).drop("document")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = DOCUMENT_BANDING,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, deduplicated and with all columns.

    Only duplicate rows are shuffled for deduplication, and each task deduplicates locally first.
    """
    assignments = _assign_duplicate_groups(
        documents, shingle_words, min_percent, banding
    )
    row_counts = assignments.groupBy("document", "kept").count()
    duplicate_keys = stage(
        row_counts.where("NOT kept OR count > 1").drop("count"), "surplus"
    )
    packed = pack(documents, document=document_key())
    deduplicated = lookup_join(packed, duplicate_keys, "document", "anti")
    if not (retained_keys := duplicate_keys.where("kept")).isEmpty():
        duplicate_rows = lookup_join(packed, retained_keys, "document", "semi")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["document"])
        )
    return unpack(deduplicated)


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, min_percent: int, banding: Banding
) -> DataFrame:
    similarity = Similarity(partial(word_shingles, width=shingle_words), min_percent)

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.sets(batch["text"])
        band_keys = banding.keys(superminhash.signatures(shingle_sets, banding.slots))
        return batch["document"], batch["digest"], shingle_sets.sizes, band_keys

    texts = documents.select(document_key().alias("document"), "text")
    hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sketches = map_batches(hashed, compute_sketches, _SKETCH_SCHEMA)
    sketches = stage(
        sketches.withColumn("row_no", F.monotonically_increasing_id()), "sketches"
    )

    # Collapse exact duplicates into one graph node, identified by their smallest row number.
    nodes = stage(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row_no").alias("node"),
            F.min("document.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        ),
        "nodes",
    )
    node_sketches = sketches.withColumnRenamed("row_no", "node")
    bands = node_sketches.join(nodes, "node", "semi").select("node", "keys")
    buckets = find_shared_buckets(
        bands, lambda batch: batch["keys"], nodes.count() * banding.bands
    )

    def fetch_texts(requested_nodes: DataFrame) -> DataFrame:
        node_keys = node_sketches.join(requested_nodes, "node", "semi").select(
            "document", "node"
        )
        return texts.join(node_keys, "document").distinct()

    groups = find_similar_groups(buckets, fetch_texts, similarity)
    label = F.coalesce("component", "node")
    labelled = nodes.join(groups, "node", "left").withColumn("label", label)
    group_stats = labelled.groupBy("label").agg(
        F.min("first_id").alias("smallest_id"), F.sum("copies").alias("group_size")
    )
    groups_by_digest = lookup_join(
        labelled.select("digest", "label"), group_stats, "label"
    )
    return lookup_join(sketches, groups_by_digest, "digest", "left").selectExpr(
        "document.doc_id",
        "n_shingles",
        "coalesce(smallest_id, document.doc_id) AS component_id",
        "document.doc_id <=> component_id AS kept",
        "coalesce(group_size, 1) AS group_size",
        "document",
    )
