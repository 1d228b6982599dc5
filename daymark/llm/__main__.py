"""CLI entry point for the corpus jobs: ``python -m daymark.llm --help``."""

from daymark.cli import main
from daymark.llm import queries

JOBS = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.pii_surrogates,
    queries.mixed_sample,
    queries.archived_pages,
    queries.bpe_digests,
    queries.stored_tokens,
)

if __name__ == "__main__":
    main(jobs=JOBS)
