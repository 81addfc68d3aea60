"""Command-line interface for the text jobs: ``python -m accountlens.llm JOB SOURCE [options]``."""

from accountlens.cli import main
from accountlens.llm import jobs

JOBS = (
    jobs.quality_scores,
    jobs.page_languages,
    jobs.line_dedup_manifest,
    jobs.near_duplicates,
    jobs.contamination_report,
    jobs.token_manifest,
    jobs.shard_manifest,
    jobs.embedding_neighbours,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
