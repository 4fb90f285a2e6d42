"""Command-line interface for the corpus jobs: ``python -m regimewatch.llm --help``."""

from regimewatch.cli import main
from regimewatch.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.benchmark_contamination,
    jobs.secret_findings,
    jobs.license_findings,
    jobs.personal_data_findings,
    jobs.token_counts,
    jobs.source_mix,
    jobs.shard_manifest,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
