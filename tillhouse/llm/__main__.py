"""CLI for the text jobs: ``python -m tillhouse.llm <job> <data_dir> [options]``."""

from tillhouse.cli import main
from tillhouse.llm import queries

JOBS = (
    queries.token_counts,
    queries.source_mix,
    queries.pseudonymized_documents,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.predicted_languages,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
