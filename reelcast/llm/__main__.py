"""CLI entry point for the corpus jobs: ``python -m reelcast.llm <job> <data_dir> --result-dir ...``."""

import sys

from reelcast.cli import main
from reelcast.llm import queries

JOBS = (
    queries.predicted_languages,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.source_mix,
    queries.token_round_trip,
    queries.chat_perspectives,
    queries.exact_top_matches,
    queries.approximate_neighbours,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
