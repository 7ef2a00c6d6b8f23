"""CLI entry point for the corpus jobs: `python -m callscope.llm <job> --source ... --output ...`."""

import sys

from callscope.cli import main
from callscope.llm import queries

_JOBS = (
    queries.repeated_passage_removal,
    queries.quality_verdicts,
    queries.document_languages,
    queries.token_file_checksums,
    queries.url_verdicts,
    queries.simhash_components,
    queries.mixed_sample,
    queries.benchmark_overlap,
    queries.shard_assignment,
)
JOBS = {job.__name__: job for job in _JOBS}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
