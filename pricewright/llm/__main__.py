"""Command-line entry point for the corpus jobs: `python -m pricewright.llm`."""

import sys

from pricewright.cli import main
from pricewright.llm import queries

JOB_GROUPS = {
    "Archives": (queries.convert_archives,),
    "Quality": (queries.rule_verdicts, queries.quality_scores),
    "Duplicates and leaks": (
        queries.near_duplicate_classes,
        queries.repeated_passages,
        queries.repeated_bytes,
        queries.benchmark_hits,
    ),
    "Training data": (
        queries.token_lengths,
        queries.source_mix,
        queries.balanced_shards,
    ),
}

if __name__ == "__main__":
    sys.exit(main(topics=JOB_GROUPS))
