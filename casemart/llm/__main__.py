"""The command line for corpora: `python -m casemart.llm JOB --source-dir FOLDER [options]`."""

from casemart.cli import main
from casemart.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.token_round_trip,
    queries.training_shards,
)

if __name__ == "__main__":
    main(functions=JOBS)
