"""List or run the corpus jobs from the command line: `python -m loadwright.llm --help`."""

from collections.abc import Sequence

from loadwright.commands import run_job
from loadwright.llm import queries

JOBS = (
    queries.quality_scores,
    queries.exact_duplicates,
    queries.near_duplicate_texts,
    queries.near_duplicate_embeddings,
    queries.languages,
    queries.personal_data,
    queries.secrets,
    queries.byte_bpe_round_trip,
    queries.token_counts,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_job(__package__, {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
