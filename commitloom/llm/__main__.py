"""Command-line entry point for the corpus jobs."""

from collections.abc import Sequence

from commitloom import cli
from commitloom.llm import queries

JOBS = (
    queries.archived_pages,
    queries.benchmark_overlaps,
    queries.document_languages,
    queries.exact_duplicates,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.packed_documents,
    queries.quality_scores,
    queries.without_repeats,
)
TABLES = ("documents", "labels", "benchmark", "pages")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job selected on the command line."""
    cli.main(argv, {job.__name__: job for job in JOBS}, TABLES)


if __name__ == "__main__":
    main()
