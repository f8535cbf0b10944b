"""Run a corpus query from the command line: `python -m ebbwatch.llm QUERY --source FOLDER [--output PATH]`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ebbwatch.cli import dispatch_command
from ebbwatch.llm import queries

COMMANDS = (
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.personal_data_spans,
    queries.license_findings,
    queries.language_model_scores,
    queries.token_round_trips,
    queries.packed_pieces,
    queries.shard_slots,
    queries.exact_top_matches,
    queries.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ebbwatch.llm", description="Prepare a text corpus for training, on Spark."
    )
    dispatch_command(parser, {query.__name__: query for query in COMMANDS}, argv)


if __name__ == "__main__":
    main()
