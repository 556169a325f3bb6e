"""Run a corpus job on a directory of tables and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from rankcast.errors import RankcastError
from rankcast.llm import queries
from rankcast.session import build_session

JOBS = {
    "revisits": queries.resolved_revisits,
    "urls": queries.url_verdicts,
    "fingerprints": queries.merkle_trees,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "language": queries.language_predictions,
    "near-duplicates": queries.simhash_groups,
    "repeats": queries.deduplicated_texts,
    "pieces": queries.piece_ids,
    "pack": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m rankcast.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder with a <name>.parquet for each table"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    try:
        JOBS[args.job](build_session(), args.data).write.parquet(args.output)
    except RankcastError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()
