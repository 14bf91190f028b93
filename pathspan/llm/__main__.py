"""Run one operator on a corpus directory and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pathspan.llm import queries
from pathspan.session import build_session

JOBS = {
    "toxicity": queries.toxicity_scores,
    "embedding-duplicates": queries.near_duplicate_embeddings,
    "urls": queries.url_verdicts,
    "text-duplicates": queries.near_duplicate_documents,
    "quality": queries.quality_verdicts,
    "mix": queries.source_mix,
    "pack": queries.training_sequences,
    "fingerprints": queries.document_fingerprints,
    "secrets": queries.secret_findings,
    "chats": queries.chat_windows,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(prog="pathspan.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("corpus", help="folder of corpus tables")
    parser.add_argument("output", help="new folder to write the result to")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
