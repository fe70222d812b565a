"""Run one corpus job on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from feedmill.llm import jobs
from feedmill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.predict_languages,
        jobs.find_exact_duplicates,
        jobs.find_near_duplicates,
        jobs.find_shared_passages,
        jobs.score_documents,
        jobs.find_nearest_neighbours,
        jobs.mix_to_weights,
        jobs.shard_documents,
        jobs.encode_and_decode,
        jobs.store_token_ids,
        jobs.pack_documents,
        jobs.repair_conversations,
        jobs.whiten_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m feedmill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, embeddings or conversations.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
