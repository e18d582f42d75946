"""Run one of the built-in jobs: ``python -m vicinal JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from vicinal.jobs.catalog import JOBS, writes_output
from vicinal.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="vicinal",
        description="Run a ready-made job over a folder of Parquet tables.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--out", help="where the job keeps its collection, index or tables"
    )
    parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    args = parser.parse_args(argv)
    if args.out and not writes_output(args.job):
        parser.error(f"{args.job} stores nothing, so it takes no --out")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vicinal").setLevel(logging.INFO)
    output_args = [args.out] if args.out else []
    result_df = JOBS[args.job](build_session(), args.data_dir, *output_args)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
