"""Run one corpus job and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from wattahead.llm import jobs
from wattahead.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    parser = argparse.ArgumentParser(
        prog="python -m wattahead.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:18}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("input_dir", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "output_dir", help="the result goes to a new subfolder named after the job"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    out_dir = f"{args.output_dir}/{args.job}"
    job_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    job(build_session(), args.input_dir, **job_kwargs).write.parquet(
        f"{out_dir}/result"
    )


if __name__ == "__main__":
    main()
