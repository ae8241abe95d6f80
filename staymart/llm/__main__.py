"""Run one corpus job on a folder of Parquet tables."""

import argparse

from staymart.registry import discover_jobs
from staymart.session import build_session
from staymart.sources.store import WAREHOUSE_SETTING


def main() -> None:
    jobs = discover_jobs("llm")
    parser = argparse.ArgumentParser(
        prog="python -m staymart.llm",
        description=__doc__,
        epilog="\n".join(f"{name:26}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="folder with the corpus tables")
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--warehouse", default="", help="token stores go below its tokens/"
    )
    args = parser.parse_args()
    spark = build_session(f"staymart {args.job}", {WAREHOUSE_SETTING: args.warehouse})
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
