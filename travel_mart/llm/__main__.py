"""Apply one corpus operator to a folder of Parquet tables."""

import argparse
import inspect

from travel_mart.llm import queries
from travel_mart.session import build_session

JOBS = {
    name.replace("_", "-"): job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m travel_mart.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder", help="holds documents.parquet and the other tables")
    parser.add_argument(
        "output", help="the new folder to write the result to, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"travel_mart {args.job}")
    JOBS[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
