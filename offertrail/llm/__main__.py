"""Run one corpus query over a folder of tables and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from offertrail import Store, cluster_session, local_session
from offertrail.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="offertrail.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder in which to store NAME.parquet"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = local_session(args.local) if args.local else cluster_session()
    result = QUERIES[args.name](spark, args.data)
    Store(spark, args.output).replace(args.name, result).show()


if __name__ == "__main__":
    main()
