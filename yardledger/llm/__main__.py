"""Run one corpus operator over a whole table, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from yardledger.llm import queries
from yardledger.runtime import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.page_articles,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.deduplicated_passages,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.token_digests,
    queries.packed_sequences,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("yardledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
