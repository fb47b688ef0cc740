"""Command-line interface to build, update and search an index, compare stores, or run a predefined query."""

import argparse
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wordspan.jobs import build, search
from wordspan.jobs.large_files import LargeFileIndex
from wordspan.plans.catalog import discover_queries
from wordspan.scaling.workspace import CHECKPOINT_DIR_CONF
from wordspan.session import build_session
from wordspan.sources.collection import Collection
from wordspan.sources.file_pieces import DEFAULT_CHUNK_BYTES
from wordspan.sources.quarantine import Quarantine
from wordspan.sources.text_index import TextIndex
from wordspan.streaming.folder_index import FolderIndex


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write its result to ``--output``, or print the first rows if no output is given."""
    arguments = _build_parser().parse_args(argv)
    settings = {CHECKPOINT_DIR_CONF: arguments.work_dir} if arguments.work_dir else {}
    result = arguments.run(build_session(settings=settings), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=120)


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Index text files into both stores and report what was read, quarantined and written."""
    return _listed(
        spark,
        build.index_files(
            arguments.pattern, *_open_stores(spark, arguments), arguments.segment_bytes
        ),
    )


def _run_build_large(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Index text files that are too large to read whole."""
    if arguments.earlier_index:
        previous_index = LargeFileIndex(spark, arguments.earlier_index)
        return previous_index.refresh(
            arguments.pattern, arguments.large_index, arguments.piece_bytes
        ).read()
    index = LargeFileIndex(spark, arguments.large_index)
    index.build(arguments.pattern, arguments.piece_bytes)
    return index.read()


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Incrementally index new files in a folder."""
    index = FolderIndex(spark, arguments.folder_index)
    index.start(arguments.folder, arguments.names, arguments.every).awaitTermination()
    return index.postings()


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Write the index of a watched folder to both stores without re-reading the source files."""
    postings = FolderIndex(spark, arguments.folder_index).postings()
    return _listed(
        spark,
        build.index_postings(
            postings, *_open_stores(spark, arguments), arguments.segment_bytes
        ),
    )


def _run_quote(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show a snippet of the original text for each match in a large-file index."""
    return LargeFileIndex(spark, arguments.large_index).quote(
        _create_queries_df(spark, arguments), arguments.context
    )


def _run_search(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run search queries against one store."""
    queries = _create_queries_df(spark, arguments)
    if arguments.large_index:
        return LargeFileIndex(spark, arguments.large_index).search(queries)
    if arguments.folder_index:
        return FolderIndex(spark, arguments.folder_index).search(queries)
    if arguments.text_index:
        return search.search_text_index(
            TextIndex(spark, arguments.text_index, arguments.segmented), queries
        )
    return search.search_collection(_open_collection(spark, arguments), queries)


def _run_compare(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run search queries against both stores and compare the results."""
    text_index = TextIndex(spark, arguments.text_index, arguments.segmented)
    return search.compare_stores(
        text_index,
        _open_collection(spark, arguments),
        _create_queries_df(spark, arguments),
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables."""
    return discover_queries()[arguments.name](spark, arguments.data_dir)


def _open_stores(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[TextIndex, Collection, Quarantine]:
    text_index = TextIndex(spark, arguments.text_index, arguments.segmented)
    return (
        text_index,
        _open_collection(spark, arguments),
        Quarantine(spark, arguments.quarantine),
    )


def _listed(spark: SparkSession, report: build.BuildReport) -> DataFrame:
    return spark.createDataFrame(
        list(asdict(report).items()), "measure string, value bigint"
    )


def _open_collection(spark: SparkSession, arguments: argparse.Namespace) -> Collection:
    return Collection(
        spark, arguments.collection, arguments.format, arguments.segmented
    )


def _create_queries_df(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.query_table:
        return spark.read.parquet(arguments.query_table).select(
            "query_id", "query_text"
        )
    return spark.createDataFrame(
        list(enumerate(arguments.phrase, 1)), "query_id bigint, query_text string"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordspan", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--work-dir",
            help=f"a shared folder for intermediate results ({CHECKPOINT_DIR_CONF})",
        )
        subparser.add_argument(
            "--output", help="write the whole result here as Parquet"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print without --output",
        )
        return subparser

    build_parser = add_command("build", _run_build)
    search_parser = add_command("search", _run_search)
    compare_parser = add_command("compare", _run_compare)
    build_parser.add_argument(
        "pattern", help="the folder or files to index, such as 'books/*.txt'"
    )
    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument(
        "--folder-index", required=True, help="an index kept by watch"
    )
    for subparser in (build_parser, publish_parser):
        subparser.add_argument(
            "--segment-bytes",
            type=int,
            default=build.SEGMENT_BYTES,
            help="the text in one segment",
        )
        subparser.add_argument(
            "--quarantine",
            required=True,
            help="where to record the files that are set aside",
        )
    for subparser in (build_parser, publish_parser, search_parser, compare_parser):
        requires_both_stores = subparser is not search_parser
        store_group = (
            subparser
            if requires_both_stores
            else subparser.add_mutually_exclusive_group(required=True)
        )
        store_group.add_argument(
            "--text-index",
            required=requires_both_stores,
            help="the folder of the text store",
        )
        store_group.add_argument(
            "--collection",
            required=requires_both_stores,
            help="a folder, or database.collection",
        )
        if subparser is search_parser:
            store_group.add_argument(
                "--large-index", help="an index made by build-large"
            )
            store_group.add_argument("--folder-index", help="an index kept by watch")
        subparser.add_argument(
            "--format",
            default="parquet",
            help="the collection's file format or connector",
        )
        subparser.add_argument(
            "--segmented",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="stores have a record per segment and word, which bounds its size; otherwise one per word",
        )

    quote_parser = add_command("quote", _run_quote)
    quote_parser.add_argument(
        "--large-index", required=True, help="an index made by build-large"
    )
    quote_parser.add_argument(
        "--context",
        type=int,
        default=5,
        help="how many tokens to show on each side of a match",
    )
    for subparser in (search_parser, compare_parser, quote_parser):
        query_group = subparser.add_mutually_exclusive_group(required=True)
        query_group.add_argument(
            "--phrase", action="append", help="a word or phrase; may be repeated"
        )
        query_group.add_argument(
            "--query-table", help="a Parquet table of query_id and query_text"
        )

    build_large_parser = add_command("build-large", _run_build_large)
    build_large_parser.add_argument(
        "pattern", help="the folder or files to index, such as 'dumps/*.txt'"
    )
    build_large_parser.add_argument(
        "--large-index", required=True, help="the folder to write"
    )
    build_large_parser.add_argument(
        "--earlier-index",
        help="an index of the same files, whose unchanged stretches are copied",
    )
    build_large_parser.add_argument(
        "--piece-bytes",
        type=int,
        default=DEFAULT_CHUNK_BYTES,
        help="how much of a file is read at a time",
    )

    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument("folder", help="the folder in which files land")
    watch_parser.add_argument(
        "--folder-index", required=True, help="the index to add to"
    )
    watch_parser.add_argument(
        "--names", default="*.txt", help="the pattern of the names to index"
    )
    watch_parser.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    return parser
