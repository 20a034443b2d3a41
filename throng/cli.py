"""Command-line interface. Each command prints its report as one line of JSON."""

import argparse
import json
import re
import sys
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from throng.datasets import adult
from throng.datasets.census import INCOME, LAYOUT, QIDS
from throng.errors import ThrongError
from throng.jobs.files import anonymize_files, expand_files
from throng.jobs.outputs import FILE_FORMATS
from throng.jobs.publish import publish
from throng.operators.frequency import measure_k
from throng.plans.anonymize import Strategy, anonymize
from throng.session import build_session
from throng.sources.csv_files import read_csv
from throng.sources.documents import read_taxonomy
from throng.sources.settings import load_codebook
from throng.taxonomy import Taxonomy
from throng.toolkit.folders import require_path_absent

_MALFORMED_FILE = re.compile(
    r"while reading file (\S+)\.\s.*MALFORMED_RECORD_IN_PARSING", re.DOTALL
)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        report = options.run(build_session(f"throng {options.command}"), options)
    except (ThrongError, FileExistsError, ValueError, AnalysisException) as error:
        # Print only the first line, since Spark appends the full query plan to path and column errors.
        print(f"error: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1
    except Py4JJavaError as error:
        if not (malformed_match := _MALFORMED_FILE.search(str(error))):
            raise
        print(f"error: {malformed_match[1]} has a malformed record", file=sys.stderr)
        return 1
    print(json.dumps(report))
    return 0


def _anonymize_census(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    taxonomy = _load_taxonomy(spark, options.taxonomy, QIDS)
    result = anonymize_files(
        spark,
        options.input,
        options.k,
        options.output,
        taxonomy,
        options.strategy,
        options.all_or_nothing,
    )
    return result.summary._asdict()


def _anonymize_table(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    require_path_absent(spark, options.output)
    taxonomy = _load_taxonomy(spark, options.taxonomy, options.qids)
    result = anonymize(
        _read_table(spark, options),
        taxonomy,
        options.sensitive,
        options.k,
        options.strategy,
    )
    return publish(result, options.output, options.format).report


def _measure(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    return measure_k(_read_table(spark, options), options.qids).first().asDict()


def _expand(spark: SparkSession, options: argparse.Namespace) -> dict[str, Any]:
    codebook = (
        load_codebook(spark.read.parquet(options.codebook))
        if options.codebook
        else adult.codebook()
    )
    result = expand_files(
        spark,
        options.input,
        options.output,
        codebook,
        options.seed,
        target_rows=options.target_rows,
        single_file=options.single_file,
        layout=LAYOUT.with_header(options.header),
    )
    return result.report


def _load_taxonomy(
    spark: SparkSession, path: str | None, attributes: Sequence[str]
) -> Taxonomy:
    return (
        read_taxonomy(spark, path, attributes)
        if path
        else adult.taxonomy().select(attributes)
    )


def _read_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "csv":
        return read_csv(spark, options.input, infer_types=False)
    return spark.read.parquet(options.input)


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("input", help="a file or a folder of files")

    search = argparse.ArgumentParser(add_help=False)
    search.add_argument("k", type=int, help="the fewest rows that must look alike")
    search.add_argument("output", help="a folder that does not exist yet")
    search.add_argument(
        "--taxonomy",
        help="a JSON document; by default the trees for the UCI Adult data",
    )
    search.add_argument(
        "--strategy", choices=list(Strategy), default=Strategy.LAST_VALID
    )

    table = argparse.ArgumentParser(add_help=False)
    table.add_argument(
        "--qids", nargs="+", default=QIDS, help="the quasi-identifiers, in order"
    )
    table.add_argument("--format", choices=FILE_FORMATS, default="csv")

    parser = argparse.ArgumentParser(
        prog="throng", description="k-anonymous releases on Apache Spark"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "anonymize", parents=[source, search], help="publish census CSV deliveries"
    )
    command.add_argument(
        "--all-or-nothing", action="store_true", help="fail if any delivery is faulty"
    )
    command.set_defaults(run=_anonymize_census)

    command = commands.add_parser(
        "anonymize-table", parents=[source, search, table], help="publish any table"
    )
    command.add_argument(
        "--sensitive", default=INCOME, help="the column that is published unchanged"
    )
    command.set_defaults(run=_anonymize_table)

    command = commands.add_parser(
        "measure", parents=[source, table], help="measure the k of any table"
    )
    command.set_defaults(run=_measure)

    command = commands.add_parser(
        "expand", parents=[source], help="grow census CSV deliveries for a trial"
    )
    command.add_argument("output", help="a folder that does not exist yet")
    command.add_argument(
        "target_rows", type=int, help="the number of records to end up with"
    )
    command.add_argument("--seed", type=int, default=42)
    command.add_argument(
        "--codebook",
        help="a Parquet table of answers; by default those of the UCI Adult data",
    )
    command.add_argument(
        "--single-file", action="store_true", help="write one file, through one task"
    )
    command.add_argument(
        "--header",
        default=LAYOUT.header,
        help="the files' first line, if it is spelt differently",
    )
    command.set_defaults(run=_expand)
    return parser
