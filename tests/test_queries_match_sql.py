"""Every standing query whose result SQL can state, against that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

import throng.queries
from tests.support import odd
from tests.support.tables import assert_matches_sql, sample_folder
from throng import UnreachableAnonymity
from throng.toolkit.joins import BROADCAST_BYTES_CONF_KEY

# It reads a folder of JSON files, not the tables, and is compared with its SQL among the document tests.
FILE_BASED_QUERIES = {"TAXONOMY_EDGES"}

# As on a large cluster that someone else has set up.
ADVERSE_SPARK_CONF = {
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
}


def discover_sql_queries():
    """Each statement `NAME` of a module `x_sql` describes the function `name` of the module `x`."""
    for module in iter_modules(throng.queries.__path__, "throng.queries."):
        if module.name.endswith("_sql"):
            functions = vars(import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(import_module(module.name)).items():
                if (
                    name.isupper()
                    and name not in FILE_BASED_QUERIES
                    and callable(functions.get(name.lower()))
                ):
                    yield pytest.param((functions[name.lower()], sql), id=name.lower())


pytestmark = pytest.mark.parametrize("case", list(discover_sql_queries()))


def run_cases_concurrently(request, check):
    """Run `check` on the selected cases that use the requesting fixture, a few at a time.

    On small tables a query is mostly planning, which keeps one core busy. Each test reports its own case.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check, *case) for case in cases}


@pytest.fixture(scope="module")
def sample_checks(request, spark):
    folder = sample_folder("sf0.01")
    return run_cases_concurrently(
        request,
        lambda query, sql: assert_matches_sql(query(spark, folder), sql, folder),
    )


@pytest.fixture(scope="module")
def skewed_checks(request, spark, tmp_path_factory):
    folder = odd.write_tables(tmp_path_factory.mktemp("skewed"), odd.SKEWED)
    session = spark.newSession()
    for name, value in ADVERSE_SPARK_CONF.items():
        session.conf.set(name, value)
    return run_cases_concurrently(
        request,
        lambda query, sql: assert_matches_sql(query(session, folder), sql, folder),
    )


@pytest.fixture(scope="module")
def empty_checks(request, spark, tmp_path_factory):
    folder = odd.write_tables(tmp_path_factory.mktemp("empty"), odd.EMPTY_TABLES)

    def check(query, sql):
        name = query.__name__
        if name == "specialization_cut" or (
            name.startswith("anonymize_") and name != "anonymize_per_quarter"
        ):
            with pytest.raises(UnreachableAnonymity):
                query(spark, folder)
        else:
            assert_matches_sql(query(spark, folder), sql, folder)

    return run_cases_concurrently(request, check)


def test_on_the_sample_tables(sample_checks, case):
    sample_checks[case].result()


def test_on_skewed_tables_without_broadcasts(skewed_checks, case):
    skewed_checks[case].result()


def test_on_empty_tables(empty_checks, case):
    empty_checks[case].result()
