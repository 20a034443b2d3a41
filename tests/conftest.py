from contextlib import contextmanager

import pytest

from throng.session import build_session

pytest.register_assert_rewrite("tests.support")

MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # The suite runs hundreds of tiny jobs that finish too quickly to benefit from the optimizing JIT compiler.
        monkeypatch.setenv(
            "_JAVA_OPTIONS",
            "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        session = build_session(
            "throng-tests", f"local[*, {MAX_TASK_ATTEMPTS}]", **settings
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def session_settings(spark):
    """Return a context manager that temporarily overrides the shared Spark session's config."""

    @contextmanager
    def override_settings(settings: dict[str, str]):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                spark.conf.unset(key)

    return override_settings
