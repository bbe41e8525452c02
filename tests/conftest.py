"""Shared fixtures: the Spark session, three test datasets and commit failure injection."""

import os
from pathlib import Path

import pytest

from ordertide.session import build_session
from ordertide.sources.store import Table
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session("ordertide tests", local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    # DST transitions in this zone skip midnight, which exposes time-zone-dependent results.
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_feeds(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a failure into one write to the named table, just before or after its commit."""

    def inject_failure(table_name, after_commit=False, skip=0):
        original_commit = Table._commit
        commit_attempts = []

        def failing_commit(table, version, manifest):
            commit_attempts.append(table.name)
            should_fail = (
                table.name == table_name
                and commit_attempts.count(table_name) == skip + 1
            )
            if after_commit or not should_fail:
                original_commit(table, version, manifest)
            if should_fail:
                raise RuntimeError("simulated stop")

        monkeypatch.setattr(Table, "_commit", failing_commit)

    return inject_failure
