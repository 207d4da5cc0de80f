"""The JDBC reader's options and credential handling (no database is started)."""

import pytest

from cardledger.sources import jdbc


def test_credentials_come_from_environment():
    # Made-up credentials for the test.
    env = {jdbc.USER_VARIABLE: "reporter", jdbc.PASSWORD_VARIABLE: "not-a-real-secret"}
    assert jdbc.credentials(env) == {"user": "reporter", "password": "not-a-real-secret"}


def test_missing_credentials_raise():
    with pytest.raises(RuntimeError, match=jdbc.PASSWORD_VARIABLE):
        jdbc.credentials({jdbc.USER_VARIABLE: "reporter"})


def test_partitioned_read_options():
    env = {jdbc.USER_VARIABLE: "u", jdbc.PASSWORD_VARIABLE: "p"}
    opts = jdbc.read_options(jdbc.Source("jdbc:mysql://db.example/cards", num_partitions=16), 10, 500, env)
    assert opts["partitionColumn"] == "transaction_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("10", "500", "16")
    assert opts["preferTimestampNTZ"] == "true"
