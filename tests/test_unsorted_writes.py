"""Tests for partitioned writes whose tasks write rows without buffering them for a sort."""

from datetime import date

import pytest
from flowcast.workspace import OPEN_FILES_CONF_KEY, unsorted_writes


def test_unsorted_writes_restores_session_config(spark, settings):
    with pytest.raises(OSError), unsorted_writes(spark):
        raise OSError
    assert spark.conf.get(OPEN_FILES_CONF_KEY, None) is None
    with settings({OPEN_FILES_CONF_KEY: "0"}):
        with unsorted_writes(spark):
            assert spark.conf.get(OPEN_FILES_CONF_KEY) == "0"
        assert spark.conf.get(OPEN_FILES_CONF_KEY, None) == "0"
