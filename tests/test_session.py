"""Jobs restore the original Spark session configuration."""

from contextlib import ExitStack

import pytest

from ratelake.session import default_setting

SETTING = "spark.sql.files.maxRecordsPerFile"


def test_default_is_unset_after_last_overlapping_context_exits_even_on_failure(spark):
    first_context = ExitStack()
    first_context.enter_context(default_setting(spark, SETTING, 7))
    with pytest.raises(RuntimeError), default_setting(spark, SETTING, 7):
        first_context.close()
        assert spark.conf.get(SETTING) == "7"
        raise RuntimeError
    assert spark.conf.get(SETTING, None) is None


def test_default_does_not_override_explicit_setting(spark):
    original_conf = spark.conf.getAll
    with default_setting(spark, "spark.sql.shuffle.partitions", 3):
        assert spark.conf.getAll == original_conf
    assert spark.conf.getAll == original_conf
