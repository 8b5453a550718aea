"""Tests for limiting Arrow batches of narrow rows by record count instead of byte size."""

import pytest

from riskframe.runtime import without_arrow_byte_limit
from tests.helpers import session_settings

MAX_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_RECORDS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_byte_limit_is_restored_after_outermost_context_even_on_error(spark):
    with pytest.raises(InterruptedError), without_arrow_byte_limit(spark):
        with without_arrow_byte_limit(spark):
            pass
        assert spark.conf.get(MAX_BYTES_SETTING, None) == str(2**31 - 1)
        raise InterruptedError
    assert spark.conf.get(MAX_BYTES_SETTING, None) is None


@pytest.mark.parametrize(
    "chosen", [{MAX_BYTES_SETTING: "1m"}, {MAX_RECORDS_SETTING: "0"}]
)
def test_byte_limit_is_preserved_when_user_configured_or_record_limit_disabled(
    spark, chosen
):
    with session_settings(spark, chosen), without_arrow_byte_limit(spark):
        assert spark.conf.get(MAX_BYTES_SETTING, None) == chosen.get(MAX_BYTES_SETTING)
