"""Tests for the size check that decides whether to broadcast a lookup table."""

import pytest

from tapmart.operators.sizing import materialize_lookup
from tests.support import get_physical_plan, settings

BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.tapmart.maxBroadcastBytes": 50_000,
}


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "struct(struct(text))",
        "array(struct(text), NULL)",
        "map(1, array(text))",
    ],
)
def test_value_size_counts_toward_broadcast_limit_at_any_nesting_depth(spark, value):
    def is_broadcast(length):
        text_df = spark.range(100).selectExpr(
            "id", f"if(id > 0, repeat('x', {length}), NULL) AS text"
        )
        lookup_df = materialize_lookup(
            text_df.selectExpr("id", f"if(id = 1, NULL, {value}) AS `odd.name`")
        )
        return "BroadcastHashJoin" in get_physical_plan(
            spark.range(1000).join(lookup_df, "id")
        )

    with settings(spark, BROADCAST_SETTINGS):
        assert is_broadcast(10) and not is_broadcast(1000)
