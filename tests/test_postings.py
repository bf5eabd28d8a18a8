"""Which job-posting bodies count as valid."""

from __future__ import annotations

from datetime import datetime, timezone

from talentspark.operators import prepare


def test_only_one_whole_json_object_is_a_valid_body(spark):
    # Made-up bodies; all but the first two are corrupted on purpose.
    bodies = ['{"a": 1}', ' {"a": {"b": [1, 2]}} ', '{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}}', '{"a":1},{"b":2}', '[1]', '{"a":', ""]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    valid = rows.where(prepare.posting_is_object(rows["body"])).collect()
    assert sorted(r["i"] for r in valid) == [0, 1]
