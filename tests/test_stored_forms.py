"""Line tables stored as part files, joined JSON objects and extreme costs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendscope.functions.numeric import money_sum
from spendscope.plans import jobs
from spendscope.sources.logs import read_log_batches


def test_stream_reads_folders_of_part_files(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/telemetry_lines.parquet").repartition(3).write.parquet(f"{scratch}/telemetry_lines.parquet")
    expected = jobs.ingest_stats(spark, small_dir).first().asDict()
    for base in (small_dir, scratch):
        found = jobs.stream_ingest_stats(spark, base).first().asDict()
        assert {k: found[k] for k in expected if k in found} == {k: v for k, v in expected.items() if k in found}


def test_only_a_whole_line_is_a_batch(spark):
    # Lines made up for the test.
    texts = ['{"logEvents": [{}]}', '{"a": 1}{"b": 2}', '{"a": 1} junk }', '{"a": 1},{"b": 2}', "[]"]
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")
    found = {r.line_id: (r.parsed, r.n_log_events) for r in read_log_batches(lines).collect()}
    assert found == {0: (True, 1), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None)}


@pytest.mark.parametrize(("costs", "total"), [([1e30, 1.0], 1e30), ([1e-11, 2e-11], 3e-11), ([0.1] * 10, 1.0), ([None], None), ([], None)])
def test_money_beyond_the_decimal(spark, costs, total):
    rows = spark.createDataFrame([(c,) for c in costs], "cost double")
    found = rows.agg(money_sum(F.col("cost"))).first()[0]
    assert found == (None if total is None else pytest.approx(total, rel=1e-12))
