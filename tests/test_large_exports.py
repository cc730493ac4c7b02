"""Tests for sorted exports of large tables, where file and task counts scale with input size."""

import csv

from flowcast.operators import frames
from flowcast.plans.exports import export_sorted
from tests.compare import collect_rows


def test_export_files_and_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch
):
    def export_and_verify(num_rows):
        df = spark.range(num_rows).selectExpr(
            "id * 7 % 13 AS station", "id * 31 % 5003 AS hour"
        )
        numbered = export_sorted(df, ["station", "hour"], str(tmp_path))
        parts = [p.read_text().splitlines()[1:] for p in sorted(tmp_path.glob("*.csv"))]
        written = [tuple(map(int, line)) for part in parts for line in csv.reader(part)]
        assert written == sorted(collect_rows(df))
        assert sorted(collect_rows(numbered)) == [
            (n, *row) for n, row in enumerate(written, start=1)
        ]
        return len(parts), numbered.rdd.getNumPartitions()

    # spark.range is estimated at 8 bytes per row, so this is 20 rows per task.
    monkeypatch.setattr(frames, "BYTES_PER_TASK", 160)
    base_partitions = 2 * spark.sparkContext.defaultParallelism + 2
    file_counts, partition_counts = zip(
        export_and_verify(20 * base_partitions), export_and_verify(40 * base_partitions)
    )
    assert file_counts == (base_partitions, 2 * base_partitions)
    assert partition_counts[1] > 1.5 * partition_counts[0]
