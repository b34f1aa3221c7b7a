"""Test that column profiles are exact and task size stays bounded as the input grows."""

from cupel.operators import profile
from tests.builders import collect_stage_metrics


def test_profile_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 5000, raising=False)

    def measure_shuffle_records_per_task(num_rows):
        df = spark.range(num_rows, numPartitions=2).selectExpr(
            "nullif(id % 2, 1) AS load", "id", "IF(id < 10, NULL, 'same') AS note"
        )
        profile_df = profile.profile_columns(df, ["load"], ["id", "note"])
        actual_rows = set()
        stages = collect_stage_metrics(
            spark, lambda: actual_rows.update(map(tuple, profile_df.collect()))
        )
        assert actual_rows == {
            (0, "id", num_rows // 2, 0, num_rows // 2, "0", str(num_rows - 2)),
            (None, "id", num_rows // 2, 0, num_rows // 2, "1", str(num_rows - 1)),
            *(
                (load, "note", num_rows // 2, 5, 1, "same", "same")
                for load in (0, None)
            ),
        }
        aggregation_stages = [stage for stage in stages if stage.peakExecutionMemory()]
        return max(
            stage.shuffleWriteRecords() / stage.numTasks()
            for stage in aggregation_stages
        )

    assert measure_shuffle_records_per_task(
        100_000
    ) < 1.5 * measure_shuffle_records_per_task(25_000)
