from runprism.analysis import failures
from tests.builders import minutes_after_noon, rows, task, telemetry


def test_failed_jobs_are_linked_to_their_executions_and_latest_error(spark):
    data = telemetry(
        spark,
        jobs=[
            {"status": "FAILED", "stage_ids": [0, 1, 0, None, 9]},
            {"status": "FAILED", "stage_ids": [0]},
            {"status": "FAILED"},
            {"status": "FAILED", "stage_ids": [2]},
            {"status": "failed", "stage_ids": [0]},
        ],
        stages=[
            {"stage_id": 0, "status": "FAILED"},
            {"stage_id": 0, "stage_attempt_id": 1, "status": "FAILED"},
            {"stage_id": 1, "status": "COMPLETE"},
            {"stage_id": 2, "status": "FAILED"},
        ],
        tasks=[
            task(1, "FAILED", task_id=5, error_message="Earlier"),
            task(
                1,
                "FAILED",
                task_id=5,
                stage_attempt_id=1,
                error_message="java.lang.Outer$Error_2: no",
                host="b",
            ),
            task(1, "FAILED", task_id=6),
            task(1, "FAILED", task_id=7, error_message="Outdated"),
            task(
                1,
                "KILLED",
                task_id=7,
                error_message="Killed",
                fetched_at=minutes_after_noon(1),
            ),
            task(1, "FAILED", task_id=8, stage_id=1, error_message="Retried"),
            task(1, "FAILED", task_id=9, stage_id=2, error_message=" (no name)"),
        ],
        sql_executions=[
            {"failed_job_ids": [0, 0], "running_job_ids": [0, 2]},
            {"success_job_ids": [0]},
            {},
        ],
    )
    columns = [
        "execution_ids",
        "failed_stages",
        "failed_tasks",
        "stage_attempt_id",
        "host",
        "error_kind",
    ]
    assert rows(
        failures.get_job_failures(data), "job_id", *columns, "same_kind_jobs"
    ) == [
        (0, [0, 1], 2, 3, 1, "b", "java.lang.Outer$Error_2", 2),
        (1, [], 2, 3, 1, "b", "java.lang.Outer$Error_2", 2),
        (2, [0], 0, 0, None, None, None, None),
        (3, [], 1, 1, 0, None, "", 1),
    ]
