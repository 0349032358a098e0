import random
from functools import cache
from runprism.eventlog.events import get_rejected_lines
from tests.builders import event, events, rows, stage_info


def stage_submitted(stage_id: int, **overrides) -> str:
    return event(
        "StageSubmitted", {"Stage Info": {**stage_info(stage_id), **overrides}}
    )


def stage_completed(
    stage_id: int, attempt: int = 0, duration_ms: int = 10, **overrides
) -> str:
    return event(
        "StageCompleted",
        {
            "Stage Info": {
                **stage_info(stage_id, attempt, submission=0, completion=duration_ms),
                **overrides,
            }
        },
    )


def plan_tree(name: object, *children: dict, metrics: list[tuple] = ()) -> dict:
    metric_definitions = [
        {
            "name": metric_name,
            "accumulatorId": accumulator_id,
            "metricType": metric_type,
        }
        for metric_name, accumulator_id, metric_type in metrics
    ]
    return {"nodeName": name, "children": list(children), "metrics": metric_definitions}


def test_non_blank_lines_are_parsed_or_rejected_with_a_reason(spark):
    # The malformed lines are intentionally corrupt.
    valid_lines = [
        '{"Event": "a.b.SparkListenerSQLExecutionEnd"}',
        ' {"x": 1, "Event": "Audit"} \r',
    ]
    malformed_lines = [
        "WARN stalled",
        '[{"Event": "A"}]',
        '{"Event": "A", "x": ',
        '{"Event": "A"}{"Event": "B"}',
        '{"Event": 5}',
    ]
    lines_df = events(spark, [*valid_lines, "", "   ", *malformed_lines]).distinct()
    assert rows(lines_df.filter("event_type IS NOT NULL"), "line_no", "event_type") == [
        (1, "SQLExecutionEnd"),
        (2, "Audit"),
    ]
    assert rows(get_rejected_lines(lines_df), "line_no", "reason") == [
        (5, "not a JSON object"),
        (6, "not a JSON object"),
        (7, "cut off or malformed JSON"),
        (8, "cut off or malformed JSON"),
        (9, "no event name"),
    ]
