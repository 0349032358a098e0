from runprism.sources.audit import audit_logs
from tests.builders import (
    app_start,
    event,
    job_end,
    job_start,
    rows,
    task_end,
    task_start,
)
from tests.log_files import (
    CODECS,
    compress_with_spark,
    write_files,
    text_of,
    compress_zstd,
)

START, END = app_start(), event("ApplicationEnd")
COMPLETE_LOG = text_of(
    START, job_start(0, []), task_start(0), "junk", "", task_end(0), job_end(0), END
)


def test_audit_reports_incomplete_logs_and_corrupt_files(spark, tmp_path):
    files = {
        f"whole.{codec.lower()}": compress_with_spark(spark, codec, COMPLETE_LOG)
        for codec in CODECS
    }
    minimal_task_end = event("TaskEnd", {"Task Info": {"Task ID": 0}})
    # These files are intentionally incomplete or corrupt.
    files |= {
        "headless": text_of(END),
        "unended": text_of(
            START,
            job_start(3, []),
            task_start(3),
            task_end(3, reason="Resubmitted"),
            END,
        ),
        "unstarted": text_of(
            START, job_start(0, []), minimal_task_end, minimal_task_end, event("JobEnd")
        ),
        "gaps/events_2_a": text_of(START),
        "gaps/events_5_a": text_of(END),
        "live/appstatus_a.inprogress": b"",
        "live/events_1_a.zstd": compress_zstd(text_of(START, task_start(0))),
        "live/events_2_a.zstd": compress_zstd(text_of(task_end(0)))[:-4],
        "torn/events_1_a.zstd": compress_zstd(text_of(START, ""))
        + compress_zstd(b"lost")[:-1],
        "torn/events_2_a.zstd": compress_zstd(text_of(task_start(0))),
        "flipped.lz4": files["whole.lz4"]
        + files["whole.lz4"].replace(b"junk", b"bunk"),
    }
    audit_df = audit_logs(
        spark, write_files(tmp_path / "logs", files), str(tmp_path / "out")
    )
    assert rows(audit_df, *audit_df.columns) == [
        ("flipped.lz4", 1, 6, 1, 0, 0, 0, "INCOMPLETE"),
        ("gaps", 2, 2, 0, 3, 0, 0, "INCOMPLETE"),
        ("headless", 1, 1, 0, 0, 0, 0, "INCOMPLETE"),
        ("live", 2, 2, 0, 0, 0, 1, "RUNNING"),
        ("torn", 2, 2, 0, 0, 0, 1, "INCOMPLETE"),
        ("unended", 1, 5, 0, 0, 0, 2, "INCOMPLETE"),
        ("unstarted", 1, 5, 0, 0, 1, 1, "INCOMPLETE"),
        *(
            (f"whole.{codec}", 1, 6, 1, 0, 0, 0, "COMPLETE")
            for codec in ("lz4", "lzf", "snappy", "zstd")
        ),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/v000001/damaged_files.parquet"),
        "file_path",
        "problem",
    ) == [
        ("flipped.lz4", "ValueError: an LZ4 block fails its checksum"),
        ("live/events_2_a.zstd", "EOFError: the file is cut off"),
        ("torn/events_1_a.zstd", "EOFError: the file is cut off"),
    ]
