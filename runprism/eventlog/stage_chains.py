"""Critical path of a job's stage DAG. Computed in a UDF because Spark SQL has no per-row hash table."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from runprism.workers import pickle_module_by_value

_CRITICAL_PATH_TYPE = pa.struct(
    dict.fromkeys(["critical_path_ms", "chain_length"], pa.int64())
)


def _compute_critical_path(stages: Sequence[dict]) -> tuple[int, int]:
    path_ms, depths = {}, {}
    for stage in stages:
        parents = [parent for parent in stage["parent_ids"] or () if parent in path_ms]
        path_ms[stage["stage_id"]] = stage["ms"] + max(
            map(path_ms.get, parents), default=0
        )
        depths[stage["stage_id"]] = 1 + max(map(depths.get, parents), default=0)
    return max(path_ms.values()), max(depths.values())


def critical_path_stats(stages: str) -> Column:
    """Compute `critical_path_ms` and `chain_length` from a topologically sorted array of (stage_id, ms, parent_ids)."""

    @arrow_udf(from_arrow_type(_CRITICAL_PATH_TYPE))
    def critical_path_udf(stages_per_job: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_critical_path, stages_per_job.to_pylist()), _CRITICAL_PATH_TYPE
        )

    return critical_path_udf(stages)


pickle_module_by_value(__name__)
