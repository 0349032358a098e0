"""Fleet-wide analytics on Apache Spark run telemetry."""

from runprism.session import build_session
from runprism.telemetry import Telemetry

__all__ = ["Telemetry", "build_session"]
