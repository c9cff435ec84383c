"""Report rules and where jobs keep what they write."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Rules:
    """Thresholds of the departure classes and of the club.

    early_secs:      a departure this many seconds early or more is early (inclusive).
    late_secs:       a departure this many seconds late or more is late (inclusive).
    min_departures:  least departures an operator needs for the club (inclusive).
    min_rate:        least on-time rate for the club, tested on the unrounded ratio.
    rate_inclusive:  True tests ``rate >= min_rate``; False tests ``rate > min_rate``.
    unmatched:       'keep' counts facts whose operator or route key names no
                     dimension row in a null group; 'drop' leaves them out.
    """

    early_secs: int = -60
    late_secs: int = 300
    min_departures: int = 675
    min_rate: float = 0.895
    rate_inclusive: bool = True
    unmatched: str = "keep"

    def __post_init__(self) -> None:
        if self.unmatched not in ("keep", "drop"):
            raise ValueError(f"unmatched must be 'keep' or 'drop', not {self.unmatched!r}")
        if self.early_secs >= self.late_secs:
            raise ValueError("early_secs must be below late_secs")

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT_RULES = Rules()

# The stricter club: the rate must exceed the threshold, and facts of unknown
# operators or routes are dropped.
STRICT_DROP_RULES = Rules(rate_inclusive=False, unmatched="drop")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts live below it, so that
    any executor can read them after another one is lost.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs, below :func:`shared_dir`."""
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/punctuality/{job}/{tag}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job, below :func:`job_dir`.

    Streams started by a run keep their checkpoint here, so a later run with
    changed code never resumes from another run's state.
    """
    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/punctuality/rdd")
    return folder
