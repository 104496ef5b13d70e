"""Session-level helpers: the shared work folder and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

# Most bytes that a side of a join may have to be shipped to every executor, and the most rows
# of a table that is known to hold only a few numbers in each.
BROADCAST_BYTES = 64 << 20
BROADCAST_ROW_LIMIT = BROADCAST_BYTES // 128


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  When nothing is set and the session runs
    in local mode, a fresh folder under the system temporary directory is created
    and registered, which is only acceptable because local mode has a single
    machine.  On a cluster an unset checkpoint folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="ridgeway-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the rows of ``df`` take: texts as long as they are, other values by type."""
    row = F.lit(16).cast("long")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, AtomicType):
            size = F.octet_length(c) if isinstance(field.dataType, (StringType, BinaryType)) else F.lit(8)
        else:
            size = F.octet_length(F.to_json(F.struct(c)))
        row = row + F.coalesce(size, F.lit(0))
    return df.agg(F.sum(row)).first()[0] or 0


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with a side that is expected to be small.

    The small side is measured first; it is broadcast only when its rows take at most
    ``limit`` bytes, otherwise the join is left to a shuffle (where adaptive
    execution can still split skewed keys).
    """
    if table_bytes(small) <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
