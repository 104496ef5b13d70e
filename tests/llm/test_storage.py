import os
from urllib.parse import urlparse

from ridgeway.llm.storage import discard, written


def test_only_written_tables_are_deleted(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/own")
    kept, used, other = spark.read.parquet(f"{scratch}/own"), written(spark.range(5), "numbers"), written(spark.range(7), "numbers")
    folder = os.path.dirname(urlparse(used.inputFiles()[0]).path)
    assert os.path.exists(folder)
    discard(used.union(kept))
    assert not os.path.exists(folder)
    assert (kept.count(), other.count()) == (3, 7)
