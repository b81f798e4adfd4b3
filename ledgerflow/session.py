"""Session settings sized to the input, for jobs that run over large tables.

Shuffle partitions are capped: every map task writes an index entry for each, and
statistics shuffle far less than they read.

Spark's defaults (200 shuffle partitions, 128 MB file splits) fit neither a
laptop nor a thousand-executor cluster.  ``scale_settings`` sizes the first
shuffle so each partition holds about ``partition_bytes`` of input and lets
adaptive execution coalesce small partitions and split skewed join keys at
run time.  Only SQL settings are returned, so they can be applied to a
running session.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = 256 * MB, min_partitions: int = 8, max_partitions: int = 20_000) -> dict[str, str]:
    partitions = min(max_partitions, max(min_partitions, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 * MB)),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, **kwargs) -> dict[str, str]:
    settings = scale_settings(input_bytes, **kwargs)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
