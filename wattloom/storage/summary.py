"""Incrementally refreshed summaries of a large table by respondent and month.

Each summary row stores a fingerprint in `edition`: a hash of the file names for its month and bucket. Every write
produces new file names, so jobs need not report their changes, and a summary stays correct after any interruption.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from wattloom.storage.scratch import short_lived
from wattloom.storage.table import Table
from wattloom.storage.warehouse import create_literal_df

MONTH_BUCKET_PATTERN = re.compile(r"=(\d{4}-\d\d)-\d\d/bucket_of_\d+=(\d+)$")
EDITIONS_SCHEMA = "month string, bucket int, edition string"


def refresh_summary(
    summary: Table,
    source: Table,
    summarize: Callable[[DataFrame], DataFrame],
    *lookups: Table,
) -> DataFrame:
    """Incrementally refresh a stored summary and return the equivalent of running `summarize` on the full source.

    Each summary row must have a `ba_code` and `utc_month`, and depend only on the matching source rows and `lookups`.
    """
    source_files = source.files()
    lookup_files = [lookup.files() for lookup in lookups]
    partition_groups = defaultdict(list)
    for partition in source_files:
        month, bucket = MONTH_BUCKET_PATTERN.search(partition).groups()
        partition_groups[f"{month}-01", int(bucket)].append(partition)
    fingerprints = {
        key: sha256(
            repr([key, *map(source_files.get, partitions), *lookup_files]).encode()
        ).hexdigest()
        for key, partitions in partition_groups.items()
    }
    existing_df = summary.read().filter(lit(summary.is_complete()))
    stored_fingerprints = {
        row.edition for row in existing_df.select("edition").distinct().collect()
    }
    if stored_fingerprints != set(fingerprints.values()):
        changed_partitions = [
            partition
            for key in partition_groups
            if fingerprints[key] not in stored_fingerprints
            for partition in partition_groups[key]
        ]
        rows = ((*key, fingerprint) for key, fingerprint in fingerprints.items())
        # Safe to broadcast: one row per month and bucket, regardless of the number of respondents.
        fingerprints_df = broadcast(
            create_literal_df(source.spark, StructType.fromDDL(EDITIONS_SCHEMA), rows)
        )
        join_keys = {
            "month": col("utc_month").cast("string"),
            "bucket": source.bucket_of("ba_code"),
        }
        recomputed_df = (
            summarize(source.read_partitions(changed_partitions))
            .withColumns(join_keys)
            .join(fingerprints_df, list(join_keys))
        )
        with short_lived(source.spark) as materialize:
            summary.replace(
                materialize(
                    existing_df.join(
                        fingerprints_df, "edition", "left_semi"
                    ).unionByName(recomputed_df.drop(*join_keys))
                )
            )
    return summary.read().drop("edition")
