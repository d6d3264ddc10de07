"""One ``Study`` per session and state of the inputs, so reports over the same inputs share stages."""

from __future__ import annotations

from pyspark.sql import SparkSession

from halfstar.plans.study import Study

_STUDIES: dict[tuple[str, str, str], Study] = {}


def study(spark: SparkSession, data_dir: str) -> Study:
    """The study of ``data_dir`` in this session; its stages live in the shared store.

    The input files are looked at on every call: tables that have changed get a study and
    stages of their own.
    """
    found = Study(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), found.store.root)
    return _STUDIES.setdefault(key, found)
