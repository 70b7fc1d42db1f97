"""Shared inputs of the catalogue jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docweave.catalogue import CATALOGUE
from docweave.operators.loading import documents
from docweave.operators.pinyin import Readings
from docweave.sources.tables import read_table

# Default load and run time of the jobs: 2026-03-01 00:00:00 UTC in epoch ms.
DEFAULT_LOAD_MS = 1772323200000


def source(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_source")


def readings(spark: SparkSession, base_dir: str) -> Readings:
    return Readings.of(read_table(spark, base_dir, "pinyin_dict"))


def collection(spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS) -> DataFrame:
    """The documents a full rebuild of the catalogue publishes (not written)."""
    return documents(source(spark, base_dir), CATALOGUE, readings(spark, base_dir), load_ms)


def snapshot_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live collection before this run as (_id, _version, _source)."""
    snap = read_table(spark, base_dir, "index_snapshot")
    return snap.select(
        snap["doc_id"].alias("_id"), snap["doc_version"].alias("_version"), snap["source_json"].alias("_source")
    )


def new_suffix(load_ms: int) -> str:
    """A generation suffix unique to this run."""
    return f"_{load_ms}_{uuid.uuid4().hex[:8]}"
