"""Access to the stored tables under a tables root folder, and to the shared
work folder where jobs keep their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from legstats import schema as S


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Table ``name`` under ``root``; with ``schema`` the files are read with
    the declared types and no schema-discovery job runs."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_legs(spark: SparkSession, root: str) -> DataFrame:
    """Raw leg records as delivered, every row (copies included)."""
    return read_table(spark, root, S.LEGS_TABLE, S.LEG_SCHEMA)


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.REVISIONS_TABLE, S.REVISION_SCHEMA)


def read_planned_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.FLIGHTS_TABLE, S.FLIGHT_SCHEMA)


def read_carriers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.CARRIERS_TABLE, S.CARRIER_SCHEMA)


def read_aerodromes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, S.AERODROMES_TABLE, S.AERODROME_SCHEMA)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their stored outputs and iteration checkpoints there, never to
    a machine-local folder.  On a cluster a session without the setting is an
    error.  A local-mode session (one machine, where a local folder is the
    shared folder) without it gets a new temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="legstats-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/legstats/{job}/{uuid.uuid4().hex}"
