"""Shared storage utilities: path metadata, scratch space, and file access from executor tasks."""

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import literal

# Metadata key on a listing's ``path`` column that records the root of the listing.
LISTED_LOCATION = "listed_location"

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_URI = re.compile(r"(?s)([A-Za-z][\w+.-]*):(?://([^/]*))?(.*)")

# Maps Hadoop fs.s3a settings to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


class Location:
    """A path or URI, resolved through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = path.getFileSystem(_get_hadoop_conf(spark))
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def is_empty(self) -> bool:
        return not self._fs.listStatusIterator(self._path).hasNext()

    def usage(self) -> tuple[int, int]:
        """Return the number of files at or below this location and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def rename(self, source: str, destination: str) -> None:
        """Rename a URI on this location's file system. The destination must not exist."""
        new_path = self._hadoop_path(destination)
        if self._fs.exists(new_path) or not self._fs.rename(
            self._hadoop_path(source), new_path
        ):
            raise OSError(f"Could not rename {source} to {destination}")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @contextmanager
    def draft_folder(self, prefix: str) -> Iterator[str]:
        """Create a hidden staging subdirectory. It is deleted on exit unless it has been renamed into place."""
        staging_dir = f"{self.uri.rstrip('/')}/.{prefix}.draft-{uuid.uuid4().hex[:12]}"
        self._fs.mkdirs(self._hadoop_path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._hadoop_path(staging_dir), True)

    def read(self) -> bytes:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write(self, content: bytes) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(bytearray(content))

    def _hadoop_path(self, uri: str):
        return self._spark._jvm.org.apache.hadoop.fs.Path(uri)


class TaskFileSystem:
    """Opens qualified URIs in a Python task, where Hadoop is unavailable, caching one client per store.

    It is built from the session and serialized with the task's closure, so tasks access S3 with the same
    endpoint and credentials as Spark itself.
    """

    def __init__(self, spark: SparkSession):
        self._s3_settings = _s3_settings(spark)
        self._stores: dict[tuple[str, str], tuple[arrow_fs.FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = _split_uri(uri)
        if (scheme, authority) not in self._stores:
            self._stores[scheme, authority] = (
                (arrow_fs.S3FileSystem(**self.s3_options(authority)), authority)
                if scheme == "s3"
                else arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
            )
        filesystem, base = self._stores[scheme, authority]
        return filesystem, base.rstrip("/") + path

    def s3_options(self, bucket: str) -> dict[str, str | bool]:
        """Return the S3 client options for a bucket. Per-bucket settings override global ones."""

        def get_setting(name: str) -> str:
            return self._s3_settings.get(
                f"bucket.{bucket}.{name}", self._s3_settings.get(name, "")
            ).strip()

        options = {
            option: get_setting(name)
            for name, option in _S3_OPTIONS.items()
            if get_setting(name)
        }
        options["scheme"] = (
            "http"
            if get_setting("connection.ssl.enabled").lower() == "false"
            else "https"
        )
        if "endpoint_override" in options:
            options["force_virtual_addressing"] = (
                get_setting("path.style.access").lower() != "true"
            )
        if get_setting("aws.credentials.provider").endswith(
            "AnonymousAWSCredentialsProvider"
        ):
            options["anonymous"] = "access_key" not in options
        return options

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.resolve(uri)
        return filesystem.open_input_file(path)

    @contextmanager
    def replacing(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. Readers see the old content or the new, even if the task fails or runs twice."""
        filesystem, path = self.resolve(uri)
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent_dir)
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, path)


def get_input_locations(df: DataFrame) -> list[str]:
    """Return the root paths that Spark's readers scan for ``df``, plus the listed location if it is a listing."""
    roots = [
        field.metadata[LISTED_LOCATION]
        for field in df.schema
        if LISTED_LOCATION in field.metadata
    ]
    as_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for leaf in as_list(df._jdf.queryExecution().analyzed().collectLeaves()):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            roots += [
                path.toString()
                for path in as_list(leaf.relation().location().rootPaths())
            ]
        elif leaf.nodeName() in ("HiveTableRelation", "DataSourceV2Relation"):
            roots += map(unquote, df.inputFiles())
    return roots


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that ``uri`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


def check_no_overlap(spark: SparkSession, target: str, inputs: Iterable[str]) -> None:
    """Raise if overwriting ``target`` would destroy an input, or if the output would be read back as input."""
    target_uri = _normalize_uri(Location(spark, target).uri)
    for source in inputs:
        source_uri = _normalize_uri(
            source if _URI.fullmatch(source) else Location(spark, source).uri
        )
        if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
            raise ValueError(f"The target {target} overlaps the input {source}")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in the shared checkpoint directory, for tables backed by scratch directories."""
    name = f"millrace_{uuid.uuid4().hex[:12]}"
    database_uri = Location(spark, scratch_folder(spark, "database")).uri
    spark.sql(f"CREATE DATABASE {name} LOCATION {literal(database_uri)}")
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def _get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers, including runtime session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _s3_settings(spark: SparkSession) -> dict[str, str]:
    settings = _get_hadoop_conf(spark).getPropsWithPrefix("fs.s3a.")
    # Serialize to JSON to avoid a JVM round trip per entry.
    return json.loads(
        spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString(
            settings
        )
    )


def _split_uri(uri: str) -> tuple[str, str, str]:
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    return ("s3" if scheme in ("s3a", "s3n") else scheme), authority, path


def _normalize_uri(uri: str) -> str:
    scheme, authority, path = _split_uri(uri)
    if scheme == "file":
        path = os.path.realpath(path)
    return f"{scheme}://{authority}{path.rstrip('/')}/"
