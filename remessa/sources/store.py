"""Published tables in a shared folder: each version in a folder of its own behind a pointer.

A table published as a whole keeps every version in ``<root>/<name>/version=<id>``.
The small file ``<root>/<name>/_current`` names the one in use and is replaced in one
atomic rename once a version is completely written. Readers see the previous version
or the new one, and those that have a version open keep its files. A run that stops
leaves the table as it was. Versions no longer in use stay until the storage owner
removes them, for example with a lifecycle rule on the folder's age.

A table of several outputs, one per value of a column, switches as a whole too: each
version lists the folder in use for every output, its own for the values it wrote and
earlier ones for the rest. So a run replaces all its outputs in one step, and outputs of
values that no longer occur stay.

Tables that only grow are written in place, one partition per load. A write that reads its
own target is refused. A table has one writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POINTER = "_current"
OUTPUTS = "_outputs"


class TableStore:
    """Parquet tables below one root folder, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def read_text(self, path: str) -> str | None:
        """The content of a small file below the root, or None without one."""
        fs, file = self._fs(f"{self.root}/{path}")
        if not fs.exists(file):
            return None
        stream = fs.open(file)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Replace a small file below the root in one atomic step."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        _, file = self._fs(f"{self.root}/{path}")
        fs, draft = self._fs(f"{os.path.dirname(f'{self.root}/{path}')}/_next-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(text.encode())
        stream.close()
        overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf).rename(draft, file, overwrite)

    def path(self, name: str) -> str:
        """The folder that holds the table's data now."""
        version = self.read_text(f"{name}/{POINTER}")
        return f"{self.root}/{name}/{version}" if version else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        fs, p = self._fs(self.path(name))
        return bool(fs.exists(p))

    def check_not_source(self, df: DataFrame, name: str) -> None:
        """Refuse to write a table that the DataFrame reads from; looks at the folders read, not at each file."""
        def local(path: str) -> str:
            return os.path.normpath(path.replace("file://", "").replace("file:", "")) + os.sep

        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                roots = leaf.relation().location().rootPaths()
                if any(local(roots.apply(i).toString()).startswith(local(f"{self.root}/{name}")) for i in range(roots.size())):
                    raise ValueError(f"table {name} is also a source of the data written to it")

    def write_version(self, df: DataFrame, name: str, partition_by: str | None = None,
                      version: str | None = None, part: str = "") -> str:
        """Write a complete version of a table without putting it to use; returns its name.

        A version may consist of several parts with their own columns, written one by one.
        """
        version = version or f"version={uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.root}/{name}/{version}/{part}")
        return version

    def switch(self, name: str, version: str) -> None:
        """Put a written version to use in one atomic step."""
        self.replace_text(f"{name}/{POINTER}", version)

    def outputs(self, name: str) -> dict[str, str]:
        """The outputs of a table, as folders ``<column>=<value>``, with the version that holds each."""
        version = self.read_text(f"{name}/{POINTER}")
        listed = version and self.read_text(f"{name}/{version}/{OUTPUTS}")
        return json.loads(listed) if listed else {}

    def publish_outputs(self, df: DataFrame, name: str, column: str, version: str | None = None) -> None:
        """Replace the outputs of all values of ``column`` in ``df`` in one step; others stay as they are.

        A caller that updates outputs from their own current rows names the ``version`` itself.
        """
        if version is None:
            self.check_not_source(df, name)
        outputs = self.outputs(name)
        version = self.write_version(df, name, column, version)
        fs, folder = self._fs(f"{self.root}/{name}/{version}")
        written = [status.getPath().getName() for status in fs.listStatus(folder)]
        outputs |= {output: version for output in written if output.startswith(f"{column}=")}
        self.replace_text(f"{name}/{version}/{OUTPUTS}", json.dumps(outputs))
        self.switch(name, version)

    def read_outputs(self, name: str, schema: StructType) -> DataFrame:
        """The rows of all outputs of a table under ``schema``, which includes the column of their values."""
        found = self.spark.createDataFrame([], schema)
        by_version = defaultdict(list)
        for output, version in self.outputs(name).items():
            by_version[version].append(output)
        for version, written in by_version.items():
            base = f"{self.root}/{name}/{version}"
            found = found.unionByName(self.spark.read.schema(schema).option("basePath", base)
                                      .parquet(*[f"{base}/{output}" for output in written]))
        return found

    def publish(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` as the new version of a table and put it to use; returns its folder."""
        self.check_not_source(df, name)
        self.switch(name, self.write_version(df, name, partition_by))
        return self.path(name)

    def publish_partitions(self, df: DataFrame, name: str, partition_by: str) -> str:
        """Replace only the partitions present in ``df``; others stay as they are.

        Spark's dynamic partition overwrite stages the files and moves each
        partition into place at commit.
        """
        self.check_not_source(df, name)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(self.path(name)))
        return self.path(name)

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        self.check_not_source(df, name)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        return self.path(name)

    def read(self, name: str, schema=None, part: str = "") -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(name)}/{part}")
