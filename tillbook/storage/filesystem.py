"""File operations missing from the DataFrame API, for any file system Spark is configured for."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and host that Spark would resolve."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def url_path(self) -> str:
        """Return the URL-encoded absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getRawPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark also skips."""
        if not self._fs.exists(self._path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._entry(name))

    def file_paths(self) -> DataFrame:
        """Recursively list the ``path`` of every file, including empty and hidden files.

        The listing stays in the JVM, like the one that Spark builds for any scan of the folder.
        """
        jvm = self._spark._jvm
        spark_pkg = jvm.org.apache.spark
        collections = jvm.org.apache.commons.collections4
        statuses = spark_pkg.deploy.SparkHadoopUtil.get().listLeafStatuses(
            self._fs, self._path
        )
        listing = jvm.scala.jdk.javaapi.CollectionConverters.asJava(statuses)
        for transformer in map(
            collections.TransformerUtils.invokerTransformer, ("getPath", "toString")
        ):
            listing = collections.CollectionUtils.collect(listing, transformer)
        paths = self._spark._jsparkSession.createDataset(
            listing, spark_pkg.sql.Encoders.STRING()
        )
        return DataFrame(paths.toDF(), self._spark).toDF("path")

    def qualified_path(self) -> str:
        """Return the fully qualified folder path, in the format used by ``file_paths``."""
        return self._fs.makeQualified(self._path).toString()

    def read_text(self, name: str) -> str:
        """Read a small file in the folder as UTF-8 text."""
        stream = self._fs.open(self._entry(name))
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists.

        Concurrent calls are safe only on file systems where rename never overwrites, such as HDFS.
        """
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._entry(name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    @cached_property
    def _path(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
