"""Column functions for JVM features that Spark SQL does not expose.

Spark's image data source only decodes files. Staging each image as a separate file would overload the file
system, so a small Java UDF passes a binary column to the same decoder. Other functions expose the JVM's
hardware-accelerated CRC-32C and Hadoop file systems. The Java sources are stored next to this module and
compiled on first use, so there is nothing to build or install.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_udf, lit
from pyspark.sql.types import DataType

from classmill.shipping import ship_java_class


def crc32c(spark: SparkSession, content: Column | str) -> Column:
    """Return the CRC-32C checksum of a binary column as an unsigned integer."""
    return call_udf(_register_java_udf(spark, "Crc32c", "bigint"), content)


def decode_image(
    spark: SparkSession,
    content: Column | str,
    image_format: str,
    channels: int,
    image_name: Column | str,
) -> Column:
    """Decode 'jpeg' or 'png' content into `height`, `width` and `pixels` bytes with 1 (gray) or 3 (RGB) channels.

    Returns null if the image is in another format, corrupt, truncated, not 8-bit, or has more colour channels
    than requested. An image too large for executor memory or for a single column value fails the job with an
    error that includes `image_name`.
    """
    udf_name = _register_java_udf(
        spark, "DecodePicture", "struct<height: int, width: int, pixels: binary>"
    )
    return call_udf(udf_name, content, lit(image_format), lit(channels), image_name)


def list_folder(folders: DataFrame, glob: str) -> DataFrame:
    """List the subfolders and the files matching `glob` under each `location`, skipping hidden entries.

    Each entry has a `location`, and files also have a `size`. Entries are streamed as rows, so a folder
    may contain any number of them.
    """
    spark = folders.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.row(
        _java_type(spark, "location string, size bigint")
    )
    requests_df = folders.select("location", lit(glob).alias("glob"))
    return DataFrame(
        requests_df._jdf.flatMap(_load_java_class(spark, "ListFolder"), encoder), spark
    )


def read_bytes(
    spark: SparkSession, path: Column | str, start: Column | str, stop: Column | str
) -> Column:
    """Read the bytes between two offsets of a file.

    A range too large for a single column value fails the job with an error that names the file.
    """
    return call_udf(_register_java_udf(spark, "ReadBytes", "binary"), path, start, stop)


def _register_java_udf(spark: SparkSession, class_name: str, return_type: str) -> str:
    udf_name = f"classmill_{class_name.lower()}"
    # Register an instance because registerJavaFunction needs generic signatures, which Janino does not emit.
    spark._jsparkSession.udf().register(
        udf_name, _load_java_class(spark, class_name), _java_type(spark, return_type)
    )
    return udf_name


def _load_java_class(spark: SparkSession, class_name: str):
    source = (
        files(__package__).joinpath(f"{class_name}.java").read_text(encoding="utf-8")
    )
    return ship_java_class(spark, f"classmill.{class_name}", source)


def _java_type(spark: SparkSession, ddl: str):
    return spark._jsparkSession.parseDataType(DataType.fromDDL(ddl).json())
