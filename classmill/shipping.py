"""Distribute this package's code to the executors once per application, so it need not be installed on them."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_shipped: WeakKeyDictionary = WeakKeyDictionary()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers."""
    package = Path(__file__).parent

    def ship() -> None:
        modules = {
            path.relative_to(package.parent).as_posix(): path.read_bytes()
            for path in package.rglob("*.py")
        }
        spark.sparkContext.addPyFile(_write_archive("classmill-modules.zip", modules))

    # If the package is not a directory, it was passed as an archive via --py-files and the workers already have it.
    if package.is_dir():
        _ship_once(spark, __package__, ship)


def ship_java_class(spark: SparkSession, class_name: str, source: str):
    """Compile a class with Spark's bundled Janino compiler, distribute it as a JAR and return an instance."""

    def compile_and_ship():
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(source)
        classes = {
            f"{name.replace('.', '/')}.class": bytes(code)
            for name, code in compiler.getBytecodes().items()
        }
        spark._jsc.addJar(_write_archive(f"{class_name}.jar", classes))
        return compiler.getClassLoader().loadClass(class_name).newInstance()

    return _ship_once(spark, class_name, compile_and_ship)


def _ship_once(spark: SparkSession, name: str, ship_fn: Callable):
    with _lock:
        cache = _shipped.setdefault(spark.sparkContext, {})
        if name not in cache:
            cache[name] = ship_fn()
        return cache[name]


def _write_archive(name: str, entries: Mapping[str, bytes]) -> str:
    """Write a zip archive under the SparkFiles root directory, from which Spark serves it to each new executor."""
    path = Path(SparkFiles.getRootDirectory(), "classmill-archives", name)
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for entry, content in entries.items():
            archive.writestr(entry, content)
    return str(path)
