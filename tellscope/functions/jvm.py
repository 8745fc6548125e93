"""Access to JVM libraries on the executors, such as image codecs and Hadoop file systems.

PySpark cannot call these from a task, so a few small Java source files wrap them as Spark UDFs.
On first use in a session, each file is compiled with Spark's bundled Janino compiler and added to
the session as a JAR. Janino supports neither generics nor lambdas.
"""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tellscope.runtime import new_scratch_path
from tellscope.sources import files

_LOADING = threading.RLock()


def create_java_object(spark: SparkSession, source: Path, class_name: str):
    """Instantiate `class_name`, nested in the single top-level class of the Java file `source`."""
    with _LOADING:
        if not spark.conf.get(
            loaded_key := f"spark.tellscope.loaded.{source.stem}", None
        ):
            jar_path = f"{new_scratch_path(spark, source.stem)}.jar"
            files.write_bytes_atomic(spark, jar_path, _build_jar(spark, source))
            spark.sql(f"ADD JAR '{files.qualify_path(spark, jar_path)}'")
            spark.conf.set(loaded_key, True)
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    return loader.loadClass(f"tellscope.{source.stem}${class_name}").newInstance()


def wrap_java_udf(
    spark: SparkSession, java_udf, return_type: str
) -> Callable[..., Column]:
    """Register a Java UDF from `create_java_object` and return it as a column function."""
    # registerJavaFunction requires a class with generic types, so register the instance instead.
    udf_name = f"tellscope_{java_udf.getClass().getSimpleName()}_{uuid.uuid4().hex[:8]}"
    data_type = getattr(spark._jvm, "org.apache.spark.sql.types.DataType").fromDDL(
        return_type
    )
    spark._jsparkSession.udf().register(udf_name, java_udf, data_type)
    return partial(F.call_function, udf_name)


def _build_jar(spark: SparkSession, source: Path) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source.read_text())
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    return buffer.getvalue()
