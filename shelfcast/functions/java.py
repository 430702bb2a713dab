"""Runtime compilation and registration of Java UDFs."""

import tempfile
import threading
import zipfile
from functools import cache
from importlib.resources import files
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_registration_lock = threading.Lock()


def register_java_udf(spark: SparkSession, class_name: str) -> str:
    """Register a Java UDF with binary output and return its SQL name. Its bundled source is compiled on first use."""
    udf_name = class_name.replace(".", "_").lower()
    with _registration_lock:
        if not spark.catalog.functionExists(udf_name):
            jar_path, java_udf = _compile_java_class(spark.sparkContext, class_name)
            spark.sql(f'ADD JAR "{jar_path.as_uri()}"')
            # ``registerJavaFunction`` requires generic signatures, which Janino does not emit.
            binary_type = spark._jvm.org.apache.spark.sql.types.DataTypes.BinaryType
            spark._jsparkSession.udf().register(udf_name, java_udf, binary_type)
    return udf_name


@cache
def _compile_java_class(sc: SparkContext, class_name: str) -> tuple[Path, JavaObject]:
    """Compile a class and return a JAR for the executors and an instance. Spark deletes the JAR on shutdown.

    Uses the Janino compiler bundled with Spark, so no JDK or build step is needed.
    """
    package, _, simple_name = class_name.rpartition(".")
    compiler = sc._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files(package).joinpath(f"{simple_name}.java").read_text())
    jar_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), f"{class_name}.jar"
    )
    with zipfile.ZipFile(jar_path, "w") as jar:
        for name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{name.replace('.', '/')}.class", bytecode)
    return jar_path, compiler.getClassLoader().loadClass(class_name).newInstance()
