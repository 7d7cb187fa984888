"""Load the geometry functions into a running Spark session."""

from __future__ import annotations

import threading
import weakref

from pyspark.sql import SparkSession

from plotsift.jvm import build

_installed: weakref.WeakSet[SparkSession] = weakref.WeakSet()
_lock = threading.Lock()


def install(spark: SparkSession) -> None:
    """Distribute the JAR to the executors and register the ``geo_*`` SQL functions, once per session."""
    with _lock:
        if spark in _installed:
            return
        jvm_session = spark._jsparkSession
        # Streaming micro-batches run in cloned sessions, which inherit the registered functions.
        if (
            "geo_union_agg"
            not in jvm_session.sessionState()
            .functionRegistry()
            .listFunction()
            .mkString(" ")
        ):
            if not build.is_up_to_date():
                raise RuntimeError(
                    f"{build.JAR} is missing or out of date; run python -m plotsift.jvm.build."
                )
            spark.sql(f"ADD JAR '{build.JAR.as_uri()}'")
            functions_class = (
                jvm_session.sharedState()
                .jarClassLoader()
                .loadClass("plotsift.GeometryFunctions")
            )
            functions_class.newInstance().register(jvm_session)
        _installed.add(spark)
