"""Build the geometry functions JAR from the Java sources in this package.

Run ``python -m plotsift.jvm.build`` after changing the sources. A JDK is required at build time only.
"""

from __future__ import annotations

import hashlib
import subprocess
import tempfile
import zipfile
from pathlib import Path

from pyspark.find_spark_home import _find_spark_home

MODULE_DIR = Path(__file__).resolve().parent
JAR = MODULE_DIR / "plotsift-geometry.jar"
DIGEST_ENTRY = "META-INF/sources.sha256"


def sources() -> list[Path]:
    return sorted((MODULE_DIR / "src").glob("*.java"))


def source_digest() -> str:
    return hashlib.sha256(b"".join(path.read_bytes() for path in sources())).hexdigest()


def is_up_to_date() -> bool:
    """Return whether the JAR exists and was built from the current sources."""
    if not zipfile.is_zipfile(JAR):
        return False
    with zipfile.ZipFile(JAR) as jar:
        return jar.read(DIGEST_ENTRY).decode() == source_digest()


def build() -> None:
    """Compile against Spark's bundled JARs and package the classes. Fixed timestamps keep the build reproducible."""
    class_path = str(Path(_find_spark_home()) / "jars" / "*")
    with tempfile.TemporaryDirectory(dir=MODULE_DIR) as tmp_dir:
        options = ["--release", "17", "-proc:none", "-cp", class_path, "-d", tmp_dir]
        subprocess.run(["javac", *options, *sources()], check=True)
        entries = {
            path.relative_to(tmp_dir).as_posix(): path.read_bytes()
            for path in Path(tmp_dir).rglob("*.class")
        }
    entries[DIGEST_ENTRY] = source_digest().encode()
    with zipfile.ZipFile(JAR, "w") as jar:
        for name, content in sorted(entries.items()):
            jar.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)


if __name__ == "__main__":
    build()
