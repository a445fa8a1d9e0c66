"""Read and atomically update a directory's JSON manifest.

Manifests are versioned and alternate between two files. A write never modifies the latest version,
so it stays intact for concurrent readers and after a crash mid-write. This avoids renames, which
are not atomic on object stores.
"""

import json
from typing import Any

from pyspark.sql import SparkSession

from farelake.sources.storage import join_path, read_text, write_text

_MANIFEST_FILES = ("manifest-even.json", "manifest-odd.json")


def read_manifest(spark: SparkSession, directory: str) -> dict[str, Any]:
    """Return the latest valid manifest with its version ``number``, or ``{}`` if none exists."""
    manifests = (
        _parse_manifest(read_text(spark, join_path(directory, name)))
        for name in _MANIFEST_FILES
    )
    return max(manifests, key=lambda manifest: manifest.get("number", 0))


def write_manifest(
    spark: SparkSession, directory: str, content: dict[str, Any]
) -> None:
    """Write ``content`` as the next manifest version."""
    version = read_manifest(spark, directory).get("number", 0) + 1
    text = json.dumps({**content, "number": version}, indent=2)
    write_text(spark, join_path(directory, _MANIFEST_FILES[version % 2]), text)


def _parse_manifest(text: str) -> dict[str, Any]:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return {}
