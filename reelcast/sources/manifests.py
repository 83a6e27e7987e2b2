"""Read and write manifests, which list a published folder's current files and their checksums.

Publishing never deletes files, so stale files from earlier publishes may remain. Readers rely on the manifest.
"""

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)

from reelcast.functions.columns import named_struct
from reelcast.sources.storage import Location

MANIFEST = "_manifest.json"


def checksum(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def read_manifest(folder: Location) -> dict | None:
    file = folder / MANIFEST
    return json.loads(file.read_bytes()) if file.exists() else None


def write_manifest(
    folder: Location, contents: Mapping[str, bytes], **metadata: object
) -> None:
    manifest = metadata | {
        "sha256": {name: checksum(contents[name]) for name in sorted(contents)}
    }
    (folder / MANIFEST).write_bytes(
        json.dumps(manifest, separators=(",", ":")).encode()
    )


def manifest_json_agg(name: str, sha256: Column, **metadata: Column) -> Column:
    """Aggregate a folder's small set of files into the ``write_manifest`` format, omitting any with a null checksum."""
    entries = sort_array(collect_list(when(sha256.isNotNull(), struct(name, sha256))))
    return to_json(
        named_struct(**metadata, sha256=map_from_entries(entries)),
        {"ignoreNullFields": "false"},
    ).cast("binary")
