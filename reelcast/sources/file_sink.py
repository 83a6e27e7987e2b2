"""Write files from the executors, for outputs that require exact file names and contents.

Spark's built-in writers generate their own file names and are slow to commit many small folders, so these files are
written through Arrow's file systems instead.
"""

import hashlib
import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelcast.errors import IncompletePublishError
from reelcast.sources.scratch import stage
from reelcast.sources.storage import Location, get_arrow_file_system

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "draft": pa.string(),
    }
)


def _encode_path_segment(segment: str) -> str:
    encoded = quote(segment, safe=" ") or "%"
    return f"%2E{encoded[1:]}" if encoded.startswith(".") else encoded


def encode_path(path: str) -> str:
    """Encode a relative ``path`` for storage under the target folder.

    Paths come from data, so segments such as ``..`` are percent-encoded to prevent path traversal and collisions.
    """
    return "/".join(map(_encode_path_segment, path.split("/")))


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated content of consecutive rows with the same path within each batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        for path, (start, end) in zip(
            path_runs.values.to_pylist(), pairwise([0, *path_runs.run_ends.to_pylist()])
        ):
            yield path, b"".join(
                batch["content"][start:end].to_numpy(zero_copy_only=False)
            )


def _exists(file_system: FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != FileType.NotFound


def write_files(
    df: DataFrame, target: Location, into_new_folders: bool = True
) -> DataFrame:
    """Write each row's binary ``content`` to its ``path`` under ``target``; return paths, sizes and checksums.

    Rows with the same path form one file and must be consecutive within one partition. Each task attempt writes its
    own temporary files, and a second job renames those from successful attempts, so failed tasks and stragglers
    never leave partial files. The hidden temporary folder is deleted afterwards. If ``into_new_folders`` is false,
    files whose parent folder doesn't exist are skipped.
    """
    uri = target.uri()

    def write_temp_files(
        temp_folder_name: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = get_arrow_file_system(uri)
        attempt_folder = (
            f"{root}/{temp_folder_name}/{TaskContext.get().taskAttemptId()}"
        )
        results = []
        file_system.create_dir(attempt_folder)
        for path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            if into_new_folders or _exists(
                file_system, posixpath.dirname(f"{root}/{encode_path(path)}")
            ):
                temp_path = f"{attempt_folder}/{len(results)}"
                size = 0
                digest = hashlib.sha256()
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    for _, content in chunks:
                        size += stream.write(content)
                        digest.update(content)
                results.append(
                    {
                        "path": path,
                        "size_bytes": size,
                        "sha256": digest.hexdigest(),
                        "draft": temp_path,
                    }
                )
        yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = get_arrow_file_system(uri)
        for batch in batches:
            for path, temp_path in zip(
                batch["path"].to_pylist(), batch["draft"].to_pylist()
            ):
                final_path = f"{root}/{encode_path(path)}"
                # A missing temporary file was already renamed by an earlier attempt of this task.
                if _exists(file_system, temp_path) or not _exists(
                    file_system, final_path
                ):
                    file_system.create_dir(posixpath.dirname(final_path))
                    file_system.move(temp_path, final_path)
            yield batch

    files_df = df.select("path", "content")
    schema = from_arrow_schema(_WRITE_RESULT_SCHEMA)
    with target.folder_for_block("_drafts") as temp_folder:
        temp_files_df = stage(
            files_df.mapInArrow(partial(write_temp_files, temp_folder.name), schema)
        )
        return stage(temp_files_df.mapInArrow(commit_files, schema).drop("draft"))


def verify_files(manifest_df: DataFrame, target: Location) -> None:
    """Raise an error unless every ``path`` in the manifest exists under ``target`` and matches its ``size_bytes``."""
    uri = target.uri()

    def find_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = get_arrow_file_system(uri)
        for batch in batches:
            file_infos = file_system.get_file_info(
                [f"{root}/{encode_path(path)}" for path in batch["path"].to_pylist()]
            )
            yield batch.filter(
                [
                    info.size != size
                    for info, size in zip(file_infos, batch["size_bytes"].to_pylist())
                ]
            )

    expected_df = manifest_df.select("path", "size_bytes")
    if (
        mismatches := expected_df.mapInArrow(find_mismatches, expected_df.schema)
        .orderBy("path")
        .take(5)
    ):
        paths = ", ".join(row.path for row in mismatches)
        raise IncompletePublishError(
            f"files under {target} are missing or have the wrong size, such as {paths}"
        )
