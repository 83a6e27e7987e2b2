"""Store a model as four text artifacts: the estimator, scaler, genre encoding and user encoding.

Each folder has a manifest, written last, that records the run and model version of its artifacts. Any other files
in the folder, such as stale artifacts from an earlier run, are never loaded.
"""

import base64
import json
from collections.abc import Mapping
from datetime import date

import pyarrow as pa

from reelcast.config import ARTIFACTS
from reelcast.errors import ModelNotFoundError
from reelcast.models.encoder import Encoder
from reelcast.models.model import Model
from reelcast.models.store import from_stored_record, to_stored_record
from reelcast.sources.manifests import checksum, read_manifest, write_manifest
from reelcast.sources.storage import Location, from_parquet_bytes, to_parquet_bytes

# Maps each artifact name to the encoder fields it stores.
_ENCODER_ARTIFACTS = {
    "scaler": ("year_mean", "year_scale"),
    "multilabel_binarizer": ("genres",),
    "ohe_user": ("genders", "ages", "occupations"),
}


def _serialize_encoder(encoder: Encoder) -> dict[str, str]:
    contents = {
        name: {field: getattr(encoder, field) for field in fields}
        for name, fields in _ENCODER_ARTIFACTS.items()
    }
    contents["signature"] = {
        "inputs": encoder.signature,
        "label": {"name": "engagement", "type": "long"},
    }
    return {name: json.dumps(content) for name, content in contents.items()}


def serialize_model(model: Model) -> dict[str, str]:
    """Serialize the four artifacts and the derived ``signature`` to JSON. Trees are embedded as Parquet."""
    record = to_stored_record(model)
    trees = base64.b64encode(
        to_parquet_bytes(pa.table({"nodes": record["trees"]}))
    ).decode()
    return {"model": json.dumps(record | {"trees": trees})} | _serialize_encoder(
        model.encoder
    )


def save_artifacts(
    artifacts: Mapping[str, str],
    folder: Location,
    run_id: str | None = None,
    model_version: int | None = None,
) -> None:
    """Write the artifacts and their manifest, replacing any existing artifact set in the folder."""
    for name, text in artifacts.items():
        (folder / name).write_bytes(text.encode())
    manifest_files = {
        name: artifacts[name].encode() for name in ARTIFACTS if name in artifacts
    }
    write_manifest(folder, manifest_files, run_id=run_id, model_version=model_version)


def save_encoder(encoder: Encoder, folder: Location) -> None:
    save_artifacts(_serialize_encoder(encoder), folder)


def save_model(model: Model, folder: Location) -> None:
    save_artifacts(serialize_model(model), folder)


def _parse_encoder(contents: Mapping[str, bytes]) -> Encoder:
    records = (json.loads(contents[name]) for name in _ENCODER_ARTIFACTS)
    return Encoder.from_fields(
        {field: value for record in records for field, value in record.items()}
    )


def load_encoder(folder: Location) -> Encoder:
    return _parse_encoder(
        {name: (folder / name).read_bytes() for name in _ENCODER_ARTIFACTS}
    )


def _read_artifacts(folder: Location) -> tuple[dict, dict[str, bytes]]:
    """Read the manifest and all four artifacts, raising if any is missing or has a checksum mismatch."""
    manifest = read_manifest(folder) or {"sha256": {}}
    if missing := [
        name
        for name in ARTIFACTS
        if name not in manifest["sha256"] or not (folder / name).exists()
    ]:
        raise ModelNotFoundError(
            f"the set of artifacts in {folder} lacks {', '.join(missing)}"
        )
    contents = {name: (folder / name).read_bytes() for name in ARTIFACTS}
    if mismatched := [
        name
        for name, content in contents.items()
        if checksum(content) != manifest["sha256"][name]
    ]:
        raise ModelNotFoundError(
            f"{folder} mixes artifacts: {', '.join(mismatched)} came from another run than its manifest"
        )
    return manifest, contents


def load_versioned_model(folder: Location) -> tuple[int | None, Model]:
    """Load ``(version, model)`` from a folder. The version is None for an unregistered model."""
    manifest, contents = _read_artifacts(folder)
    record = json.loads(contents["model"])
    trees = from_parquet_bytes(base64.b64decode(record["trees"]))[
        "nodes"
    ].combine_chunks()
    return manifest["model_version"], from_stored_record(
        record | {"trees": trees}, _parse_encoder(contents)
    )


def load_model(folder: Location) -> Model:
    return load_versioned_model(folder)[1]


def dated_folder(target: Location, model_type: str, day: date) -> Location:
    return target / model_type.lower() / f"{day:%Y%m%d}"


def publish_model(folder: Location, target: Location) -> None:
    """Copy a saved model's four artifacts to ``target``, with a manifest that preserves the run ID and version."""
    manifest, contents = _read_artifacts(folder)
    artifacts = {name: content.decode() for name, content in contents.items()}
    save_artifacts(artifacts, target, manifest["run_id"], manifest["model_version"])
