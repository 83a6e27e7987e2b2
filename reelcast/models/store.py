"""Read and write models in the ``stored_models`` table used for scoring."""

from collections.abc import Iterator, Mapping
from dataclasses import asdict
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    convert_timezone,
    date_add,
    datediff,
    desc,
    explode,
    flatten,
    lag,
    lead,
    least,
    lit,
    localtimestamp,
    sequence,
    size,
    struct,
    to_date,
    when,
)

from reelcast.config import LOGISTIC, validate_model_type
from reelcast.errors import MalformedInputError, ModelNotFoundError
from reelcast.frames import to_arrow_table
from reelcast.models.encoder import Encoder
from reelcast.models.model import (
    ForestModel,
    LogisticModel,
    Model,
    group_models_by_size,
)
from reelcast.models.trees import NODE_TYPE, forest_from_arrow, forest_to_arrow
from reelcast.operators.joins import lookup_join
from reelcast.sources.schemas import TABLE_SCHEMAS
from reelcast.sources.scratch import stage

MAX_MODELS_AT_ONCE = 512


def to_stored_record(model: Model) -> dict:
    """Serialize a model, excluding its encoder, to table column values. ``trees`` is an Arrow array."""
    if isinstance(model, LogisticModel):
        intercept = model.intercept
        weights = model.weights
        trees = pa.array([], pa.list_(NODE_TYPE))
    else:
        intercept = 0.0
        weights = []
        trees = forest_to_arrow(model.forest)
    return {
        "model_type": model.model_type,
        "intercept": intercept,
        "weights": weights,
        "trees": trees,
    }


def from_stored_record(record: Mapping, encoder: Encoder) -> Model:
    """Deserialize a model and validate it against the encoder's feature count."""
    if validate_model_type(record["model_type"]) == LOGISTIC:
        weights = record["weights"]
        if len(weights) != encoder.n_features:
            raise MalformedInputError(
                f"the model has {len(weights)} weights for {encoder.n_features} features"
            )
        return LogisticModel(encoder, record["intercept"], weights)
    forest = forest_from_arrow(record["trees"])
    if (
        not forest.trees
        or max(tree.feature.max() for tree in forest.trees) >= encoder.n_features
    ):
        raise MalformedInputError(
            "the forest has no trees, or splits on a feature that its encodings lack"
        )
    return ForestModel(encoder, forest)


class ModelStore:
    """A snapshot of ``stored_models``. Versions are selected in Spark, so the table can hold any number of them."""

    def __init__(self, stored_models: DataFrame):
        self._table = stored_models

    @property
    def catalogue(self) -> DataFrame:
        """The version, type, feature count and load time of each model."""
        feature_count = (
            1 + size("genres") + size("genders") + size("ages") + size("occupations")
        )
        return self._table.select(
            "model_version",
            "model_type",
            feature_count.alias("feature_count"),
            "loaded_at",
        )

    def newest_version(self, model_type: str | None = None) -> int:
        """Return the highest model version, optionally filtered by model type."""
        type_filter = (
            col("model_type") == validate_model_type(model_type)
            if model_type
            else lit(True)
        )
        latest = (
            self._table.filter(type_filter)
            .select("model_version")
            .orderBy(desc("model_version"))
            .first()
        )
        if not latest:
            raise ModelNotFoundError(
                f"there is no stored {model_type or 'model'} to score with"
            )
        return latest.model_version

    def _read(self, versions: list[int]) -> dict[int, Model]:
        table = self._table.filter(col("model_version").isin(versions)).toArrow()
        models = {}
        for row, trees in zip(table.drop_columns("trees").to_pylist(), table["trees"]):
            models[row["model_version"]] = from_stored_record(
                row | {"trees": trees.values}, Encoder.from_fields(row)
            )
        return models

    def _load_groups(self, versions: list[int]) -> Iterator[dict[int, Model]]:
        """Load the given versions in groups, validating model sizes before reading them."""
        requested_df = self._table.filter(col("model_version").isin(versions))
        node_counts = dict(
            sorted(
                requested_df.select("model_version", size(flatten("trees"))).collect()
            )
        )
        return map(self._read, group_models_by_size(node_counts))

    def load(self, version: int) -> Model:
        return next(self._load_groups([version]))[version]

    def load_in_groups(
        self,
        versions_df: DataFrame | None = None,
        cached_models: Mapping[int, Model] | None = None,
    ) -> Iterator[dict[int, Model]]:
        """Yield all models, or those whose ``model_version`` is in ``versions_df``, in groups that fit in a task.

        A page of versions that is already fully in ``cached_models`` is not read again.
        """
        distinct_df = (
            (self._table if versions_df is None else versions_df)
            .select("model_version")
            .dropna()
            .distinct()
        )
        remaining_df = distinct_df
        while page := [
            row.model_version
            for row in remaining_df.orderBy("model_version").take(MAX_MODELS_AT_ONCE)
        ]:
            if cached_models and cached_models.keys() >= set(page):
                yield {version: cached_models[version] for version in page}
            else:
                yield from self._load_groups(page)
            if len(page) < MAX_MODELS_AT_ONCE:
                return
            remaining_df = distinct_df.filter(col("model_version") > page[-1])

    def newest(self, model_type: str | None = None) -> tuple[int, Model]:
        version = self.newest_version(model_type)
        return version, self.load(version)

    def newest_encoder(self) -> Encoder:
        """Return the scaler and encodings of the highest version without reading its trees."""
        row = (
            self._table.filter(col("model_version") == self.newest_version())
            .drop("trees")
            .first()
        )
        return Encoder.from_fields(row.asDict())

    def live_entry(self) -> Row | None:
        """Return the catalogue entry of the currently live model, or ``None`` if no model is live."""
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        loaded_df = self.catalogue.filter(col("loaded_at") <= now)
        return loaded_df.orderBy(desc("loaded_at"), desc("model_version")).first()

    def live_model_info(self) -> dict:
        """Return the version, type, feature count and load time of the live model."""
        entry = self.live_entry()
        if entry is None:
            return {"status": "not_loaded"}
        return {
            "status": "loaded",
            **entry.asDict(),
            "loaded_at": entry.loaded_at.isoformat(),
        }

    def _calendar(self) -> DataFrame:
        """Build a date spine with one row per ``load_day`` from the first model load to the last.

        ``loads`` holds that day's loads and the most recent load before that day.
        """
        day = col("load_day")
        day_window = Window.partitionBy(lit(0)).orderBy("load_day")
        loads = collect_list(struct("loaded_at", "model_version")).alias("loads")
        daily_df = self._table.groupBy(to_date("loaded_at").alias("load_day")).agg(
            loads
        )
        n_days = coalesce(datediff(lead(day).over(day_window), day), lit(1))
        spans_df = daily_df.withColumns(
            {"n_days": n_days, "before": lag(array_max("loads")).over(day_window)}
        )
        forward_filled = when(col("days_on") > 0, array(array_max("loads")))
        return spans_df.withColumn(
            "days_on", explode(sequence(lit(0), col("n_days") - 1))
        ).select(
            date_add(day, "days_on").alias("load_day"),
            forward_filled.otherwise(array_append("loads", col("before"))).alias(
                "loads"
            ),
        )

    def with_live_version(self, df: DataFrame, as_of: Column) -> DataFrame:
        """Add the ``model_version`` that was live at ``as_of``, or null if no model was live yet."""
        calendar_df = stage(self._calendar())
        (last_day,) = calendar_df.agg(F.max("load_day")).first()
        keyed_df = df.withColumn("load_day", least(to_date(as_of), lit(last_day)))
        version = array_max(F.filter("loads", lambda load: load["loaded_at"] <= as_of))[
            "model_version"
        ]
        return lookup_join(keyed_df, calendar_df, ["load_day"], "left").select(
            *df.columns, version.alias("model_version")
        )


def normalize_for_storage(model: Model) -> Model:
    """Drop the model's null categories. Stored lists cannot contain nulls, so a missing value sets no feature."""
    return model.recoded(model.encoder.without_missing())


def build_stored_model_row(
    spark: SparkSession, model: Model, model_version: int, loaded_at: datetime
) -> DataFrame:
    """Build the row to append to ``stored_models`` to make ``model`` available for scoring. ``loaded_at`` is UTC."""
    model = normalize_for_storage(model)
    record = (
        {"model_version": model_version, "loaded_at": loaded_at}
        | asdict(model.encoder)
        | to_stored_record(model)
    )
    trees = record.pop("trees")
    table = to_arrow_table([record], TABLE_SCHEMAS["stored_models"]).drop_columns(
        "trees"
    )
    table = table.append_column(
        "trees", pa.ListArray.from_arrays([0, len(trees)], trees)
    )
    return spark.createDataFrame(table, TABLE_SCHEMAS["stored_models"])
