"""The raw input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import to_ddl
from tallyhouse.sources.folders import Folder

BYTES_PER_BATCH = 64 << 30

# Maps a declared type to an alternative stored type that Spark's Parquet reader converts to it.
_LOSSLESS_SOURCE_TYPES = {"bigint": "int", "timestamp_ntz": "timestamp"}


@dataclass(frozen=True)
class Input:
    """A raw table, stored in an input folder as the Parquet file or folder ``<name>.parquet``."""

    name: str
    columns: Mapping[str, str]

    @property
    def file_name(self) -> str:
        """The table's file or folder name within an input folder."""
        return f"{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(to_ddl(self.columns)).parquet(
            f"{folder}/{self.file_name}"
        )

    def stream(
        self, spark: SparkSession, folder: str, batch_bytes: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table's files as a stream, without copying them.

        Each micro-batch reads up to ``batch_bytes``, but always at least one file.
        """
        reader = spark.readStream.schema(to_ddl(self.columns)).options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
        )
        # Spark can stream a single-file table only if the path is a glob pattern.
        return reader.parquet(f"{folder}/{{{self.file_name}}}")

    def read_arrived(self, spark: SparkSession, folder: str) -> DataFrame:
        """Batch-read the rows currently available to :meth:`stream`, including subfolders."""
        reader = spark.read.schema(to_ddl(self.columns)).options(
            recursiveFileLookup=True
        )
        return reader.parquet(f"{folder}/{self.file_name}")

    def has_files(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the table's path exists and has any non-hidden entries."""
        return bool((Folder(spark, folder) / self.file_name).names())

    def check(self, spark: SparkSession, folder: str) -> None:
        """Validate that the stored table has every declared column with a compatible type.

        A plain read is not enough, because the Parquet reader fills missing columns with nulls.
        """
        location = Folder(spark, folder) / self.file_name
        if not location.exists():
            raise SchemaMismatchError(f"{self.name}: nothing lies at {location.path}")
        is_partitioned = any("=" in name for name in location.names())
        actual_types = dict(
            spark.read.parquet(
                location.path, recursiveFileLookup=not is_partitioned
            ).dtypes
        )
        mismatches = [
            f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
            for name, sql_type in self.columns.items()
            if actual_types.get(name)
            not in (sql_type, _LOSSLESS_SOURCE_TYPES.get(sql_type, sql_type))
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


PLAYER_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

# The counting statistics of a box-score row, in column order.
BOX_SCORE_MEASURES = tuple(
    "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnovers pf pts plus_minus".split()
)

PLAYER_SEASONS = Input(
    "player_seasons",
    {
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "season": "int",
        "gp": "int",
        "pts": "float",
        "reb": "float",
        "ast": "float",
    },
)

TEAMS = Input(
    "teams",
    {
        "team_id": "bigint",
        "abbreviation": "string",
        "nickname": "string",
        "city": "string",
        "arena": "string",
        "yearfounded": "int",
    },
)

GAMES = Input(
    "games",
    {
        "game_id": "bigint",
        "game_date_est": "date",
        "season": "int",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "pts_home": "int",
        "pts_away": "int",
        "home_team_wins": "int",
    },
)

GAME_DETAILS = Input(
    "game_details",
    {
        "game_id": "bigint",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "player_id": "bigint",
        "player_name": "string",
        "start_position": "string",
        "comment_text": "string",
        "minutes_text": "string",
        **dict.fromkeys(BOX_SCORE_MEASURES, "int"),
    },
)

WEB_EVENTS = Input(
    "web_events",
    {
        "user_id": "bigint",
        "event_time": "string",
        "url": "string",
        "received_at": "timestamp_ntz",
    },
)

STORED_METRICS = Input(
    "stored_metrics",
    {
        "user_id": "bigint",
        "month_start": "date",
        "metric_name": "string",
        "metric_array": "array<float>",
    },
)

METRIC_UPDATES = Input("metric_updates", STORED_METRICS.columns)

STAGED_EDGES = Input(
    "staged_edges",
    {
        "subject_identifier": "string",
        "subject_type": "string",
        "object_identifier": "string",
        "object_type": "string",
        "edge_type": "string",
        "properties": "string",
    },
)

ALL_INPUTS = (
    PLAYER_SEASONS,
    TEAMS,
    GAMES,
    GAME_DETAILS,
    WEB_EVENTS,
    STORED_METRICS,
    METRIC_UPDATES,
    STAGED_EDGES,
)
