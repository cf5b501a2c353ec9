"""Locate and read the input datasets, stored as Parquet tables or raw CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.columns import MEASURES
from casetide.sources import filesystem
from casetide.sources.folders import select_file_contents, read_folder
from casetide.sources.indicator_file import read_indicator_file
from casetide.sources.pieces import split_into_chunks, repartition_chunks

SCHEMAS = {
    "notifications": (
        "notification_no bigint, dt_notific string, id_municip string, unit_id bigint, "
        "age_years int, classification string, remarks string, file_name string, "
        "received_at timestamp_ntz"
    ),
    "notification_files": "file_name string, received_at timestamp_ntz, content string",
    "weather_readings": (
        "file_name string, line_no bigint, data_medicao string, rain_mm string, temp_c string, "
        "humidity_pct string, wind_ms string, received_at timestamp_ntz"
    ),
    "weather_files": "file_name string, received_at timestamp_ntz, content string",
    "municipal_indicators": (
        "codigo_ibge bigint, town_name string, uf string, population bigint, area_km2 double, "
        "progress_index double, income string, sanitation string"
    ),
    "forecast_requests": (
        "request_id bigint, submitted_at timestamp_ntz, ibge_code string, csv_name string, "
        "csv_text string, cases_d1 string, cases_d2 string, cases_d3 string, cases_d4 string, "
        "cases_d5 string, cases_d6 string, cases_d7 string"
    ),
    "notification_history": (
        "notification_no bigint, dt_notific string, id_municip string, file_name string"
    ),
}
SCHEMAS["weather_history"] = SCHEMAS["weather_readings"]

# Datasets that can be supplied as raw CSV, mapped to their names within a data folder.
RAW_NAMES = {
    "notification_files": "notification_files",
    "weather_files": "weather_files",
    "municipal_indicators": "municipal_indicators.csv",
    "request_uploads": "request_uploads",
}

_DELIVERY_DATASETS = {
    "notifications": "notification_files",
    "weather_readings": "weather_files",
}

# Spark's default minimum size for a file split.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# A column value is limited to 2 GB, so no single file can skew a table larger than this.
_LOPSIDED_UP_TO_BYTES = 16 * 1024**3

Locations = str | Mapping[str, str]


class Inputs:
    """The input datasets of a job.

    ``data`` is either a folder containing each dataset as ``NAME.parquet`` or under its raw name,
    or a mapping from dataset names to paths. Paths ending in ``.parquet`` are read as tables and
    all others as raw CSV. ``panel_dir`` points to an existing panel to use instead of building
    one, and ``measures`` lists the weather measures that the job uses.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Locations,
        panel_dir: str | None = None,
        measures: Sequence[str] = MEASURES,
    ):
        self.spark = spark
        self.panel_dir = panel_dir
        self.measures = tuple(measures)
        self._data = data

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def only_delivered(self, table_name: str) -> bool:
        """Return whether a source has delivered files but no archive table ``table_name``."""
        return not self.has(table_name) and self.has(_DELIVERY_DATASETS[table_name])

    def path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(f"no input named {name} in {self._data}")
        return path

    def is_table(self, name: str) -> bool:
        return name not in RAW_NAMES or self.path(name).rstrip("/").endswith(".parquet")

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table with its declared schema.

        Raises ValueError on missing columns, which Spark would otherwise read as null.
        """
        path = self.path(name)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        actual_columns = {
            column.lower() for column in self.spark.read.parquet(path).columns
        }
        if missing := [column for column in df.columns if column not in actual_columns]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        return df

    def notifications(self) -> DataFrame:
        return self.table("notifications")

    def weather_readings(self) -> DataFrame:
        return self._on_all_cores("weather_readings", "file_name", "line_no")

    def weather_history(self) -> DataFrame:
        return self._on_all_cores("weather_history", "file_name", "line_no")

    def notification_files(self) -> DataFrame:
        return self._delivered_files("notification_files", quoted=True)

    def weather_files(self) -> DataFrame:
        return self._delivered_files("weather_files", quoted=False)

    def municipal_indicators(self) -> DataFrame:
        if self.is_table("municipal_indicators"):
            return self.table("municipal_indicators")
        return read_indicator_file(self.spark, self.path("municipal_indicators"))

    def forecast_requests(self) -> DataFrame:
        return self.with_uploads(self._on_all_cores("forecast_requests"))

    def with_uploads(self, requests: DataFrame, only_named: bool = False) -> DataFrame:
        """Fill null ``csv_text`` values from uploads stored as ``request_uploads/REQUEST_ID.csv``.

        Set ``only_named`` for a micro-batch to list the folder and read only that batch's files.
        """
        if not self.has("request_uploads"):
            return requests
        keyed_df = requests.withColumn(
            "file_name", F.format_string("%d.csv", "request_id")
        )
        scan = self.spark.read.format("binaryFile").load(self.path("request_uploads"))
        if only_named:
            matches = scan.select("_metadata.file_name").join(
                keyed_df, "file_name", "left_semi"
            )
            scan = scan.filter(
                F.col("_metadata.file_name").isin([n for (n,) in matches.collect()])
            )
        uploads = select_file_contents(scan).select("file_name", "content")
        return (
            keyed_df.join(uploads, "file_name", "left")
            .withColumn("csv_text", F.coalesce("csv_text", "content"))
            .select(requests.columns)
        )

    def _delivered_files(self, name: str, quoted: bool) -> DataFrame:
        if not self.is_table(name):
            return read_folder(self.spark, self.path(name), quoted=quoted)
        chunks = split_into_chunks(self.table(name), quoted)
        return (
            repartition_chunks(chunks)
            if self._size(name) < _LOPSIDED_UP_TO_BYTES
            else chunks
        )

    def _on_all_cores(self, name: str, *key_columns: str) -> DataFrame:
        """Read an expensive-to-parse table, repartitioning if too small for one split per core.

        Hash partitioning on unique ``key_columns`` avoids the sort that round-robin requires.
        """
        df = self.table(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = self._size(name) < num_cores * _MIN_SPLIT_BYTES
        return df.repartition(num_cores, *key_columns) if is_small else df

    def _size(self, name: str) -> int:
        return filesystem.size_in_bytes(self.spark, self.path(name))

    def _find(self, name: str) -> str | None:
        if isinstance(self._data, Mapping):
            return self._data.get(name)
        candidates = filter(None, (f"{name}.parquet", RAW_NAMES.get(name)))
        paths = (f"{self._data}/{candidate}" for candidate in candidates)
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )
