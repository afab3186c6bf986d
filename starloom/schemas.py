"""Schemas of the raw inputs and a small table specification type."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 18 keys of an activity-log JSON record, spelt as in the source.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# The ten keys of a song-catalog JSON record.
CATALOG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]

CATALOG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Header of the daily event CSV files: the log layout without userAgent.
EVENT_CSV_FIELDS = [f for f in LOG_FIELDS if f != "userAgent"]
EVENT_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_CSV_FIELDS])

# The 28 columns of the arrivals source.
ARRIVAL_FIELDS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
    "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup",
    "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum",
    "airline", "admnum", "fltno", "visatype",
]

# Header fields of the semicolon-separated city demographics file.
DEMOGRAPHIC_FIELDS = [
    "City", "State", "Median Age", "Male Population", "Female Population",
    "Total Population", "Number of Veterans", "Foreign-born", "Average Household Size",
    "State Code", "Race", "Count",
]


@dataclass(frozen=True)
class TableSpec:
    """A declared table: typed columns plus the rules a warehouse would enforce.

    ``schema`` fixes column order and types; ``key`` is the primary key;
    ``not_null`` lists required columns; ``max_length`` caps text lengths;
    ``partition_by`` and ``sort_by`` describe the physical layout.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

