"""Declared schemas and per-dataset settings.

Every table is read with a declared schema; nothing is inferred. The three
datasets (production, prices, installed capacity) share one layout per layer:

* landed responses: one row per API request, the raw JSON body as text;
* staged rows: long rows unnested from responses, tagged with their request;
* current rows: the processed table that merges update.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

POWER = "public_power"
PRICE = "price"
CAPACITY = "installed_power"
DATASETS = (POWER, PRICE, CAPACITY)

POWER_COLUMNS = ["timestamp", "value", "production_type", "country", "start", "end"]
PRICE_COLUMNS = ["timestamp", "price", "unit", "bzn", "start", "end"]
CAPACITY_COLUMNS = [
    "year",
    "installed_power",
    "production_type",
    "country",
    "time_step",
    "installation_decommission",
]

_TYPES = {
    "timestamp": T.TimestampType(),
    "value": T.DoubleType(),
    "price": T.DoubleType(),
    "installed_power": T.DoubleType(),
    "year": T.LongType(),
    "request_id": T.LongType(),
    "loaded_at": T.TimestampType(),
    "fetched_at": T.TimestampType(),
    "status": T.IntegerType(),
}


def _struct(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in columns])


# Request parameters carried by each landed response and copied onto staged rows.
REQUEST_PARAMS = {
    POWER: ["country", "start", "end"],
    PRICE: ["bzn", "start", "end"],
    CAPACITY: ["country", "time_step", "installation_decommission"],
}

TABLE_COLUMNS = {POWER: POWER_COLUMNS, PRICE: PRICE_COLUMNS, CAPACITY: CAPACITY_COLUMNS}

CURRENT_SCHEMAS = {d: _struct(c) for d, c in TABLE_COLUMNS.items()}
STAGING_SCHEMAS = {d: _struct(c + ["request_id", "loaded_at"]) for d, c in TABLE_COLUMNS.items()}
INGESTED_SCHEMAS = {d: _struct(c + ["request_id"]) for d, c in TABLE_COLUMNS.items()}
RESPONSE_SCHEMAS = {
    d: _struct(["request_id"] + p + ["fetched_at", "status", "body"]) for d, p in REQUEST_PARAMS.items()
}
ZONE_MAP_SCHEMA = _struct(["country", "bzn"])

# File names of the tables in a table folder, by layer and dataset.
TABLE_FILES = {
    ("responses", POWER): "power_responses",
    ("responses", PRICE): "price_responses",
    ("responses", CAPACITY): "capacity_responses",
    ("staging", POWER): "power_staging",
    ("staging", PRICE): "price_staging",
    ("staging", CAPACITY): "capacity_staging",
    ("current", POWER): "power_current",
    ("current", PRICE): "price_current",
    ("current", CAPACITY): "capacity_current",
}

TABLE_SCHEMAS = {
    **{TABLE_FILES[("responses", d)]: RESPONSE_SCHEMAS[d] for d in DATASETS},
    **{TABLE_FILES[("staging", d)]: STAGING_SCHEMAS[d] for d in DATASETS},
    **{TABLE_FILES[("current", d)]: CURRENT_SCHEMAS[d] for d in DATASETS},
    "zone_map": ZONE_MAP_SCHEMA,
}

# Payload schemas of the three API responses, as declared for JSON decoding.
SERIES_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType(), True),
            T.StructField("data", T.ArrayType(T.DoubleType(), True), True),
        ]
    ),
    True,
)
PAYLOAD_SCHEMAS = {
    POWER: T.StructType(
        [
            T.StructField("unix_seconds", T.ArrayType(T.LongType(), True), True),
            T.StructField("production_types", SERIES_TYPE, True),
            T.StructField("deprecated", T.BooleanType(), True),
        ]
    ),
    PRICE: T.StructType(
        [
            T.StructField("unix_seconds", T.ArrayType(T.LongType(), True), True),
            T.StructField("price", T.ArrayType(T.DoubleType(), True), True),
            T.StructField("unit", T.StringType(), True),
            T.StructField("deprecated", T.BooleanType(), True),
        ]
    ),
    CAPACITY: T.StructType(
        [
            T.StructField("time", T.ArrayType(T.StringType(), True), True),
            T.StructField("production_types", SERIES_TYPE, True),
            T.StructField("deprecated", T.BooleanType(), True),
        ]
    ),
}

# Keys each payload must contain, in the order they are checked.
REQUIRED_KEYS = {
    PRICE: ["unix_seconds", "price"],
    POWER: ["unix_seconds", "production_types"],
    CAPACITY: ["time", "production_types"],
}


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is keyed, deduplicated and merged.

    ``keys`` is the processed table's merge key; ``scoped_keys`` extends it by the
    region columns so that countries or zones never overwrite each other.
    ``compare`` lists the columns whose change makes a matched row an update, and
    ``assign`` the columns an update copies from the source row.
    """

    name: str
    columns: list[str]
    measure: str
    keys: list[str]
    scoped_keys: list[str]
    compare: list[str]
    scoped_compare: list[str]
    assign: list[str]
    partition_source: str
    initial_keys: list[str] = field(default_factory=list)

    @property
    def staging_columns(self) -> list[str]:
        return self.columns + ["request_id", "loaded_at"]


SPECS = {
    POWER: DatasetSpec(
        name=POWER,
        columns=POWER_COLUMNS,
        measure="value",
        keys=["timestamp", "production_type"],
        scoped_keys=["country", "timestamp", "production_type"],
        compare=["value", "country", "start", "end"],
        scoped_compare=["value", "start", "end"],
        assign=list(POWER_COLUMNS),
        partition_source="timestamp",
        initial_keys=["timestamp", "production_type", "country", "start", "end"],
    ),
    PRICE: DatasetSpec(
        name=PRICE,
        columns=PRICE_COLUMNS,
        measure="price",
        keys=["timestamp"],
        scoped_keys=["bzn", "timestamp"],
        compare=["price", "unit"],
        scoped_compare=["price", "unit"],
        assign=["price", "unit"],
        partition_source="timestamp",
        initial_keys=["timestamp"],
    ),
    CAPACITY: DatasetSpec(
        name=CAPACITY,
        columns=CAPACITY_COLUMNS,
        measure="installed_power",
        keys=["year", "production_type"],
        scoped_keys=["country", "installation_decommission", "year", "production_type"],
        compare=["installed_power"],
        scoped_compare=["installed_power"],
        assign=["installed_power"],
        partition_source="year",
        initial_keys=["year", "production_type"],
    ),
}

# Production types counted as wind in the price analysis, matched exactly as stored.
WIND_TYPES = ["onshore wind", "offshore wind"]

MERGE_ACTIONS = ["inserted", "updated", "unchanged", "retained"]
