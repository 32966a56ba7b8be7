"""Schemas of the fleet tables. Column order matches the source CSV files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's name, column types and primary key. Keys are audited, not enforced."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]

    @property
    def time(self) -> str | None:
        """The timestamp column in the key, or None if the table is not a time series."""
        return next(
            (column for column in self.key if self.types[column] == "timestamp_ntz"),
            None,
        )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def extended(self, **types: str) -> "TableSchema":
        return TableSchema(self.name, {**self.types, **types}, self.key)


TELEMETRY = TableSchema(
    "pump_telemetry",
    {
        "pump_id": "string",
        "reading_ts": "timestamp_ntz",
        "pump_vibration_rms": "double",
        "flow_rate_lps": "double",
        "pipe_pressure_psi": "double",
        "chlorine_level_ppm": "double",
    },
    key=("pump_id", "reading_ts"),
)
ASSETS = TableSchema(
    "asset_master",
    {
        "pump_id": "string",
        "model": "string",
        "latitude": "double",
        "longitude": "double",
        "warranty_expiry_date": "date",
        "service_age_days": "bigint",
    },
    key=("pump_id",),
)
INCIDENTS = TableSchema(
    "incident_log",
    {
        "incident_id": "string",
        "pump_id": "string",
        "incident_date": "date",
        "incident_type": "string",
        "patient_impact": "string",
    },
    key=("incident_id",),
)
FAULT_CODES = TableSchema(
    "fault_codes",
    {"fault_code": "string", "description": "string", "component_impact": "string"},
    key=("fault_code",),
)
FAULTS = TableSchema(
    "fault_history",
    {
        "fault_history_id": "string",
        "pump_id": "string",
        "fault_code": "string",
        "fault_date": "date",
        "reset_method": "string",
    },
    key=("fault_history_id",),
)
CSV_TABLES = (TELEMETRY, ASSETS, INCIDENTS, FAULT_CODES, FAULTS)

REPORTS = TableSchema(
    "maintenance_reports",
    {
        "file_name": "string",
        "content": "string",
        "pump_id": "string",
        "incident_id": "string",
    },
    key=("file_name",),
)
REPORT_FILES = TableSchema(
    "report_files",
    {"file_name": "string", "last_modified": "timestamp_ntz", "content": "string"},
    key=("file_name",),
)
REPORT_CHANGES = TableSchema(
    "report_changes",
    {
        "change_id": "bigint",
        "file_name": "string",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        "content": "string",
    },
    key=("change_id",),
)
REPORT_VECTORS = TableSchema(
    "report_vectors",
    {"file_name": "string", "embedding": "array<float>"},
    key=("file_name",),
)
SEARCH_REQUESTS = TableSchema(
    "search_requests",
    {
        "request_id": "bigint",
        "query_text": "string",
        "pump_id": "string",
        "incident_id": "string",
        "embedding": "array<float>",
    },
    key=("request_id",),
)

# Maps each sensor's short name to its column in the telemetry table.
SENSORS = {
    "vibration": "pump_vibration_rms",
    "flow_rate": "flow_rate_lps",
    "pressure": "pipe_pressure_psi",
    "chlorine": "chlorine_level_ppm",
}
