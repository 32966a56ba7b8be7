"""Semantic model defining the available metrics, dimensions and table relationships."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from volute.functions.means import sum_mean_states, mean_from_state, tally
from volute.sources.schemas import SENSORS


@dataclass(frozen=True, eq=False)
class Subject:
    """A fleet table exposed as named dimensions and facts, each defined by a SQL expression.

    A subject with a ``key`` is a dimension table and is deduplicated on that key. ``related`` lists its
    many-to-one relationships, each joined on the dimension named after the related subject's key.
    """

    table: str
    dimensions: dict[str, str]
    facts: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    related: tuple["Subject", ...] = ()

    @property
    def fields(self) -> dict[str, str]:
        return {**self.dimensions, **self.facts}


def _passthrough_columns(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


PUMPS = Subject(
    "assets",
    key="pump_id",
    dimensions={
        **_passthrough_columns("pump_id", "model", "latitude", "longitude"),
        "warranty_expiry": "warranty_expiry_date",
        "warranty_year": "year(warranty_expiry_date)",
    },
    facts={"service_age": "service_age_days", "pump_count": "1"},
)
FAULT_CODES = Subject(
    "fault_codes",
    key="fault_code",
    dimensions={
        "fault_code": "fault_code",
        "fault_description": "description",
        "component": "component_impact",
    },
)
READINGS = Subject(
    "telemetry",
    dimensions={
        **_passthrough_columns("pump_id", "reading_ts"),
        "reading_date": "cast(reading_ts as date)",
    },
    facts={**SENSORS, "reading_count": "1"},
    related=(PUMPS,),
)
INCIDENTS = Subject(
    "incidents",
    dimensions={
        **_passthrough_columns(
            "incident_id", "pump_id", "incident_date", "incident_type", "patient_impact"
        ),
        "incident_month": "trunc(incident_date, 'month')",
    },
    facts={"incident_count": "1"},
    related=(PUMPS,),
)
FAULTS = Subject(
    "faults",
    dimensions={
        **_passthrough_columns(
            "fault_history_id", "pump_id", "fault_code", "fault_date", "reset_method"
        ),
        "fault_month": "trunc(fault_date, 'month')",
    },
    facts={"fault_count": "1"},
    related=(FAULT_CODES, PUMPS),
)


@dataclass(frozen=True)
class Aggregation:
    """A two-phase aggregation: ``start`` computes partial aggregates from the facts and ``finish`` merges them."""

    start: Callable[[str], Column]
    finish: Callable[[str], Column]


MEAN = Aggregation(tally, lambda column: mean_from_state(sum_mean_states(column)))
MAXIMUM = Aggregation(F.max, F.max)
MINIMUM = Aggregation(F.min, F.min)
COUNT = Aggregation(F.count, lambda column: F.coalesce(F.sum(column), F.lit(0)))


@dataclass(frozen=True)
class Metric:
    subject: Subject
    aggregation: Aggregation
    fact: str


METRICS = {
    "readings": Metric(READINGS, COUNT, "reading_count"),
    "avg_vibration": Metric(READINGS, MEAN, "vibration"),
    "max_vibration": Metric(READINGS, MAXIMUM, "vibration"),
    "avg_flow_rate": Metric(READINGS, MEAN, "flow_rate"),
    "min_flow_rate": Metric(READINGS, MINIMUM, "flow_rate"),
    "avg_pressure": Metric(READINGS, MEAN, "pressure"),
    "avg_chlorine": Metric(READINGS, MEAN, "chlorine"),
    "total_incidents": Metric(INCIDENTS, COUNT, "incident_count"),
    "total_faults": Metric(FAULTS, COUNT, "fault_count"),
    "pumps": Metric(PUMPS, COUNT, "pump_count"),
    "avg_service_age": Metric(PUMPS, MEAN, "service_age"),
}
