"""The maintenance policy: threshold rules that map pump measures to labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from volute.functions.ladders import first_match


@dataclass(frozen=True)
class Thresholds:
    """Thresholds on a pump's measures, combined with OR by default or with AND if ``together`` is set."""

    vibration_above: float | None = None
    flow_below: float | None = None
    age_above: int | None = None
    incidents_from: int | None = None
    together: bool = False

    def passed(
        self,
        vibration_column: str = "avg_vibration",
        flow_column: str = "avg_flow_rate",
    ) -> Column:
        """Build the predicate for a threshold breach. A null measure never breaches its own threshold."""
        comparisons = {
            f"{vibration_column} >": self.vibration_above,
            f"{flow_column} <": self.flow_below,
            "service_age_days >": self.age_above,
            "total_incidents >=": self.incidents_from,
        }
        predicates = [
            f"{comparison} {limit}"
            for comparison, limit in comparisons.items()
            if limit is not None
        ]
        return F.expr((" AND " if self.together else " OR ").join(predicates))


@dataclass(frozen=True)
class ThresholdRules:
    """An ordered mapping of labels to the thresholds that trigger them. The first match wins."""

    rungs: dict[int | str, Thresholds]
    otherwise: int | str

    def label(self) -> Column:
        return first_match(
            ((thresholds.passed(), label) for label, thresholds in self.rungs.items()),
            self.otherwise,
        )


@dataclass(frozen=True)
class RiskPolicy:
    """All thresholds used by the risk jobs. Use ``dataclasses.replace`` for site-specific overrides."""

    warning: Thresholds
    attention: Thresholds
    risk_factor: ThresholdRules
    score: ThresholdRules
    category: ThresholdRules
    action: ThresholdRules

    @property
    def sensor_warning(self) -> Thresholds:
        """The warning thresholds that apply to a single sensor reading."""
        return Thresholds(self.warning.vibration_above, self.warning.flow_below)


# Default thresholds and labels: vibration in mm/s, flow in L/s, age in days. Rule order matters.
# Repeat-incident scores come last, so they only apply to pumps with low service age and low vibration.
CRITICAL_VIBRATION = 5.0
STANDARD_POLICY = RiskPolicy(
    warning=Thresholds(
        vibration_above=4.0, flow_below=42.0, age_above=1200, incidents_from=2
    ),
    attention=Thresholds(age_above=1200, incidents_from=2),
    risk_factor=ThresholdRules(
        {
            "CRITICAL_VIBRATION": Thresholds(vibration_above=CRITICAL_VIBRATION),
            "LOW_FLOW": Thresholds(flow_below=40.0),
            "HIGH_SERVICE_AGE": Thresholds(age_above=1400),
            "REPEAT_FAILURES": Thresholds(incidents_from=3),
        },
        otherwise="ELEVATED_RISK",
    ),
    score=ThresholdRules(
        {
            95: Thresholds(vibration_above=5.5, age_above=1400, together=True),
            85: Thresholds(vibration_above=5.0, age_above=1200, together=True),
            70: Thresholds(vibration_above=4.5, age_above=1300),
            55: Thresholds(vibration_above=4.0, age_above=1100),
            40: Thresholds(vibration_above=3.5, age_above=900),
            75: Thresholds(incidents_from=3),
            60: Thresholds(incidents_from=2),
        },
        otherwise=25,
    ),
    category=ThresholdRules(
        {
            "HIGH": Thresholds(vibration_above=5.0, age_above=1400, incidents_from=3),
            "MEDIUM": Thresholds(vibration_above=4.0, age_above=1100, incidents_from=2),
        },
        otherwise="LOW",
    ),
    action=ThresholdRules(
        {
            "Schedule immediate bearing inspection": Thresholds(vibration_above=5.5),
            "Plan bearing replacement within 30 days": Thresholds(vibration_above=5.0),
            "Consider unit replacement or major overhaul": Thresholds(age_above=1400),
            "Evaluate for retirement - high failure rate": Thresholds(incidents_from=3),
            "Inspect impeller and seals": Thresholds(flow_below=40.0),
        },
        otherwise="Continue normal monitoring",
    ),
)

# Risk categories that require maintenance, and patient impact levels in ascending order of severity.
ACTIONABLE_CATEGORIES = ("HIGH", "MEDIUM")
PATIENT_IMPACTS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
SERIOUS_IMPACTS = ("HIGH", "CRITICAL")
