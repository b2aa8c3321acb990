"""Alert payloads and everything done to alerts after they are published.

All of it is column arithmetic on the decoded payload: building the value,
removing model fields, filling defaults, picking a threat reason, rendering
the alert text and naming the daily index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomalog.functions.timetext import event_time, utc_day
from anomalog.sources.alerts import MODEL_FIELDS

UNKNOWN = "UNKNOWN"
DEFAULT_INDEX_PREFIX = "applogs-alerts-"


# ---- the published value -----------------------------------------------------
def alert_value(record: Column, score: Column) -> Column:
    """The decoded record (VARIANT) as a JSON object with ``anomaly_score`` set to the score.

    Built structurally: every member is kept (unknown and nested ones too), an
    existing ``anomaly_score`` is replaced rather than duplicated, and trailing
    white space in the record cannot break the output. Null score, null value.
    """
    members = record.cast("map<string,variant>")
    kept = F.map_filter(members, lambda k, v: k != F.lit("anomaly_score"))
    scored = F.map_concat(kept, F.create_map(F.lit("anomaly_score"), score.cast("variant")))
    return F.when(score.isNotNull(), F.to_json(scored))


def gate_alerts(scored: DataFrame, forward_all: bool = False) -> DataFrame:
    """Keep flagged groups; ``forward_all`` publishes every scored group."""
    return scored if forward_all else scored.filter(F.col("flagged") == 1.0)


# ---- payload surgery -----------------------------------------------------------
def strip_model_fields(payload: Column) -> tuple[Column, Column]:
    """(document, removed): the payload without model members, and how many went."""
    members = payload.cast("map<string,variant>")
    names = F.array(*[F.lit(n) for n in MODEL_FIELDS])
    document = F.to_json(F.map_filter(members, lambda k, v: ~F.array_contains(names, k)))
    removed = F.size(F.filter(F.map_keys(members), lambda k: F.array_contains(names, k)))
    return document, removed.cast("int")


def has_model_fields(payload: Column) -> Column:
    members = payload.cast("map<string,variant>")
    names = F.array(*[F.lit(n) for n in MODEL_FIELDS])
    return F.coalesce(F.exists(F.map_keys(members), lambda k: F.array_contains(names, k)), F.lit(False))


def payload_without_score(payload: Column) -> Column:
    """The payload minus ``anomaly_score`` as canonical JSON (sorted members)."""
    members = payload.cast("map<string,variant>")
    return F.to_json(F.map_filter(members, lambda k, v: k != F.lit("anomaly_score")))


# ---- defaults ----------------------------------------------------------------
def viewer_defaults(alerts: DataFrame) -> DataFrame:
    """Missing level, logger, message, client_ip -> UNKNOWN; bytes 0; score 0.0."""
    return alerts.withColumns(
        {
            "level": F.coalesce(F.col("level"), F.lit(UNKNOWN)),
            "logger": F.coalesce(F.col("logger"), F.lit(UNKNOWN)),
            "message": F.coalesce(F.col("message"), F.lit(UNKNOWN)),
            "client_ip": F.coalesce(F.col("client_ip"), F.lit(UNKNOWN)),
            "bytes_sent": F.coalesce(F.col("bytes_sent"), F.lit(0).cast("bigint")),
            "anomaly_score": F.coalesce(F.col("anomaly_score"), F.lit(0.0)),
        }
    )


def worker_defaults(alerts: DataFrame) -> DataFrame:
    """Missing level, logger, client_ip -> UNKNOWN; message ''; timestamp stays null."""
    return alerts.withColumns(
        {
            "level": F.coalesce(F.col("level"), F.lit(UNKNOWN)),
            "logger": F.coalesce(F.col("logger"), F.lit(UNKNOWN)),
            "message": F.coalesce(F.col("message"), F.lit("")),
            "client_ip": F.coalesce(F.col("client_ip"), F.lit(UNKNOWN)),
        }
    )


# ---- threat reasons ----------------------------------------------------------------
@dataclass(frozen=True)
class ThreatRule:
    """One rule: a reason and the condition on (message, bytes_sent) that gives it."""

    reason: str
    any_substring: tuple[str, ...] = ()
    any_substring_lower: tuple[str, ...] = ()
    bytes_above: int | None = None

    def condition(self, message: Column, bytes_sent: Column) -> Column:
        parts = [message.contains(s) for s in self.any_substring]
        parts += [F.lower(message).contains(s) for s in self.any_substring_lower]
        if self.bytes_above is not None:
            parts.append(bytes_sent > F.lit(self.bytes_above))
        cond = parts[0]
        for p in parts[1:]:
            cond = cond | p
        return F.coalesce(cond, F.lit(False))


# The alert viewer's rules in priority order, and the reason when none matches.
DEFAULT_THREAT_RULES = (
    ThreatRule("Brute Force / Credential Stuffing Attack", any_substring=("status 401", "Login attempt")),
    ThreatRule("SQL Injection (SQLi) Attempt", any_substring=("SQL", "UNION", "SELECT")),
    ThreatRule("Suspicious Data Exfiltration (Large Payload)", bytes_above=1_000_000),
    ThreatRule("Probing / Reconnaissance Activity", any_substring_lower=("denied", "blocked")),
)
DEFAULT_THREAT_REASON = "Anomalous Traffic Pattern (Unsupervised Cluster)"


def threat_reason(
    message: Column,
    bytes_sent: Column,
    rules: tuple[ThreatRule, ...] = DEFAULT_THREAT_RULES,
    default: str = DEFAULT_THREAT_REASON,
) -> Column:
    """The reason of the first matching rule, else ``default``."""
    expr = None
    for rule in rules:
        cond = rule.condition(message, bytes_sent)
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# ---- rendering --------------------------------------------------------------------
def short_logger(logger: Column) -> Column:
    """Text after the last dot of a dotted class name (all of it without a dot)."""
    return F.substring_index(logger, ".", -1)


def _pad_right(text: Column, width: int) -> Column:
    return F.when(F.length(text) >= width, text).otherwise(F.rpad(text, width, " "))


def _pad_left(text: Column, width: int) -> Column:
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def render_viewer(reason: Column, score: Column, client_ip: Column, bytes_sent: Column,
                  logger: Column, message: Column) -> Column:
    """The viewer's four-line alert text (score rounded half-even from its binary value)."""
    score_text = F.call_function("format_number", score, F.lit("0.00"))
    return F.concat_ws(
        "\n",
        F.concat(F.lit("[CRITICAL ALERT] Threat: "), reason),
        F.concat(F.lit("    Mathematical Anomaly Score: "), score_text, F.lit(" (Threshold crossed)")),
        F.concat(
            F.lit("    Target IP: "),
            _pad_right(client_ip, 15),
            F.lit(" | Size: "),
            _pad_left(bytes_sent.cast("string"), 8),
            F.lit("B | Source: "),
            short_logger(logger),
        ),
        F.concat(F.lit("    Raw Log:   "), message),
    )


def render_worker(ts_text: Column, level: Column, client_ip: Column, logger: Column,
                  message: Column) -> Column:
    """The alert worker's five-line notice; a missing timestamp shows as None."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("\U0001F6A8 [ALERT] Anomaly Detected at "), F.coalesce(ts_text, F.lit("None"))),
        F.concat(F.lit("   ├─ Severity Level:  "), level),
        F.concat(F.lit("   ├─ Attacker Source: "), client_ip),
        F.concat(F.lit("   ├─ Java Class Hook: "), logger),
        F.concat(F.lit("   └─ Raw Payload Msg: "), message),
    )


# ---- daily index --------------------------------------------------------------------
def index_day_time(ts_text: Column, arrival: Column) -> Column:
    """The event time of the payload, or the arrival time when it has none."""
    return F.coalesce(event_time(ts_text), arrival)


def index_name(day_time: Column, prefix: str = DEFAULT_INDEX_PREFIX) -> Column:
    """``prefix`` plus the UTC day as year.month.day, e.g. applogs-alerts-2024.03.05."""
    return F.concat(F.lit(prefix), F.date_format(utc_day(day_time), "yyyy.MM.dd"))
