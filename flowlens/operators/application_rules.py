"""Application classification using a sensor's custom rule table instead of the built-in signatures and ports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from flowlens.functions.sql import all_of, text
from flowlens.functions.wire import bytes_at
from flowlens.operators.applications import with_guessed_applications
from flowlens.schema import APPLICATION

_MAX_PAYLOAD_BYTES = 2**16


@dataclass(frozen=True)
class ApplicationRules:
    """Classification rules, each with an ``application_name`` and optional ``protocol``, ``port`` and ``signature``.

    A rule matches on protocol and on either the source or destination port. A signature is a list of checks that the
    byte at ``position`` is between ``low`` and ``high``, inclusive. Rules with a signature classify payloads; rules
    without one are the fallback for unclassified flows. If several rules match, the lowest ``rule_id`` takes priority.
    """

    rules: Sequence[Row]

    @classmethod
    def of(cls, rules_df: DataFrame) -> "ApplicationRules":
        """Collect the small, hand-written rule table. Rules compile to one SQL expression, avoiding a join or shuffle."""
        return cls(sorted(rules_df.collect(), key=lambda rule: rule.rule_id))

    def recognise_payloads(self, packets: DataFrame) -> DataFrame:
        """Replace ``payload`` with the matching ``application_name``, or null if no signature matches."""
        application_expr = _first_match_expr(
            [rule for rule in self.rules if rule.signature]
        )
        return packets.withColumn(APPLICATION, expr(application_expr)).drop("payload")

    def guess_unknown_applications(self, flows: DataFrame) -> DataFrame:
        """Apply the rules without a signature to unclassified flows and flag the matches as guessed."""
        return with_guessed_applications(
            flows,
            _first_match_expr([rule for rule in self.rules if not rule.signature]),
        )


def _first_match_expr(rules: Sequence[Row]) -> str:
    when_clauses = " ".join(
        f"WHEN {_rule_condition(rule)} THEN {text(rule.application_name)}"
        for rule in rules
    )
    return f"CASE {when_clauses} END" if when_clauses else "string(NULL)"


def _rule_condition(rule: Row) -> str:
    conditions = [] if rule.protocol is None else [f"protocol = {rule.protocol}"]
    conditions += [] if rule.port is None else [f"{rule.port} IN (src_port, dst_port)"]
    return all_of([*conditions, *map(_byte_test_condition, rule.signature or ())])


def _byte_test_condition(test: Row | None) -> str:
    if (
        test is None
        or None in tuple(test)
        or not 0 <= test.position < _MAX_PAYLOAD_BYTES
    ):
        return "false"
    low, high = max(test.low, 0), min(test.high, 0xFF)
    return (
        f"{bytes_at('payload', test.position, 1)} BETWEEN X'{low:02X}' AND X'{high:02X}'"
        if low <= high
        else "false"
    )
