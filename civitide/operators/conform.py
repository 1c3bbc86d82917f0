"""Schema validation that splits records into valid and rejected rows."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.operators.fence import with_fenced
from civitide.operators.ranking import latest_per_key

# Applied to decoded rows before they are split. Persisting them avoids decoding twice.
PersistFn = Callable[[DataFrame], DataFrame]


def unheld(rows: DataFrame) -> DataFrame:
    """No-op :data:`PersistFn` for streams and for callers that use only one side of the split."""
    return rows


class ValidationRule(NamedTuple):
    """A rule that reports ``problem`` for ``field`` when the SQL predicate ``broken`` is true."""

    field: str
    problem: str
    broken: str


class ConformResult(NamedTuple):
    """Valid rows cast to the table schema, and raw rejected rows with their validation errors."""

    valid: DataFrame
    rejected: DataFrame


class Feed(NamedTuple):
    """Rules for validating and deduplicating a message type into a table with one row per key.

    Batch reports, batch upserts and streams share these rules so their results are consistent.
    """

    name: str
    conform: Callable[..., ConformResult]
    keys: tuple[str, ...]
    version: tuple[str, ...]
    # Columns used only for deduplication and dropped from the output table.
    hidden: tuple[str, ...] = ("seq_no", "received_at")
    # Unique key of a rejected row, so that a replay doesn't quarantine it twice.
    rejected_keys: tuple[str, ...] = ("seq_no",)
    # Whether ``conform`` parses payloads and therefore accepts a ``PersistFn``.
    parses: bool = False

    def current(self, messages: DataFrame) -> DataFrame:
        """Return the latest valid record for each key in ``messages``."""
        valid = self.conform(messages).valid
        return latest_per_key(valid, self.keys, self.version).drop(*self.hidden)


def required(fields: Iterable[str]) -> list[ValidationRule]:
    """Build a not-null rule for each field. Empty strings are allowed."""
    return [ValidationRule(field, "missing", f"`{field}` IS NULL") for field in fields]


def rejection_condition(rules: Sequence[ValidationRule]) -> str:
    """Build a SQL predicate that is true if any rule is violated and never evaluates to null."""
    return " OR ".join(f"({rule.broken}) IS TRUE" for rule in rules)


def validate_rows(rows: DataFrame, rules: Sequence[ValidationRule]) -> ConformResult:
    """Split rows into valid and rejected, listing each rejected row's violations in ``problems``.

    Validation is stateless, so it also works on streaming DataFrames.
    """
    reject_sql = rejection_condition(rules)
    violations_sql = ", ".join(
        f"IF({predicate}, named_struct('field', '{field}', 'problem', '{problem}'), NULL)"
        for field, problem, predicate in rules
    )
    errors = F.expr(f"array_compact(array({violations_sql}))")
    rejected = (
        with_fenced(rows, {"_broken": F.expr(reject_sql)})
        .filter("_broken")
        .drop("_broken")
    )
    return ConformResult(
        rows.filter(f"NOT ({reject_sql})"), rejected.withColumn("problems", errors)
    )
