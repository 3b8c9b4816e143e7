"""Pipelines: a source, ordered transform and quality steps, and sinks, with a row-count audit.

A pipeline composes its steps into one lazy Spark plan and runs it when the
sinks write. Row counts per step are taken during that same run with
``DataFrame.observe`` (metrics travel with the tasks, no extra pass over
the data), and are reported as an audit table: position, name, kind and
rows leaving each step. Failures raise and name the step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quality import QualityGateError, Rule, enforce, validate_copy

AUDIT_SCHEMA = T.StructType([
    T.StructField("step_position", T.IntegerType(), False),
    T.StructField("step_name", T.StringType(), False),
    T.StructField("step_kind", T.StringType(), False),
    T.StructField("rows_out", T.LongType(), True),
])


class StepError(RuntimeError):
    """A pipeline step failed."""


def _observed_rows(obs: Observation) -> int:
    """Rows counted by an observation after its action ran.

    When the planner proves a step's input empty, it removes the observed
    subplan and no metrics are reported: that step produced no rows.
    """
    try:
        metrics = obs.get
    except Py4JJavaError as exc:
        if "toPyRow" in str(exc):  # an empty metrics row: the step was planned away
            return 0
        raise
    return metrics.get("rows", 0)


@dataclass
class Step:
    name: str
    kind: str  # source, transform, quality or sink
    fn: Callable


@dataclass
class RunResult:
    """What a pipeline run produced: its last table, sink results and the audit rows."""

    output: DataFrame
    sink_results: dict
    audit_rows: list[tuple]

    def audit(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.audit_rows, AUDIT_SCHEMA)


@dataclass
class Pipeline:
    """An ordered list of steps passing one table along.

    ``source(fn)``: ``fn(spark) -> DataFrame``. ``transform(fn)`` and
    ``quality(fn)``: ``fn(df) -> DataFrame``; ``quality`` also accepts a list
    of ``Rule`` and then stops the run (``QualityGateError``) when any rule
    fails, passing rows on unchanged otherwise. ``sink(fn)``: ``fn(df)``
    writes and may return a value; the table passes on unchanged, so one run
    can write several targets. Steps are named ``{kind}_{n}`` unless named.
    """

    name: str
    audit_counts: bool = True
    steps: list[Step] = field(default_factory=list)

    def _add(self, kind: str, fn: Callable, name: str | None) -> "Pipeline":
        if not callable(fn):
            raise TypeError(f"{kind} step needs a callable")
        n = sum(1 for s in self.steps if s.kind == kind) + 1
        self.steps.append(Step(name or f"{kind}_{n}", kind, fn))
        return self

    def source(self, fn: Callable[[SparkSession], DataFrame], name: str | None = None) -> "Pipeline":
        if any(s.kind == "source" for s in self.steps):
            raise ValueError("a pipeline has one source; bring other tables in by join or SQL")
        return self._add("source", fn, name)

    def transform(self, fn: Callable[[DataFrame], DataFrame], name: str | None = None) -> "Pipeline":
        return self._add("transform", fn, name)

    def quality(self, check: Callable[[DataFrame], DataFrame | bool] | Sequence[Rule],
                name: str | None = None) -> "Pipeline":
        """Add a quality step: rules, a table check returning a boolean, or a cleaning function.

        A list of ``Rule`` or a check returning a boolean stops the run with
        ``QualityGateError`` when it fails and passes rows on unchanged
        otherwise; a function returning a DataFrame replaces the table
        (for example, dropping rows that miss an identifier).
        """
        if isinstance(check, (list, tuple)):
            rules = list(check)
            return self._add("quality", lambda df: enforce(df, rules)[0], name)

        def gate(df: DataFrame) -> DataFrame:
            result = check(df)
            if isinstance(result, DataFrame):
                return result
            if not result:
                raise QualityGateError(f"quality check {name or getattr(check, '__name__', 'check')!r} failed")
            return df

        return self._add("quality", gate, name)

    def sink(self, fn: Callable[[DataFrame], object], name: str | None = None) -> "Pipeline":
        return self._add("sink", fn, name)

    def validate(self) -> None:
        if not self.steps or self.steps[0].kind != "source":
            raise ValueError(f"pipeline {self.name!r} must start with a source")

    def run(self, spark: SparkSession) -> RunResult:
        """Run all steps; sinks trigger the Spark jobs."""
        self.validate()
        df: DataFrame | None = None
        observations: list[tuple[int, Step, Observation | None]] = []
        sink_results: dict = {}
        persisted: list[DataFrame] = []
        sinks_left = sum(1 for s in self.steps if s.kind == "sink")
        for position, step in enumerate(self.steps, start=1):
            try:
                if step.kind == "source":
                    df = step.fn(spark)
                elif step.kind == "sink":
                    sinks_left -= 1
                    if sinks_left > 0 and not df.is_cached:
                        # Later sinks reuse this table: keep it instead of recomputing the plan.
                        df = df.persist(StorageLevel.MEMORY_AND_DISK)
                        persisted.append(df)
                    sink_results[step.name] = step.fn(df)
                else:
                    df = step.fn(df)
            except QualityGateError:
                raise
            except Exception as exc:
                raise StepError(f"step {position} {step.name!r} ({step.kind}) failed: {exc}") from exc
            if not isinstance(df, DataFrame):
                raise StepError(f"step {position} {step.name!r} did not produce a DataFrame")
            obs = None
            if self.audit_counts and step.kind != "sink":
                obs = Observation(f"{self.name}_{position}")
                df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            observations.append((position, step, obs))
        if not any(s.kind == "sink" for s in self.steps) and self.audit_counts:
            df.write.format("noop").mode("overwrite").save()
        for cached in persisted:
            cached.unpersist()
        audit_rows = []
        last_count = None
        for position, step, obs in observations:
            rows = _observed_rows(obs) if obs is not None else last_count
            last_count = rows
            audit_rows.append((position, step.name, step.kind, rows))
        return RunResult(df, sink_results, audit_rows)


def migrate(source: DataFrame, write: Callable[[DataFrame], object], read_back: Callable[[], DataFrame],
            validate: bool = True) -> DataFrame:
    """Copy a dataset to another store or format, then check the copy against the source.

    ``write`` stores the source (replacing any earlier content) and
    ``read_back`` reads the stored copy. Validation compares schema, row
    count and an order-independent checksum of all columns and raises
    ``QualityGateError`` on any difference. Returns the copy as read back.
    """
    write(source)
    copy = read_back()
    if validate:
        validate_copy(source, copy)
    return copy
