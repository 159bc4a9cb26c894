"""Load, read and validate a declaratively defined star schema.

Surrogate keys are hashes of natural keys, so they are stable and facts can derive their foreign keys without a join.
Dimensions are written before facts and every write is idempotent, so rerunning an interrupted load repairs it.
A journal numbers loads from 0, which supports point-in-time reads as of any completed load.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.keys import ARRIVAL_TYPE, surrogate_key
from skyledger.functions.times import calendar_fields
from skyledger.operators.frames import to_select_exprs, to_ddl
from skyledger.operators.joins import join_dimensions
from skyledger.operators.quarantine import open_quarantine, set_aside
from skyledger.session import run_concurrently
from skyledger.sources.journal import LoadJournal
from skyledger.sources.stored import InsertOnlyTable, MergeTable

FACT_ID = "fact_sheet_id"


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. Column mappings are from name to type.

    If ``optional``, a row whose first key column is null gets a null ID and no dimension row. ``derived`` columns
    are INT expressions over the key. ``first_wins`` and ``last_wins`` columns are resolved by arrival order.

    A ``large`` dimension grows with the fact table. It is bucketed and merged on read, so loads do not scan it and
    views do not shuffle it. A ``tracked`` dimension keeps a per-load history of its ``last_wins`` values. Any other
    dimension with immutable rows may define a ``locality`` expression to narrow the lookup of existing keys.
    """

    table: str
    id_column: str
    key: Mapping[str, str]
    optional: bool = False
    large: bool = False
    tracked: bool = False
    derived: Mapping[str, str] = field(default_factory=dict)
    first_wins: Mapping[str, str] = field(default_factory=dict)
    last_wins: Mapping[str, str] = field(default_factory=dict)
    locality: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """The user-facing columns and their types."""
        derived = dict.fromkeys(self.derived, "INT")
        return {
            self.id_column: "BINARY",
            **self.key,
            **derived,
            **self.first_wins,
            **self.last_wins,
        }

    @property
    def id_expression(self) -> str:
        """The SQL expression that derives the surrogate key from the natural key columns."""
        hash_expr = surrogate_key(
            *(f"CAST({name} AS {data_type})" for name, data_type in self.key.items())
        )
        return (
            f"IF({next(iter(self.key))} IS NULL, NULL, {hash_expr})"
            if self.optional
            else hash_expr
        )

    def open(self, spark: SparkSession, base_path: str) -> InsertOnlyTable | MergeTable:
        """Open the backing table. Mutable dimensions also store the first and last arrival of each row."""
        path = f"{base_path}/{self.table}"
        key = [self.id_column]
        columns = self.columns
        if not (self.large or self.first_wins or self.last_wins):
            return InsertOnlyTable(spark, path, columns, key, locality=self.locality)
        merge_rules = {name: f"first({name})" for name in (*self.key, *self.derived)}
        batch_rules = {}
        if self.first_wins or self.last_wins:
            columns.update(first_arrival=ARRIVAL_TYPE, last_arrival=ARRIVAL_TYPE)
            merge_rules.update(
                {name: f"min_by({name}, first_arrival)" for name in self.first_wins}
            )
            merge_rules.update(
                {name: f"max_by({name}, last_arrival)" for name in self.last_wins}
            )
            merge_rules.update(
                first_arrival="min(first_arrival)", last_arrival="max(last_arrival)"
            )
        if self.tracked:
            columns["history"] = (
                f"ARRAY<STRUCT<arrival {ARRIVAL_TYPE}, {to_ddl(self.last_wins)}, load_no INT>>"
            )
            batch_rules["history"] = "max(history)"
            merge_rules["history"] = (
                "sort_array(array_distinct(flatten(collect_list(history))))"
            )
        return MergeTable(
            spark,
            path,
            columns,
            key,
            merge_rules,
            bucketed=self.large,
            batch_rules=batch_rules,
        )

    def members(self, df: DataFrame, load_no: int = 0) -> DataFrame:
        """Build the dimension rows to upsert from ``df``, without deduplicating them."""
        new_columns = dict(self.derived)
        if self.id_column not in df.columns:
            new_columns[self.id_column] = self.id_expression
        if self.first_wins or self.last_wins:
            new_columns.update(first_arrival="arrival", last_arrival="arrival")
        if self.tracked:
            new_columns["history"] = (
                f"array(struct(arrival, {', '.join(self.last_wins)}, {load_no}))"
            )
        filtered_df = (
            df.filter(f"{next(iter(self.key))} IS NOT NULL") if self.optional else df
        )
        return filtered_df.selectExpr("*", *to_select_exprs(new_columns))

    def as_of(self, stored_df: DataFrame, load_no: int) -> DataFrame:
        """Return a snapshot of a tracked dimension as of ``load_no``, preserving its bucketing."""
        snapshot_df = stored_df.selectExpr(
            "*",
            f"array_max(filter(history, entry -> entry.load_no <= {load_no})) AS winner",
        )
        columns = (
            f"winner.{name}" if name in self.last_wins else name
            for name in self.columns
        )
        return snapshot_df.filter("winner IS NOT NULL").selectExpr(*columns)

    def upsert(self, df: DataFrame, base_path: str) -> DataFrame:
        """Upsert ``df`` into this dimension's table under ``base_path`` and return the table's contents."""
        table = self.open(df.sparkSession, base_path)
        table.upsert(self.members(df))
        return table.read()


EPOCH_MINUTE = "unix_seconds(minute_ts) DIV 60"
TIME = Dimension(
    "dim_time",
    "time_id",
    {"minute_ts": "TIMESTAMP"},
    optional=True,
    derived=calendar_fields("minute_ts"),
    locality=EPOCH_MINUTE,
)


@dataclass(frozen=True)
class Period:
    """The partition column of a fact table, as an expression over ``minute_ts``."""

    name: str
    kind: str
    expression: str


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions.

    A fact's natural key consists of its ``own_columns`` and its foreign keys, excluding those in ``outside_key``.
    ``locality`` is a numeric expression determined by that key. Each batch should span few of its values or ranges.
    """

    name: str
    fact_table: str
    dimensions: tuple[Dimension, ...]
    period: Period
    locality: str
    own_columns: Mapping[str, str] = field(default_factory=dict)
    outside_key: tuple[str, ...] = ()

    @property
    def fact_key(self) -> list[str]:
        """The natural key columns of the fact table."""
        foreign_keys = [dimension.id_column for dimension in self.dimensions]
        return [
            *(fk for fk in foreign_keys if fk not in self.outside_key),
            *self.own_columns,
        ]

    @property
    def fact_id(self) -> str:
        """The SQL expression that derives a fact's surrogate key from its natural key columns."""
        return surrogate_key(*self.fact_key)

    @property
    def fact_columns(self) -> dict[str, str]:
        """The fact table's columns and their types."""
        foreign_keys = {dimension.id_column: "BINARY" for dimension in self.dimensions}
        return {
            FACT_ID: "BINARY",
            **foreign_keys,
            **self.own_columns,
            self.period.name: self.period.kind,
        }

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Add missing surrogate keys for the dimensions whose natural key columns are in ``df``."""
        input_columns = set(df.columns)
        id_exprs = {
            dimension.id_column: dimension.id_expression
            for dimension in self.dimensions
            if input_columns >= dimension.key.keys()
            and dimension.id_column not in input_columns
        }
        return df.selectExpr("*", *to_select_exprs(id_exprs))

    def join(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Join the fact table to each of its dimensions present in ``tables``."""
        fk_tables = {
            dimension.id_column: dimension.table
            for dimension in self.dimensions
            if dimension.table in tables
        }
        return join_dimensions(
            tables[self.fact_table],
            FACT_ID,
            {fk: tables[name] for fk, name in fk_tables.items()},
        )


class Star:
    """A star schema's tables, quarantine and load journal, stored under ``<warehouse>/<star name>/<table name>``."""

    def __init__(self, spark: SparkSession, warehouse: str, schema: StarSchema) -> None:
        base_path = f"{warehouse}/{schema.name}"
        self.spark = spark
        self.warehouse = warehouse
        self.schema = schema
        self.dimensions = {
            dimension.table: dimension.open(spark, base_path)
            for dimension in schema.dimensions
        }
        fact_columns = {"load_no": "INT", **schema.fact_columns}
        self.facts = InsertOnlyTable(
            spark,
            f"{base_path}/{schema.fact_table}",
            fact_columns,
            [FACT_ID],
            schema.period.name,
            schema.locality,
        )
        self.quarantine = open_quarantine(spark, base_path)
        self.recovered = InsertOnlyTable(
            spark, f"{base_path}/recovered", {"reject_id": "BINARY"}, ["reject_id"]
        )
        self.journal = LoadJournal(spark, f"{base_path}/journal")

    def last_load(self) -> int:
        """Return the number of the last successful load, or -1 if there is none."""
        return self.journal.last().load_no

    def load(
        self, facts: DataFrame, rejects: DataFrame, records: DataFrame | None = None
    ) -> None:
        """Load one batch. The inputs are evaluated several times, so derive them from a cached DataFrame.

        ``facts`` has one row per fact (duplicates allowed), with all dimension attributes as columns. ``records``
        optionally holds the parent rows the facts were exploded from. Dimensions are built from this smaller input
        where possible.
        """
        facts, period = self.schema.with_ids(facts), self.schema.period
        record_columns = set() if records is None else set(records.columns)

        def upsert_dimension(dimension: Dimension, load_no: int) -> None:
            source_df = records if record_columns >= dimension.key.keys() else facts
            self.dimensions[dimension.table].upsert(
                dimension.members(source_df, load_no)
            )

        def write_batch(load_no: int, is_resumed: bool) -> int:
            writes = [
                partial(upsert_dimension, dimension, load_no)
                for dimension in self.schema.dimensions
            ]
            run_concurrently(self.spark, [*writes, partial(self.set_aside, rejects)])
            fact_exprs = to_select_exprs(
                {
                    FACT_ID: self.schema.fact_id,
                    period.name: period.expression,
                    "load_no": str(load_no),
                }
            )
            inserted_count = self.facts.upsert(facts.selectExpr("*", *fact_exprs))
            # An interrupted attempt may have written facts under this load number, possibly from a different batch.
            return (
                self.facts.read().filter(f"load_no = {load_no}").count()
                if is_resumed
                else inserted_count
            )

        self.journal.record(write_batch)

    def set_aside(self, rejects: DataFrame) -> None:
        """Quarantine rejected rows with columns ``arrival``, ``reason`` and ``payload`` (the input as text)."""
        set_aside(rejects, self.quarantine)

    def open_rejects(self) -> DataFrame:
        """Return the quarantined rows that have not been recovered."""
        return self.quarantine.read().join(
            self.recovered.read(), "reject_id", "left_anti"
        )

    def changes(self, dimension: Dimension, since: int = -1) -> DataFrame:
        """Return the change feed of a tracked ``dimension`` for successful loads after ``since``.

        There is one row per load and changed dimension row. In order of precedence, ``action`` is ``inserted`` for a
        new row, ``updated`` if a value differs from its ``old_`` column, or ``extended`` if ``facts_added`` is
        positive. Redelivered values and superseded late arrivals do not count as changes.
        """
        join_key = dimension.id_column
        load_filter = f"load_no > {since} AND load_no <= {self.last_load()}"
        counts_df = (
            self.facts.read().filter(load_filter).groupBy(join_key, "load_no").count()
        )
        # Join on the ID alone to preserve the dimension's bucketing.
        added_df = counts_df.groupBy(join_key).agg(
            F.expr("map_from_entries(collect_list(struct(load_no, count))) AS added")
        )
        old, new = (
            f"array_max(filter(history, entry -> entry.load_no {op} load_no))"
            for op in ("<", "<=")
        )
        has_changed = " OR ".join(
            f"old.{name} IS DISTINCT FROM new.{name}" for name in dimension.last_wins
        )
        action_expr = f"""CASE
            WHEN old IS NULL THEN 'inserted' WHEN {has_changed} THEN 'updated' WHEN facts_added > 0 THEN 'extended'
        END"""
        return (
            self.dimensions[dimension.table]
            .read()
            .join(added_df, join_key, "left")
            .selectExpr(
                "*",
                f"explode(filter(array_distinct(history.load_no), load_no -> {load_filter})) AS load_no",
            )
            .selectExpr(
                "*",
                f"{old} AS old",
                f"{new} AS new",
                "coalesce(added[load_no], 0) AS facts_added",
            )
            .selectExpr(
                "load_no",
                *dimension.key,
                f"{action_expr} AS action",
                *(f"old.{name} AS old_{name}" for name in dimension.last_wins),
                *(f"new.{name}" for name in dimension.last_wins),
                "facts_added",
            )
            .filter("action IS NOT NULL")
        )

    def compact(self) -> list[str]:
        """Compact small files in every table and return the superseded directories, which can now be expired."""
        compactions = (table.compact for table in self.stored_tables().values())
        return [
            path
            for superseded in run_concurrently(self.spark, compactions)
            for path in superseded
        ]

    def stored_tables(self) -> dict[str, InsertOnlyTable | MergeTable]:
        """Return the dimension, fact, ``quarantine`` and ``recovered`` tables by name."""
        reject_tables = {"quarantine": self.quarantine, "recovered": self.recovered}
        return {**self.dimensions, self.schema.fact_table: self.facts, **reject_tables}

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension DataFrames by table name.

        Fact files are listed first so that a concurrent load cannot produce orphaned facts.
        """
        facts = self.facts.read().drop("load_no")
        dimensions = {
            dimension.table: self.dimensions[dimension.table]
            .read()
            .selectExpr(*dimension.columns)
            for dimension in self.schema.dimensions
        }
        return {**dimensions, self.schema.fact_table: facts}

    def view(self, as_of: int | None = None) -> DataFrame:
        """Return the denormalized view of facts and dimensions, optionally as of load number ``as_of``.

        In a point-in-time view, facts and tracked dimensions are isolated from later loads, including running and
        interrupted ones. Untracked mutable dimensions show their current values.
        """
        if as_of is None:
            return self.schema.join(self.tables())
        if not 0 <= as_of <= self.last_load():
            raise ValueError(
                f"the {self.schema.name} star has no finished load {as_of}"
            )
        snapshots = {
            dimension.table: dimension.as_of(
                self.dimensions[dimension.table].read(), as_of
            )
            for dimension in self.schema.dimensions
            if dimension.tracked
        }
        facts = self.facts.read().filter(f"load_no <= {as_of}").drop("load_no")
        return self.schema.join(
            {**self.tables(), **snapshots, self.schema.fact_table: facts}
        )

    def row_counts(self) -> DataFrame:
        """Return ``star``, ``table_name`` and ``row_count`` for the fact table and each dimension."""
        count_dfs = (
            table.selectExpr(
                f"'{self.schema.name}' AS star",
                f"'{name}' AS table_name",
                "count(*) AS row_count",
            )
            for name, table in self.tables().items()
        )
        return reduce(DataFrame.union, count_dfs)

    def faults(self) -> DataFrame:
        """Count duplicate IDs, duplicate natural keys and orphaned foreign keys per table, in one shuffle."""
        schema, tables = self.schema, self.tables()
        keys = {
            dimension.table: (dimension.id_column, list(dimension.key))
            for dimension in schema.dimensions
        }
        keys[schema.fact_table] = (FACT_ID, schema.fact_key)
        columns = "(table_name, kind, value, stored)"
        stored_key_dfs = (
            tables[name].selectExpr(
                f"stack(2, '{name}', 'id', {id_column}, 1, '{name}', 'key', {surrogate_key(*key)}, 1) AS {columns}"
            )
            for name, (id_column, key) in keys.items()
        )
        fk_args = ", ".join(
            f"'{dimension.table}', 'id', {dimension.id_column}, 0"
            for dimension in schema.dimensions
        )
        fk_df = tables[schema.fact_table].selectExpr(
            f"stack({len(schema.dimensions)}, {fk_args}) AS {columns}"
        )
        return (
            reduce(DataFrame.union, stored_key_dfs, fk_df.filter("value IS NOT NULL"))
            .groupBy("table_name", "kind", "value")
            .agg(F.expr("sum(stored) AS copies"))
            .filter("copies != 1")
            .groupBy(
                "table_name",
                F.expr(
                    "IF(copies = 0, 'missing_row', concat('repeated_', kind)) AS fault"
                ),
            )
            .agg(F.expr("count(*) AS cases"))
            .selectExpr(f"'{schema.name}' AS star", "*")
        )
