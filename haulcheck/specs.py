"""Immutable job specs: where a table comes from and where it goes.

Specs are validated when built, so an unknown source type, sink type or write mode is
rejected before any data moves. Secrets are wrapped so that ``repr`` and logs never
show them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SOURCE_KINDS = ("postgresql", "mssql", "snowflake", "redshift", "databricks", "lake")
SINK_KINDS = ("lake", "catalog", "postgresql", "mssql")
WRITE_MODES = ("overwrite", "append", "ignore", "error")


@dataclass(frozen=True)
class Secret:
    """A credential; shown as ``***`` everywhere except where it is handed to a connector."""

    value: str = field(repr=False)

    def __repr__(self) -> str:
        return "Secret(***)"

    __str__ = __repr__

    def reveal(self) -> str:
        return self.value


@dataclass(frozen=True)
class Connection:
    url: str | None = None
    user: str | None = None
    password: Secret | None = None
    # Warehouse settings (Snowflake); unused elsewhere.
    database: str | None = None
    schema: str | None = None
    warehouse: str | None = None


@dataclass(frozen=True)
class SourceSpec:
    """A table or a query in a source system.

    ``relation`` is a table name when ``is_query`` is false, else query text that the
    source itself evaluates. ``prepare_query`` is a prefix (such as a common table
    expression) sent separately, for sources whose queries cannot sit in a subquery.
    """

    kind: str
    relation: str
    is_query: bool = False
    connection: Connection = Connection()
    num_partitions: int | None = None
    fetch_size: int | None = None
    prepare_query: str | None = None
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    tempdir: str | None = None
    root: str | None = None  # lake root for kind "lake"

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_KINDS:
            raise ValueError(f"unknown source type: {self.kind!r}")
        if not self.relation or not self.relation.strip():
            raise ValueError("a source needs a table name or query text")
        if self.partition_column and (self.lower_bound is None or self.upper_bound is None
                                      or not self.num_partitions):
            raise ValueError("a split column needs lower and upper bounds and a partition count")
        if self.kind == "redshift" and not self.tempdir:
            raise ValueError("a Redshift source needs a staging directory")
        if self.kind == "lake" and not self.root:
            raise ValueError("a lake source needs its root")


@dataclass(frozen=True)
class SinkSpec:
    """A destination: a lake table, a catalog table or a database table."""

    kind: str
    table: str
    mode: str = "overwrite"
    database: str | None = None  # lake database folder, or database of a JDBC URL
    root: str | None = None  # lake root
    connection: Connection = Connection()
    host: str | None = None
    port: int = 1433
    num_partitions: int = 5
    batch_size: int = 50_000
    reliability_level: str = "BEST_EFFORT"
    schema_check_enabled: bool = False
    table_lock: bool = True
    encrypt: bool = True
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in SINK_KINDS:
            raise ValueError(f"unknown sink type: {self.kind!r}")
        if self.mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode: {self.mode!r}")
        if self.kind == "lake" and (not self.root or not self.database):
            raise ValueError("a lake sink needs a root and a database")


def write_mode_of(text: str | None) -> str:
    """Mode words match exactly in lower case; anything else, or nothing, means overwrite."""
    return text if text in WRITE_MODES else "overwrite"
