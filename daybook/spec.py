"""Entity descriptions: the declared columns, key and types of a keyed table.

An entity is described once. Everything else in the library (header checks,
typing, fingerprints, the change log layout, partition paths) is derived from
its :class:`EntitySpec`. Specs are built from the ``entity_columns`` registry
table, which holds one row per declared column; the registry is metadata of a
few rows per entity, so it is read into the driver once and validated there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Audit columns appended to every bronze snapshot and every change-log row.
AUDIT_COLUMNS = ("row_hash", "ds_first", "ds_deleted", "ds")

# Lake types a declared column may be stored as.
LAKE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}

# Default storage type for each type a source system may declare.
DECLARED_TO_LAKE = {"str": "string", "float": "double", "date": "date"}

# Storage types of the HR entities where they differ from the declared type:
# amounts are whole numbers delivered as text, so they are stored as bigint and
# sums stay exact; the department budget is declared 'str' by its source.
HR_LAKE_TYPES = {
    "employee": {"salary": "bigint", "hire_date": "date"},
    "department": {"budget": "bigint"},
}


class SpecError(ValueError):
    """Raised when an entity description is inconsistent."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    source_name: str
    declared_type: str = "str"
    lake_type: str = "string"
    pii: bool = False
    primary_key: bool = False
    optional: bool = False

    def __post_init__(self):
        if self.lake_type not in LAKE_TYPES:
            raise SpecError(f"column {self.name}: unknown lake type {self.lake_type!r}")

    @property
    def spark_type(self) -> T.DataType:
        return LAKE_TYPES[self.lake_type]


@dataclass(frozen=True)
class EntitySpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    application: str = ""
    domain: str = ""
    file_name: str = ""
    metadata: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        keys = [c for c in self.columns if c.primary_key]
        if len(keys) != 1:
            raise SpecError(f"entity {self.name}: expected exactly one key column, found {len(keys)}")
        names = [c.name for c in self.columns]
        if len(set(names)) != len(names):
            raise SpecError(f"entity {self.name}: duplicate column names {names}")
        sources = [c.source_name for c in self.columns]
        if len(set(sources)) != len(sources):
            raise SpecError(f"entity {self.name}: duplicate source names {sources}")

    @property
    def key(self) -> str:
        return next(c.name for c in self.columns if c.primary_key)

    @property
    def business_columns(self) -> list[str]:
        """All declared columns, key included, in declared order."""
        return [c.name for c in self.columns]

    @property
    def value_columns(self) -> list[str]:
        """Declared columns other than the key, in declared order."""
        return [c.name for c in self.columns if not c.primary_key]

    @property
    def pii_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.pii]

    @property
    def source_names(self) -> list[str]:
        return [c.source_name for c in self.columns]

    @property
    def header(self) -> str:
        """The header line a delivered extract must carry, exactly."""
        return ",".join(self.source_names)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> T.StructType:
        """Typed business columns in declared order."""
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def text_schema(self) -> T.StructType:
        """The extract as delivered: every field is text, under its source name."""
        return T.StructType([T.StructField(c.source_name, T.StringType(), True) for c in self.columns])

    @property
    def log_schema(self) -> T.StructType:
        """Business columns followed by the audit columns of bronze and silver."""
        audit = [
            T.StructField("row_hash", T.LongType(), True),
            T.StructField("ds_first", T.StringType(), True),
            T.StructField("ds_deleted", T.StringType(), True),
            T.StructField("ds", T.StringType(), True),
        ]
        return T.StructType(list(self.schema.fields) + audit)

    @property
    def log_columns(self) -> list[str]:
        return self.business_columns + list(AUDIT_COLUMNS)


def registry_from_rows(rows, lake_types: dict | None = None) -> dict[str, EntitySpec]:
    """Build and validate entity specs from registry rows (dicts or Rows).

    ``lake_types`` maps entity -> column -> lake type and overrides the
    default mapping of the declared type.
    """
    lake_types = lake_types or {}
    by_entity: dict[str, list] = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        by_entity.setdefault(d["entity"].lower(), []).append(d)
    specs = {}
    for entity, cols in sorted(by_entity.items()):
        cols.sort(key=lambda d: d["column_pos"])
        overrides = lake_types.get(entity, {})
        columns = tuple(
            ColumnSpec(
                name=d["name"],
                source_name=d["source_name"],
                declared_type=d["declared_type"],
                lake_type=overrides.get(d["name"], DECLARED_TO_LAKE.get(d["declared_type"], "string")),
                pii=bool(d.get("pii")),
                primary_key=bool(d.get("primary_key")),
                optional=bool(d.get("optional")),
            )
            for d in cols
        )
        first = cols[0]
        specs[entity] = EntitySpec(
            name=entity,
            columns=columns,
            application=first.get("application") or "",
            domain=first.get("data_domain") or "",
        )
    return specs


def registry_from_table(entity_columns: DataFrame, lake_types: dict | None = None) -> dict[str, EntitySpec]:
    """Read the registry table (a handful of rows per entity) and build specs."""
    cols = ["entity", "column_pos", "name", "source_name", "declared_type", "pii",
            "primary_key", "optional", "application", "data_domain"]
    rows = entity_columns.select(*cols).distinct().collect()
    return registry_from_rows(rows, lake_types)
