"""Input tables: declared schemas and a loader.

Each of the twelve inputs is read with its declared schema. The file's own
schema (footer metadata only, no data scan) is checked first, so a missing
column or a changed type fails loudly instead of reading as NULLs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, DT, TS = T.StringType(), T.DoubleType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_FEED_COMMON = (
    ("order_no", S), ("customer_order_no", S), ("sku", S), ("distributor_name", S),
    ("region", S), ("brand", S), ("sales_order_type", S), ("order_date", DT),
    ("sign_off_time", TS), ("order_qty", D), ("delivery_notice_qty", D),
    ("prepare_qty", D), ("outbound_qty", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "distributors": _schema(
        ("distributor_code", S), ("distributor_company", S), ("distributor", S), ("region", S),
        ("brand", S), ("lead_time_week", S), ("status", S)),
    "products": _schema(
        ("sku", S), ("brand", S), ("product_name", S), ("price_for_distri", D),
        ("price_for_store", D), ("category", S), ("assortment", S), ("moq", L), ("inner_pcs", L)),
    "sku_policy": _schema(
        ("sku", S), ("lifecycle_status", S), ("supply_control_status_gt", S), ("rank", L),
        ("woi_standard", D)),
    "sell_through": _schema(
        ("distributor_name", S), ("product_id", S), ("brand", S), ("calendar_date", DT), ("quantity", D)),
    "stock": _schema(
        ("distributor", S), ("prod_id", S), ("tagging", S), ("date", S), ("stock", D)),
    "targets": _schema(
        ("distributor", S), ("type_subject", S), ("calendar_date", DT), ("kavex_target", D),
        ("lumara_target", D), ("orbelle_target", D)),
    "launch_quota": _schema(
        ("region", S), ("sku", S), ("calendar_date", DT), ("allocation", D)),
    "po_in_transit": _schema(*_FEED_COMMON, ("shipment_ach_time", TS)),
    "po_tracking_mtd": _schema(*_FEED_COMMON),
    "po_shipment_mtd": _schema(*_FEED_COMMON, ("shipment_ach_time", TS)),
    "po_shipment_all": _schema(*_FEED_COMMON, ("shipment_ach_time", TS), ("si_qty", D)),
    "po_tracking_all": _schema(*_FEED_COMMON),
}

FEED_COLUMNS = [n for n, _ in _FEED_COMMON]

# Order feeds with the tag and priority each carries once stacked; a lower
# priority number wins when the same order line appears in several feeds.
FEEDS = (
    ("po_in_transit", "in_transit_from_it", 1),
    ("po_tracking_mtd", "in_transit_from_mtd", 2),
    ("po_shipment_mtd", "in_transit_from_lm_shipment", 3),
    ("po_shipment_all", "in_transit_from_lm_shipment_all", 4),
    ("po_tracking_all", "in_transit_from_lm_tracking_all", 5),
)


class SchemaMismatch(ValueError):
    pass


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or has another type.

    Integer widths may differ (int read as bigint) and a timestamp may be
    stored with or without a zone; everything else must match.
    """
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        t = have.get(f.name)
        if t is None:
            problems.append(f"missing column {f.name}")
        elif not _compatible(t, f.dataType):
            problems.append(f"{f.name} is {t.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    ints = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    if isinstance(declared, T.LongType) and isinstance(found, ints):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(found, (T.FloatType, *ints)):
        return True
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, stamps) and isinstance(found, stamps)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


# Per-process memo of checked file schemas, keyed by path and modification
# time, so repeated reads of an unchanged input skip schema inference.
_CHECKED: dict[tuple[str, int], T.StructType] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(p).getModificationTime())


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input with its declared schema, after checking the file's.

    The file schema is inferred and checked once per path and modification
    time; later reads pass that schema to the reader, which then needs no
    footer reads at planning time.
    """
    path = table_path(base, name)
    declared = SCHEMAS[name]
    key = (path, _modified(spark, path))
    found = _CHECKED.get(key)
    if found is None:
        found = spark.read.parquet(path).schema
        check_schema(name, found, declared)
        _CHECKED[key] = found
    df = spark.read.schema(found).parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class Inputs:
    """Lazily read input tables of one location; each is read at most once."""

    spark: SparkSession
    base: str

    def __post_init__(self):
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def replacing(self, **tables: DataFrame) -> Inputs:
        """The same inputs with some tables replaced by others of their schema."""
        other = Inputs(self.spark, self.base)
        other._cache.update(self._cache | tables)
        return other

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def feeds(self) -> list[tuple[DataFrame, str, int, str]]:
        return [(self.table(n), tag, prio, n) for n, tag, prio in FEEDS]


def load_inputs(spark: SparkSession, base: str) -> Inputs:
    return Inputs(spark, base)
