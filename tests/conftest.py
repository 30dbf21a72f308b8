import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["distributors", "products", "sku_policy", "sell_through", "stock", "targets", "launch_quota",
          "po_in_transit", "po_tracking_mtd", "po_shipment_mtd", "po_shipment_all", "po_tracking_all"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="replenix-test-")
    s = (SparkSession.builder.master("local[4]").appName("replenix-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con
