"""Till requests arriving as JSON lines.

Each text line holds one request object with the ``sale_requests`` columns
(``items`` as an array of objects, timestamps ISO-8601 UTC with
microseconds, decimals as JSON numbers).  Lines are parsed with the declared
schema, never inferred.  A line that is not valid JSON, or whose values do
not fit the schema, goes with its raw text to a quarantine and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hearthbook.sources.tables import SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"


def request_schema(kind: str = "sale_requests") -> StructType:
    return StructType(SCHEMAS[kind].fields + [StructField(CORRUPT, StringType(), True)])


def parse_json_lines(lines: DataFrame, kind: str = "sale_requests"):
    """Parse a ``value`` text column; return (requests, quarantine(raw))."""
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "timestampFormat": TIMESTAMP_FORMAT}
    parsed = lines.select(F.col("value").alias("raw"),
                          F.from_json("value", request_schema(kind), opts).alias("r"))
    bad = parsed.filter(F.col("r").isNull() | F.col(f"r.{CORRUPT}").isNotNull())
    good = parsed.filter(F.col("r").isNotNull() & F.col(f"r.{CORRUPT}").isNull())
    requests = good.select(*[F.col(f"r.{f.name}").alias(f.name) for f in SCHEMAS[kind].fields])
    return requests, bad.select("raw")


def read_sale_request_json(spark: SparkSession, path: str):
    """Read JSON-lines till requests; return (requests, quarantine(raw))."""
    return parse_json_lines(spark.read.text(path), "sale_requests")


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per line item with its 1-based position; NULL or empty items give none."""
    e = requests.select("seq", F.posexplode("items").alias("pos", "x"))
    return e.select("seq", (F.col("pos") + 1).cast(IntegerType()).alias("line_no"),
                    F.col("x.product_id").alias("product_id"),
                    F.col("x.description").alias("description"),
                    F.col("x.quantity").alias("quantity"),
                    F.col("x.unit_price").alias("unit_price"))


def request_headers(requests: DataFrame) -> DataFrame:
    return requests.drop("items")


def write_requests_json(requests: DataFrame, path: str) -> None:
    """Write requests as JSON lines in the format ``read_sale_request_json`` reads."""
    requests.write.option("timestampFormat", TIMESTAMP_FORMAT) \
        .option("ignoreNullFields", "false").json(path)
