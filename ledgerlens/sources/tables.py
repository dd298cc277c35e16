"""Declared schemas and readers for the source tables.

All timestamps are naive (no time zone), so they are read as TIMESTAMP_NTZ.
Money is decimal(12,4).  Readers never infer a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(12, 4)),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The eight columns of a line as the extract delivers it (ingested_at excluded).
SOURCE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                  "price", "customer_id", "country"]

CUSTOMER_ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country_key", T.LongType()),
    T.StructField("rfm_segment", T.StringType()),
    T.StructField("segment_updated_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("list_price", T.DecimalType(12, 4)),
])

COUNTRY_LIST_SCHEMA = T.StructType([
    T.StructField("country_key", T.LongType()),
    T.StructField("country_name", T.StringType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "customer_accounts": CUSTOMER_ACCOUNTS_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "country_list": COUNTRY_LIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the source tables from `data_dir/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_accounts")


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_list")


# Header names of the CSV export of the same extract, in file order, and the
# column each maps to once spaces are removed and the name is snake-cased.
CSV_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
              "Customer ID", "Country"]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip header names, drop inner spaces and snake-case them: 'Customer ID' -> 'customer_id'."""
    import re

    def snake(name: str) -> str:
        name = name.strip().replace(" ", "")
        if name.lower() == "customerid":
            return "customer_id"
        return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()

    return df.toDF(*[snake(c) for c in df.columns])


# Fields that stand for a missing value in the CSV files, besides empty ones.
NULL_WORDS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
              "NaN", "None", "n/a", "nan", "null"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with the columns and types of `schema`.

    Header names may hold spaces ('Customer ID').  Text comes back as written,
    with leading zeros, white space and line breaks; quotes inside a quoted
    field are doubled.  Empty fields and NULL_WORDS are null.  A value that
    does not fit its type, such as an unreadable date, stops the load.
    """
    text = normalize_column_names(
        spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("maxCharsPerColumn", -1)
        .option("mode", "FAILFAST").csv(path))

    def typed(field: T.StructField) -> Column:
        value = F.when(~F.col(field.name).isin("", *NULL_WORDS), F.col(field.name))
        if isinstance(field.dataType, T.StringType):
            return value.alias(field.name)
        parsed = value.try_cast(field.dataType)
        unreadable = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), value))
        return F.when(value.isNotNull() & parsed.isNull(), unreadable).otherwise(parsed).alias(field.name)

    return text.select(*map(typed, schema))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV form of the extract: the eight source columns of the invoice lines (see `read_csv`)."""
    return read_csv(spark, path, T.StructType([INVOICE_LINES_SCHEMA[c] for c in SOURCE_COLUMNS]))
