"""Reading landed CSV files and converting them to Parquet.

``read_trip_csv`` reads plain or gzip CSV files with a header under a declared schema
(``enforceSchema`` off, so a reordered header binds by name and a wrong one fails),
with empty fields and ``NA`` read as NULL. Whole numbers may be written as ``1.0``, and text
that does not parse is kept beside the row. gzip files cannot be split, so a job should
read many months at once to keep every core busy. ``csv_to_parquet`` rewrites the
rows as Snappy Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from .csv_lines import YELLOW_CSV_COLUMNS, parse_value
from .lake import RAW_TYPES

BAD_RECORD = "_bad_record"


def schema_for(columns) -> StructType:
    """A nullable schema from (name, type) pairs."""
    from pyspark.sql.types import _parse_datatype_string
    return StructType([StructField(n, _parse_datatype_string(t), True) for n, t in columns])


def service_schema(service: str) -> StructType:
    """The declared raw schema of one service's CSV files."""
    return schema_for(YELLOW_CSV_COLUMNS if service == "yellow" else RAW_TYPES[service])


def typed(text: Column, data_type: DataType) -> Column:
    """A field's text as a value of its type; NULL when it does not parse."""
    name = data_type.simpleString()
    shape = {"tinyint": "bigint", "smallint": "bigint", "int": "bigint", "float": "double"}
    return parse_value(text, shape.get(name, name)).try_cast(data_type)


def read_trip_csv(spark: SparkSession, paths, schema: StructType | None = None,
                  null_value: str = "NA") -> DataFrame:
    """Rows of CSV files with a header, typed by ``schema`` (inferred when None),
    with the file each row came from.

    With a schema, ``unparsed`` maps the columns whose text does not parse to that text,
    and ``BAD_RECORD`` to the whole record when it has too few or too many fields. It is
    NULL for a row that parses.
    """
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("nullValue", null_value).option("emptyValue", None))
    source = F.col("_metadata.file_name").alias("source_file")
    if schema is None:
        return (reader.option("inferSchema", True).option("preferDate", False)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(paths).select("*", source))
    texts = StructType([StructField(f.name, StringType()) for f in schema]
                       + [StructField(BAD_RECORD, StringType())])
    rows = (reader.schema(texts).option("enforceSchema", False)
            .option("columnNameOfCorruptRecord", BAD_RECORD).csv(paths))
    values = {f.name: typed(F.col(f.name), f.dataType) for f in schema}
    lost = [F.when((F.col(n) != "") & v.isNull(),
                   F.struct(F.lit(n).alias("column_name"), F.col(n).alias("text")))
            for n, v in [*values.items(), (BAD_RECORD, F.lit(None))]]
    found = F.map_from_entries(F.filter(F.array(*lost), lambda x: x.isNotNull()))
    return rows.select(*[v.alias(n) for n, v in values.items()], source,
                       F.when(F.size(found) > 0, found).alias("unparsed"))


def unparsed_counts(df: DataFrame) -> DataFrame:
    """Per column with texts that did not parse: how many, and the least of them."""
    return (df.select(F.explode("unparsed").alias("column_name", "text"))
            .groupBy("column_name").agg(F.count("*").alias("fields"), F.min("text").alias("example")))


def record_counts(df: DataFrame) -> DataFrame:
    """Records per source file, as parsed (quoted newlines and a missing final newline
    are counted correctly, unlike counting lines)."""
    return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def csv_to_parquet(spark: SparkSession, paths, out_path: str,
                   schema: StructType | None = None) -> str:
    """Convert CSV files to Snappy Parquet, keeping every row and column.

    With a schema, the column ``unparsed`` keeps what does not parse; ``unparsed_counts``
    sums it up.
    """
    df = read_trip_csv(spark, paths, schema).drop("source_file")
    df.write.mode("overwrite").option("compression", "snappy").parquet(out_path)
    return out_path
