"""Reading the zone seed from the lines of its CSV file."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import MONEY

SEED_COLUMNS = ["locationid", "borough", "zone", "service_zone"]


def zone_seed(lines: DataFrame) -> DataFrame:
    """The seed's rows, one per non-empty line after the header, whose names bind the fields.

    ``locationid`` is a decimal; texts stay as written (``NA`` is a text), and an empty field
    is NULL. Repeated lines give repeated rows. Without any line there are no rows.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    header = lines.select("line_no", text.alias("line")).orderBy("line_no").first()
    names = ([n.strip().lower() for n in next(csv.reader([header.line]))] if header
             else SEED_COLUMNS)
    first = header.line_no if header else 0
    schema = ", ".join(f"f{i} string" for i in range(len(names)))
    fields = F.from_csv(text, schema, {"quote": '"', "escape": '"'})

    def field(name: str):
        value = F.col(f"fields.f{names.index(name)}")
        return F.when(value != "", value)

    return (lines.where((F.col("line_no") > first) & (text != ""))
            .select(fields.alias("fields"))
            .select(field("locationid").cast(MONEY).alias("locationid"),
                    *[field(c).alias(c) for c in SEED_COLUMNS[1:]]))
