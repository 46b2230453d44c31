"""Codes in arrival records that the dimensions of the arrivals star don't know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.plans.arrivals import country_dimension_from, mode_dimension, port_dimension_from, visa_dimension
from starlathe.sources.tables import Tables


def arrivals_unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(column_name, code, arrivals)``: each code of port, residence, travel mode and visa that its
    dimension lacks, with the number of distinct arrivals that carry it."""
    t = Tables(spark, tables_dir)
    known = {
        "i94port": port_dimension_from(t("port_lines")), "i94res": country_dimension_from(t("country_lines")),
        "i94mode": mode_dimension(spark), "i94visa": visa_dimension(spark),
    }
    codes = F.array(*(
        F.struct(F.lit(c).alias("column_name"), (F.col(c) if c == "i94port" else F.col(c).cast("int").cast("string")).alias("code"))
        for c in known
    ))
    used = t("raw_arrivals").select("cicid", F.inline(codes)).where("code is not null")
    counted = used.groupBy("column_name", "code").agg(F.countDistinct("cicid").alias("arrivals"))
    listed = None
    for name, dimension in known.items():
        ids = dimension.select(F.lit(name).alias("column_name"), F.col(dimension.columns[0]).cast("string").alias("code"))
        listed = ids if listed is None else listed.union(ids)
    return counted.join(listed, ["column_name", "code"], "left_anti")
