"""Unquoted dump files in which line breaks inside texts split records over several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.stages import materialize


def rejoin_broken_records(spark: SparkSession, path: str, schema: T.StructType, folder: str, sep: str = "\t") -> DataFrame:
    """Read separated text without header or quotes, whose records may run over several lines.

    A record ends with the line that completes its separators, so the number of separators before a line
    tells which record it belongs to. They are counted per block of a file first, which lets many tasks share
    a large file. Lines end at line feeds only. Empty fields and
    unreadable numbers become NULL. What follows the last whole
    record of a file is left out; a record with too many separators stops the job, as all later ones would be
    in doubt. `folder` must not exist yet: the lines are written there, so that blocks stay as they were read.
    """
    per_record = len(schema.fields) - 1
    block = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    found = (F.length("value") - F.length(F.replace("value", F.lit(sep), F.lit("")))).cast("long")
    lines = spark.read.text(path, lineSep="\n").select(*block, F.monotonically_increasing_id().alias("line"), "value", found.alias("seps"))
    lines = materialize(lines, folder)

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    blocks = lines.groupBy("file", "block").agg(F.sum("seps").alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    above = F.sum("seps").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    placed = lines.join(blocks, ["file", "block"]).withColumn("before", F.col("offset") + F.coalesce(above, F.lit(0)))
    placed = placed.withColumn("record", F.floor(F.col("before") / per_record))
    # Most records are one line and need no joining: all separators are there, and the line above is another record's.
    alone = (F.col("before") % per_record == 0) & (F.col("seps") == per_record) & (F.lag("record").over(in_block) < F.col("record"))
    placed = placed.withColumn("alone", F.coalesce(alone, F.lit(False)))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    broken = placed.where("not alone").groupBy("file", "record").agg(parts.alias("parts"))
    broken = broken.select(F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("value"))
    joined = placed.where("alone").select("value").union(broken)

    fields = F.split("value", f"\\Q{sep}\\E", -1)
    n = F.size("fields")
    checked = F.when(n > per_record + 1, F.raise_error(F.lit("a record has too many separators"))).otherwise(F.col("fields"))
    rows = joined.select(fields.alias("fields")).where(n > per_record).select(checked.alias("fields"))
    typed = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return rows.select(*typed)
