"""Reading delivered CSV files as numbered lines of text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodflow.session import fresh_path

CSV = {"quote": '"', "escape": '"'}


def _is_odd(text: Column) -> Column:
    """1 if the text has an odd number of quotes, so that it opens or closes a field; else 0."""
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2


def _placed(frame: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns with the file of each row, the piece of it that one task reads, and a number that rises within the piece."""
    return frame.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("position"),
        *columns,
    )


def _written(frame: DataFrame) -> DataFrame:
    """The frame from a copy in the shared folder, so that places stay the same however often it is read."""
    path = fresh_path(frame.sparkSession, "csv")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _in_earlier_pieces(number: Column) -> Column:
    earlier = Window.partitionBy("source_file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(number).over(earlier), F.lit(0))


def joined_records(lines: DataFrame) -> DataFrame:
    """``source_file``, ``line_no`` and ``record`` from lines of text, where a record may run over several lines.

    ``lines`` has ``source_file``, ``piece``, ``position`` and ``value``. A line is inside a quoted field if an odd number of
    quotes comes before it in its file. Each piece counts its own quotes, and its records for both
    cases, that it starts inside a field and that it doesn't; the counts of the pieces before it
    then tell which case holds. Only records of several lines are put together by a shuffle.
    """
    so_far = Window.partitionBy("source_file", "piece").orderBy("position")
    before = F.coalesce(F.sum(_is_odd(F.col("value"))).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    starts = lambda inside: F.count_if((F.col("inside") == inside) & F.col("filled")).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("inside", before).withColumn("filled", F.col("value").rlike(r"[^\x00-\x20]"))
    lines = _written(lines.withColumn("records", F.array(starts(0), starts(1))))

    pieces = lines.groupBy("source_file", "piece").agg(
        F.sum(_is_odd(F.col("value"))).alias("quotes"),
        F.max(F.get("records", F.lit(0))).alias("if_outside"),
        F.max(F.get("records", F.lit(1))).alias("if_inside"),
    )
    pieces = pieces.withColumn("starts_inside", (_in_earlier_pieces(F.col("quotes")) % 2).cast("int"))
    records = F.when(F.col("starts_inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    pieces = pieces.select("source_file", "piece", "starts_inside", _in_earlier_pieces(records).alias("records_before"))

    lines = lines.join(F.broadcast(pieces), ["source_file", "piece"])
    lines = lines.withColumn("line_no", F.col("records_before") + F.get("records", "starts_inside"))
    inside = F.col("inside") != F.col("starts_inside")
    whole = ~inside & (_is_odd(F.col("value")) == 0)
    parts = lines.where(~whole).groupBy("source_file", "line_no").agg(F.array_sort(F.collect_list(F.struct("piece", "position", "value"))).alias("parts"))
    return (
        lines.where(whole & F.col("filled"))
        .select("source_file", "line_no", F.col("value").alias("record"))
        .unionByName(parts.select("source_file", "line_no", F.array_join("parts.value", "\n").alias("record")))
    )


def read_csv_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The records of a CSV file, or of a folder of them, as text with ``source_file`` and ``line_no``.

    Every file starts with a header that names the columns, in any letter case and in the
    same order in all files; the header is line 1 and each record one line, even if its text has line
    breaks. Fields are quoted where needed, with quotes inside doubled. Blank lines between records don't count.

    Files are read in parallel pieces, also where records run over several lines; such files
    end their lines with a line feed, with or without a carriage return. A quote that is never
    closed makes the rest of its file one record.
    """
    if not spark.read.text(path).where(_is_odd(F.col("value")) == 1).isEmpty():
        header = spark.read.csv(path, header=True, multiLine=True, **CSV).columns
        fields = T.StructType([T.StructField(name, T.StringType()) for name in header])
        records = joined_records(_placed(spark.read.text(path, lineSep="\n"), "value")).where("line_no > 1")
        record = F.regexp_replace("record", r"\r\z", "")
        fields = F.from_csv(record, fields.toDDL(), {**CSV, "multiLine": "true", "lineSep": "\n"})
        return records.select("source_file", "line_no", fields.alias("fields")).select("source_file", "line_no", *[f"fields.{c}" for c in columns])

    # Lines are numbered per piece, and each piece goes on where the one before it ended.
    records = _written(_placed(spark.read.csv(path, header=True, **CSV), *columns))
    pieces = records.groupBy("source_file", "piece").agg(F.min("position").alias("first"), F.count("*").alias("lines"))
    pieces = pieces.select("source_file", "piece", (_in_earlier_pieces(F.col("lines")) - F.col("first") + 2).alias("shift"))
    return records.join(F.broadcast(pieces), ["source_file", "piece"]).select("source_file", (F.col("position") + F.col("shift")).alias("line_no"), *columns)
