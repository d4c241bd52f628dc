"""CSV export files held as a table of physical lines, parsed into sale records.

An export file arrives as rows ``(file_name, file_order, line_no, line)``.
Joining a file's lines in ``line_no`` order by newlines gives a headed CSV
file: comma separated, double quotes around fields that may hold commas,
newlines and doubled quotes (read as one quote). Quotes may also open and close
in the middle of a field; only the quotes go then. An unquoted empty field is
NULL, a quoted empty field is ''. Everything else stays as written.

Parsing stays distributed even when one file holds a large share of all
lines:

* A line starts a record exactly when the number of quote characters before
  it in its file is even. That parity, and the running count of record
  starts, are prefix sums along ``line_no``; they are computed in two levels
  (within fixed-size line blocks, then across the few blocks of a file), so
  no task ever holds a whole file.
* A record that starts on a line with an even quote count ends on that
  line; only the lines of records spanning several lines are shuffled to be
  stitched together, one small group per record.
* Fields are split by one linear regular expression on the JVM side.

A file with any record whose field count is not 50, or that ends inside a
quoted field, is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.schema import RECORD_FIELDS

# Lines per block of the two-level prefix sums.
LINES_PER_BLOCK = 1 << 16

# One field, from the beginning of the record or right after a separator: plain
# text and quoted sections in any order. A doubled quote inside a section reads
# as the end of one section and the start of the next. All parts are possessive,
# so the match needs no stack however many quotes a field holds.
FIELD_PATTERN = r'(?<=^|,)([^,"]*+(?:"[^"]*+"[^,"]*+)*+)'
# A quoted section and, if another one follows at once, the quote they stand for.
QUOTED_SECTION = r'"([^"]*+)"(?=("?))'
# A quoted section that may reach past the end of its line.
OPEN_SECTION = r'"[^"]*+(?:"|\z)'

RECORD_COLUMNS = ("file_name", "file_order", "record_no", "field_count", "unclosed", "fields")


def _quote_parity(line: Column) -> Column:
    """Number of double-quote characters in ``line``, modulo 2."""
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2).cast("int")


def _number_lines(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Each line after the header with its 1-based record position in its file.

    Adds ``record_no``, ``single`` (the line holds a whole record), ``inside``
    (the line starts inside quotes) and ``open`` (the line belongs to the record
    inside whose quotes the file ends). The first line is the header whatever it
    says; an empty last line outside quotes only ends the file and is left out.
    """
    marked = lines.where("line_no > 1").select(
        "file_name", "file_order", "line_no", "line",
        F.floor((F.col("line_no") - 1) / F.lit(lines_per_block)).cast("bigint").alias("block"),
        _quote_parity(F.col("line")).alias("q"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    # Quote parity before each line, counted from the start of its block.
    marked = marked.withColumn("excl", F.coalesce(F.sum("q").over(before), F.lit(0)) % 2)
    # Running counts of lines whose in-block parity is even / odd, so the
    # record count is known once the block's incoming parity is.
    marked = marked.withColumn(
        "c_even", F.sum((F.col("excl") == 0).cast("int")).over(in_block)
    ).withColumn("c_all", F.row_number().over(in_block))

    blocks = marked.groupBy("file_name", "block").agg(
        (F.sum("q") % 2).alias("bq"),
        F.sum((F.col("excl") == 0).cast("bigint")).alias("n_even"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("last"),
    )
    across = Window.partitionBy("file_name").orderBy("block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    blocks = blocks.withColumn("in_par", F.coalesce(F.sum("bq").over(earlier), F.lit(0)) % 2)
    blocks = blocks.withColumn(
        "starts",
        F.when(F.col("in_par") == 0, F.col("n_even")).otherwise(F.col("n_lines") - F.col("n_even")),
    )
    blocks = blocks.select(
        "file_name", "block", "in_par",
        F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("in_starts"),
        (F.sum("bq").over(whole) % 2 == 1).alias("unclosed"),
        F.sum("starts").over(whole).alias("last_record"),
        F.max("last").over(whole).alias("last_line"),
    )

    joined = marked.join(blocks, ["file_name", "block"])
    is_start = ((F.col("in_par") + F.col("excl")) % 2) == 0
    starts_so_far = F.when(F.col("in_par") == 0, F.col("c_even")).otherwise(
        F.col("c_all") - F.col("c_even")
    )
    record = F.col("in_starts") + starts_so_far
    ends_file = is_start & (F.col("line") == "") & (F.col("line_no") == F.col("last_line"))
    return joined.where(~ends_file).select(
        "file_name", "file_order", "line_no", "line",
        record.alias("record_no"),
        (F.col("unclosed") & (record == F.col("last_record"))).alias("open"),
        (is_start & (F.col("q") == 0)).alias("single"),
        (~is_start).alias("inside"),
    )


def _separators(line: Column, inside: Column) -> Column:
    """Number of commas outside quotes in a line that starts inside quotes or not."""
    outside = F.regexp_replace(F.concat(F.when(inside, '"').otherwise(""), line), OPEN_SECTION, "")
    return F.length(outside) - F.length(F.regexp_replace(outside, ",", ""))


def _fields(text: Column) -> Column:
    """The record's fields in order: quotes removed, '""' read as '"', unquoted empty as NULL."""
    tokens = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)
    return F.transform(
        tokens,
        lambda t: F.when(t == "", F.lit(None).cast("string"))
        .when(t.contains('"'), F.regexp_replace(t, QUOTED_SECTION, "$1$2"))
        .otherwise(t),
    )


def parse_records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Every record of every file, header left out, with its field count and fields.

    Output columns: file_name, file_order, record_no (1-based within its file),
    field_count, unclosed (the file ends inside this record's quotes) and fields
    (array of strings). Identical records stay separate rows. An unclosed record
    may reach over the rest of its file, so its lines are never gathered: its
    fields are counted line by line and left NULL.
    """
    numbered = _number_lines(lines, lines_per_block)
    key = ["file_name", "file_order", "record_no"]
    unclosed = numbered.where("open").groupBy(*key).agg(
        (F.sum(_separators(F.col("line"), F.col("inside"))) + 1).cast("int").alias("field_count")
    )
    numbered = numbered.where(~F.col("open"))
    single = numbered.where("single").select(*key, F.col("line").alias("text"))
    stitched = (
        numbered.where(~F.col("single"))
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
        .select(*key, F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"))
    )
    fields = _fields(F.col("text"))
    closed = single.unionByName(stitched).select(
        *key, F.size(fields).alias("field_count"), F.lit(False).alias("unclosed"), fields.alias("fields")
    )
    return closed.unionByName(
        unclosed.select(*key, "field_count", F.lit(True).alias("unclosed"), F.lit(None).cast("array<string>").alias("fields"))
    )


def malformed() -> Column:
    """Whether a record has another number of fields than a sale record or never closes its quotes."""
    return F.col("unclosed") | (F.col("field_count") != len(RECORD_FIELDS))


def file_status(records: DataFrame) -> DataFrame:
    """One row per file: name, load order, record count and count of malformed records.

    A partial aggregate per task first, so a file holding most records costs
    one row per task before the shuffle.
    """
    bad = malformed().cast("bigint")
    return records.groupBy("file_name", "file_order").agg(
        F.count(F.lit(1)).alias("records"), F.sum(bad).alias("bad_records")
    )


def well_formed(records: DataFrame) -> DataFrame:
    """Records of files without any malformed record (the others are rejected whole)."""
    rejected = file_status(records).where(F.col("bad_records") > 0).select("file_name")
    return records.join(rejected, "file_name", "left_anti")


def rejected_files(records: DataFrame) -> DataFrame:
    """Files with a malformed record: file_name, and the first one's record_no and field_count."""
    return (
        records.where(malformed())
        .groupBy("file_name")
        .agg(F.min(F.struct("record_no", "field_count")).alias("_first"))
        .select("file_name", "_first.record_no", "_first.field_count")
    )


def bind_fields(records: DataFrame) -> DataFrame:
    """file_name, record_no and the 50 landing text fields bound by position."""
    return records.select(
        "file_name", "record_no",
        *[F.col("fields")[i].alias(name) for i, name in enumerate(RECORD_FIELDS)],
    )


def ingest_csv(lines: DataFrame) -> DataFrame:
    """Records of the well-formed files: file_name, record_no, then the 50 fields."""
    return bind_fields(well_formed(parse_records(lines)))


def file_orders(lines: DataFrame) -> DataFrame:
    """Each file's name and load order, one row per file."""
    return lines.groupBy("file_name").agg(F.min("file_order").alias("file_order"))


def file_offsets(files: DataFrame, start: int = 0) -> DataFrame:
    """Per file, the number of records in all files loaded before it (plus ``start``).

    ``files`` holds one row per file: file_name, file_order and records.
    """
    order = Window.orderBy("file_order", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(
        "file_name",
        (F.coalesce(F.sum("records").over(order), F.lit(0)) + F.lit(start)).cast("bigint").alias("offset"),
    )


def number_records(records: DataFrame, orders: DataFrame, start: int = 0) -> DataFrame:
    """raw_id = record_no + records of all earlier files (+ ``start``), then the 50 fields.

    ``records`` holds file_name, record_no and the 50 fields; ``orders`` maps
    file_name to its load order. The ids run densely from ``start + 1`` in
    load order, then record order within each file.
    """
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    offsets = file_offsets(counts.join(orders, "file_name"), start)
    return records.join(offsets, "file_name").select(
        (F.col("offset") + F.col("record_no")).cast("bigint").alias("raw_id"), *RECORD_FIELDS
    )
