"""Read and write raw extract files, which may contain malformed lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stipend.functions.evaluation import with_pushdown_barrier
from stipend.schema import MAX_LENGTH, STAGING
from stipend.sources.folder import Folder

# Encodings in which a line break is a single byte, which keeps files splittable.
ENCODINGS = ("UTF-8", "ISO-8859-1")

# The only non-data files in an extract folder: success markers and checksums.
MARKER_FILE_PATTERN = re.compile(r".*/(_SUCCESS|\.[^/]+\.crc)", re.DOTALL)

FILE_PARTITION_PREFIX = "file_name="


def read_extract_files(
    spark: SparkSession,
    folder: str,
    *,
    delimiter: str = ";",
    encoding: str = "UTF-8",
    header: Sequence[str] = (),
) -> DataFrame:
    """Recursively read all files in `folder` and split their lines into fields with `parse_lines`.

    `file_name` is the path relative to `folder`, or `<name>` for part files in a subfolder
    `file_name=<name>`. Spark skips files whose names start with `_` or `.`, so any such file that
    does not match `MARKER_FILE_PATTERN` raises `ValueError`.
    """
    source_folder = _require_fully_readable(spark, folder)
    lines = spark.read.text(folder, recursiveFileLookup=True)
    return parse_lines(_decode_lines(lines, source_folder, encoding), delimiter, header)


def stream_extract_files(
    spark: SparkSession,
    inbox: str,
    *,
    delimiter: str = ";",
    encoding: str = "UTF-8",
    header: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Stream the files that arrive in `inbox`, parsing them like `read_extract_files`.

    Hidden files are checked for on each start. Such a file is read once it has been renamed.
    """
    source_folder = _require_fully_readable(spark, inbox)
    lines = spark.readStream.options(**options).text(inbox, recursiveFileLookup=True)
    return parse_lines(_decode_lines(lines, source_folder, encoding), delimiter, header)


def read_staging(
    spark: SparkSession, path: str, format: str = "csv", **options
) -> DataFrame:
    """Read a raw extract in any Spark-supported format, with the nine staging string columns.

    Delimited text is always read by `read_extract_files`, with `options` forwarded to it.
    """
    if format.lower() in ("csv", "text"):
        return read_extract_files(spark, path, **options)
    return spark.read.schema(STAGING).format(format).options(**options).load(path)


def parse_lines(
    lines: DataFrame, delimiter: str = ";", header: Sequence[str] = ()
) -> DataFrame:
    """Parse (`file_name`, `line_text`) into `file_name`, the nine staging columns and `bad_line`.

    A well-formed line has nine fields, each either double-quoted (with inner quotes doubled) or
    free of quotes and delimiters; empty fields become null. A malformed line yields nine nulls
    and its text in `bad_line`. Empty lines and header lines (the staging column names or the
    publisher's own `header`) are dropped wherever they appear.

    Spark's CSV parser is unsuitable because it silently repairs an unterminated quote and would
    accept `"1294,` as an amount. A single regex pass validates the line and extracts its fields.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"not a usable delimiter: {delimiter!r}")
    if header and len(header) != len(STAGING):
        raise ValueError(f"a header has {len(STAGING)} names, not {len(header)}")
    separator = rf"\x{{{ord(delimiter):x}}}"
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field_pattern = rf'(?:"([^"]*+(?:""[^"]*+)*+)"|([^"{separator}]*+))'
    record_pattern = rf"\A{separator.join([field_pattern] * len(STAGING))}\z"
    # Lines never contain a newline, so it is a safe separator for the unquoted fields.
    replacement = "\n".join(f"${2 * i + 1}${2 * i + 2}" for i in range(len(STAGING)))
    line = F.col("line_text")
    unquoted = F.col("unquoted")
    parsed = F.replace(
        F.regexp_replace(line, record_pattern, replacement), F.lit('""'), F.lit('"')
    )
    is_well_formed = unquoted.contains("\n") & F.is_valid_utf8(line)
    fields = [
        F.nullif(F.get("fields", i), F.lit("")).alias(name)
        for i, name in enumerate(STAGING.names)
    ]
    return (
        lines.select("file_name", line, with_pushdown_barrier(unquoted=parsed))
        .filter(~unquoted.isin("", "\n".join(STAGING.names), "\n".join(header)))
        .withColumn("fields", F.when(is_well_formed, F.split(unquoted, "\n")))
        .withColumn("bad_line", F.when(F.isnull("fields"), F.make_valid_utf8(line)))
        .select("file_name", *fields, "bad_line")
    )


def write_extract_files(payments: DataFrame, folder: str) -> None:
    """Write typed rows with the staging columns to a new folder, in the publisher's format.

    Files have a header and are partitioned by payroll month as `month=<first day>`. Every field is
    quoted, amounts use a decimal comma, nulls become empty fields and line breaks become spaces.
    """
    string_columns = {name: F.col(name).cast("string") for name in STAGING.names}
    string_columns["amount"] = F.replace(
        string_columns["amount"], F.lit("."), F.lit(",")
    )
    for name in MAX_LENGTH:
        string_columns[name] = F.regexp_replace(
            F.coalesce(name, F.lit("")), r"[\r\n]", " "
        )
    month = F.trunc("payroll_month", "month").alias("month")
    lines = payments.select(
        month, *(column.alias(name) for name, column in string_columns.items())
    )
    lines.write.partitionBy("month").csv(
        folder,
        sep=";",
        header=True,
        quoteAll=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _require_fully_readable(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    for hidden_path in folder.hidden():
        if not MARKER_FILE_PATTERN.fullmatch(hidden_path):
            raise ValueError(f"Spark would skip {hidden_path}; rename or remove it")
    return folder


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def _decode_lines(lines: DataFrame, source_folder: Folder, encoding: str) -> DataFrame:
    encoding = encoding.upper()
    if encoding not in ENCODINGS:
        raise ValueError(
            f"encoding must be one of {', '.join(ENCODINGS)}, not {encoding}"
        )
    raw = F.col("value")
    url = F.col("_metadata.file_path")
    root = f"{source_folder.encoded_path}/"
    text = raw if encoding == "UTF-8" else F.decode(raw.cast("binary"), encoding)
    relative_path = F.when(url.contains(root), F.substring_index(url, root, -1))
    path = F.col("path")
    partition_value = F.substr(
        F.substring_index(path, "/", 1), F.lit(len(FILE_PARTITION_PREFIX) + 1)
    )
    name = F.when(
        path.startswith(FILE_PARTITION_PREFIX), _percent_decode(partition_value)
    ).otherwise(path)
    return (
        lines.select(
            text.alias("line_text"),
            F.coalesce(relative_path, "_metadata.file_name").alias("path"),
        )
        .withColumn("path", _percent_decode(path))
        .select(name.alias("file_name"), "line_text")
    )
