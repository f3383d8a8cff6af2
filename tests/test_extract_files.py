"""Tests for reading extract files. All data, including malformed lines, is synthetic."""

import gzip
from random import Random

import pytest

from stipend.plans import exports
from stipend.schema import STAGING
from stipend.sources.extract_files import (
    parse_lines,
    read_extract_files,
    read_staging,
    stream_extract_files,
)
from tests.support import (
    assert_rows,
    make_df,
    collect_in_order,
    month,
    make_payment,
    rows,
    make_staging_row,
    make_warehouse,
)

HEADER = ";".join(STAGING.names)
LINE = "2024-01-01;2024-01-01;MG;10;ALFA;;1;P1;600,00"
NULL_FIELDS = (None,) * 9


def reference_split_line(line: str) -> tuple | None:
    """Parse a line character by character and return its nine fields, or None if malformed."""
    tokens, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == ";" and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    fields = []
    for token in tokens:
        field = token[1:-1].replace('""', '"') if '"' in token else token
        if '"' in token and token != '"' + field.replace('"', '""') + '"':
            return None
        fields.append(field or None)
    return tuple(fields) if len(fields) == 9 else None


def test_parse_lines_matches_reference_parser(spark):
    rng = Random(5)
    alphabet = '""";; \t\\#,\'aé\0\x85\u2028\ufeff\U0001d400'

    def random_field():
        text = "".join(rng.choices(alphabet, k=rng.randrange(5)))
        quoted = '"' + text.replace('"', '""') + '"'
        unquoted = text.replace('"', "").replace(";", "")
        return rng.choice([quoted] * 9 + [unquoted] * 9 + [text])

    lines = [";".join(random_field() for _ in range(9)) for _ in range(4000)]
    lines_df = make_df(spark, "extract_lines", [("f", 1, line) for line in lines])
    expected = [
        (
            ("f", *fields, None)
            if (fields := reference_split_line(line))
            else ("f", *NULL_FIELDS, line)
        )
        for line in lines
    ]
    assert 200 < sum(row[-1] is not None for row in expected) < 2000
    assert_rows(collect_in_order(parse_lines(lines_df)), expected)


def test_long_field_is_not_truncated(spark):
    name = 'a""b' * 100_000
    lines_df = make_df(
        spark, "extract_lines", [("f", 1, LINE.replace("P1", f'"{name}"'))]
    )
    assert rows(parse_lines(lines_df), "person_name") == [('a"b' * 100_000,)]


def test_reads_files_with_mixed_formatting_and_compression(spark, tmp_path):
    truncated_line = LINE.replace("600,00", '"12')
    quoted_header = '"' + HEADER.replace(";", '";"') + '"'
    (tmp_path / "a b+c%.csv").write_bytes(f"\ufeff{HEADER}\r\n{LINE}\r\n\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{LINE}\n{quoted_header}\n".encode())
    )
    (tmp_path / "c.csv").write_text(truncated_line)
    assert rows(read_extract_files(spark, str(tmp_path))) == [
        ("a b+c%.csv", *make_staging_row(), None),
        ("b.csv.gz", *make_staging_row(), None),
        ("c.csv", *NULL_FIELDS, truncated_line),
    ]


def test_part_files_take_file_name_from_partition_directory(spark, tmp_path):
    (tmp_path / "file_name=007").mkdir()
    for part in ("one", "two"):
        (tmp_path / "file_name=007" / part).write_text(LINE)
    assert (
        rows(read_extract_files(spark, str(tmp_path)))
        == [("007", *make_staging_row(), None)] * 2
    )


def test_reads_files_recursively(spark, tmp_path):
    folder = tmp_path / "in box%"
    for name in ("a.csv", "feb/b.csv", "feb/deep/c.csv", "file_name=d%3A1/piece"):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(LINE)
    (folder / "feb" / "_SUCCESS").touch()
    expected = [("a.csv",), ("d:1",), ("feb/b.csv",), ("feb/deep/c.csv",)]
    assert rows(read_extract_files(spark, str(folder)), "file_name") == expected
    assert (
        rows(read_extract_files(spark, str(folder / "a.csv")), "file_name")
        == expected[:1]
    )
    writer = stream_extract_files(spark, str(folder)).writeStream.trigger(
        availableNow=True
    )
    writer.start(format="memory", queryName="streamed_lines").awaitTermination()
    assert rows(spark.table("streamed_lines"), "file_name") == expected


@pytest.mark.parametrize("read", [read_extract_files, stream_extract_files])
@pytest.mark.parametrize(
    "name", ["_late.csv", "feb/.late.csv", "_late/a.csv", "late._COPYING_"]
)
def test_raises_if_spark_would_skip_a_file(spark, tmp_path, read, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text(LINE)
    with pytest.raises(ValueError, match="would skip .*late"):
        read(spark, str(tmp_path))


def test_custom_header_is_skipped_only_when_configured(spark):
    header = "paid owed uf code town tax number name value".split()
    lines_df = make_df(
        spark,
        "extract_lines",
        [("f", 1, '"' + '";"'.join(header) + '"'), ("f", 2, HEADER)],
    )
    assert rows(parse_lines(lines_df)) == [("f", *header, None)]
    assert rows(parse_lines(lines_df, header=header)) == []


def test_read_staging_does_not_repair_malformed_csv_lines(spark, tmp_path):
    malformed_lines = [LINE.replace("600,00", '"12'), f"{LINE};tenth"]
    (tmp_path / "a.csv").write_text("\n".join(malformed_lines))
    assert rows(read_staging(spark, str(tmp_path)), "amount", "bad_line") == [
        (None, line) for line in malformed_lines
    ]


def test_export_quotes_all_fields_and_rerun_replaces_it(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        municipalities=[(10, ' A;"B"\\ ', "")],
        persons=[(1, "TWO\r\nLINES", None)],
        payments=[
            (1, *make_payment(1, 10, amount="-0.05", payroll=month(2).replace(day=9)))
        ],
    )
    folders = [
        exports.export_extract_files(warehouse, str(tmp_path / "out")) for _ in range(2)
    ]
    assert (
        folders[0]
        != folders[1]
        == exports.latest_export_path(spark, str(tmp_path / "out"))
    )
    line = '"2024-02-09";"2024-01-01";"";"10";" A;""B""\\ ";"";"1";"TWO  LINES";"-0,05"'
    assert rows(exports.read_exported_lines(spark, folders[1])) == [(month(2), line)]
    assert (
        collect_in_order(spark.read.text(folders[1]), "value")[0][0].replace('"', "")
        == HEADER
    )


def test_delimiter_and_encoding_are_configurable(spark, tmp_path):
    line = LINE.replace(";", "|").replace("ALFA", "SÃO;JOÃO")
    (tmp_path / "a.txt").write_bytes(line.encode("latin-1"))
    latin1_df = read_extract_files(
        spark, str(tmp_path), delimiter="|", encoding="iso-8859-1"
    )
    assert rows(latin1_df) == [
        ("a.txt", *make_staging_row(municipality_name="SÃO;JOÃO"), None)
    ]
    wrong_encoding_df = read_extract_files(spark, str(tmp_path), delimiter="|")
    assert rows(wrong_encoding_df) == [
        ("a.txt", *NULL_FIELDS, line.replace("Ã", "\ufffd"))
    ]


@pytest.mark.parametrize(
    "option",
    [
        {"delimiter": '"'},
        {"delimiter": ";;"},
        {"encoding": "UTF-16"},
        {"header": ["one"]},
    ],
)
def test_invalid_options_raise(spark, tmp_path, option):
    with pytest.raises(ValueError):
        read_extract_files(spark, str(tmp_path), **option)


@pytest.mark.parametrize("format", ["csv", "json", "parquet", "orc"])
def test_read_staging_returns_strings_for_all_formats(spark, tmp_path, format):
    row = make_staging_row(municipality_id="0042")
    path = str(tmp_path / "extract")
    make_df(spark, "staging_payments", [row]).write.save(path, format, sep=";")
    assert rows(read_staging(spark, path, format), *STAGING.names) == [row]
