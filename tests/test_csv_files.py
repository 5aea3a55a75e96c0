"""Tests for reading large CSV files, checked against Python's csv module at various split sizes."""

import csv as python_csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tablewright.errors import SchemaError
from tablewright.jobs.ingestion import load_csv_folders
from tablewright.session import session_settings
from tablewright.sources.csv import DEFAULT_CSV_FORMAT, CsvFormat
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.csv_records import stage_record_parts
from tests.support import bag

STRING_SCHEMA = "a STRING, b STRING, c STRING"


def use_split_size(spark, size):
    return session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size),
            "spark.sql.files.maxPartitionNum": "6",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    )


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes CSV files to a temporary directory and returns its path."""

    def write_files(*contents, encoding="utf-8"):
        (tmp_path / "files").mkdir(exist_ok=True)
        for index, content in enumerate(contents):
            (tmp_path / "files" / f"{index} é.csv").write_bytes(
                content.encode(encoding)
            )
        return str(tmp_path / "files")

    return write_files


@pytest.mark.parametrize("split_bytes", [23, 900, 1 << 20])
def test_records_match_python_csv_reader_for_any_split_size(spark, folder, split_bytes):
    rng = random.Random(split_bytes)

    def make_field():
        text = "".join(rng.choices([*'é,"\n \\', "\r\n"], k=rng.randrange(9)))
        # A quote inside an unquoted field is a literal, so simply counting quotes would misparse it.
        return rng.choice(['"' + text.replace('"', '""') + '"', '5" nail', "", "x"])

    def make_csv(header, line_terminator):
        records = [",".join(make_field() for _ in range(3)) for _ in range(80)]
        records.insert(40, '1,"' + "looks,like,a record\n\n" * 120 + '",2')
        return line_terminator.join([header, *records])

    contents = [
        make_csv('a,b,c,"unused\nname of\nsome lines"', "\n"),
        make_csv("C,b,a", "\r\n\r\n"),
    ]
    expected = [
        [
            {name.lower(): text for name, text in record.items()}[name] or None
            for name in "abc"
        ]
        for content in contents
        for record in python_csv.DictReader(io.StringIO(content, newline=""))
    ]
    with use_split_size(spark, split_bytes):
        df = CsvFiles(
            folder(*contents), STRING_SCHEMA, multiline=True, skip_blank_lines=True
        ).read(spark)
    assert bag(df) == bag(expected)


def test_only_split_boundary_fragments_are_shuffled(spark, folder):
    path = folder("a,b\n" + '1,"two\nlines"\n' * 1_000)
    with use_split_size(spark, 2_000):
        parts_df = stage_record_parts(
            spark, path, DEFAULT_CSV_FORMAT, multiline=True
        ).rows
    split_count, boundary_count = parts_df.selectExpr(
        "count(DISTINCT start)", "count_if(is_edge)"
    ).first()
    assert split_count >= 7 and boundary_count <= 2 * split_count


def test_large_file_is_parsed_in_parallel_regardless_of_size_estimates(spark, folder):
    path = folder("a,b,c\n" + '1,"two\nlines",3\n' * 1_000)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with use_split_size(spark, 2_000), session_settings(spark, no_broadcast_conf):
        df = CsvFiles(path, STRING_SCHEMA, multiline=True).read(spark)
        counts_by_partition = bag(df.selectExpr("*", "spark_partition_id()"))
    assert {row[:3] for row in counts_by_partition} == {("1", "two\nlines", "3")}
    assert (
        counts_by_partition.total() == 1_000 and max(counts_by_partition.values()) < 500
    )


def test_skips_blank_lines_before_header_but_not_inside_quotes(spark, folder):
    path = folder("\r\n" * 30 + 'a,b,c\n\n1,"x\n\r\n\ny",3\n\n')
    with use_split_size(spark, 16):
        df = CsvFiles(path, STRING_SCHEMA, multiline=True, skip_blank_lines=True).read(
            spark
        )
    assert bag(df) == bag([("1", "x\n\r\n\ny", "3")])


def test_supports_custom_encoding_line_terminator_and_escape(spark, folder):
    csv_format = CsvFormat(
        ";", "'", False, "\\", line_terminator="~", encoding="ISO-8859-1"
    )
    path = folder("a;b;c~'é~\\'~';\n;z~", encoding="latin-1")
    with use_split_size(spark, 3):
        df = CsvFiles(path, STRING_SCHEMA, csv_format, multiline=True).read(spark)
    assert bag(df) == bag([("é~'~", "\n", "z")])


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('a,b,c\n1,"open\n2,3\n', "still open at the end"),
        ('a,b,c\n1,"x\ny",3,4\n', "more fields"),
        ("a,b\n1,2\n", "the header lacks"),
        ('a,b,c\n1,"stray\n' + "2,3\n" * 99 + 'stray"\n', "max_record_bytes"),
    ],
)
def test_malformed_file_leaves_table_unchanged(
    spark, warehouse, frame, folder, content, complaint
):
    table = warehouse.table("loaded")
    table.replace(frame(STRING_SCHEMA, ("old", None, None)))
    source = CsvFiles(
        folder(content), STRING_SCHEMA, CsvFormat(max_record_bytes=300), multiline=True
    )
    with use_split_size(spark, 50), pytest.raises(
        (SchemaError, PySparkException), match=complaint
    ):
        source.load_into(table)
    assert bag(table.read()) == bag([("old", None, None)])


def test_schema_inference_is_lossless_and_uses_each_file_header(warehouse, folder):
    large_int, overflow_digits = 10**19, "9" * 40
    path = folder(
        f"Big;code;price;vast\n{large_int};12E3;1.50;{overflow_digits}1\n{large_int + 1};7e400;01.5;{overflow_digits}2\n",
        f"vast;price;Big;none\n0{overflow_digits}1.0;-.25;{large_int + 2}\n",
    )
    profile_df = load_csv_folders(warehouse, {"t": (path, CsvFormat(";"))})
    assert bag(profile_df.drop("folder", "row_count")) == bag(
        [
            ("Big", "number", 0, 3, 3e19),
            ("code", "text", 1, 2, 9.0),
            ("price", "number", 0, 2, 2.75),
            ("vast", "number", 0, 2, 1e41 * 3),
            ("none", "number", 3, 0, 0.0),
        ]
    )
    stored_rows = warehouse.read("t").orderBy("Big").select("Big", "price").collect()
    assert stored_rows[-1] == (large_int + 2, Decimal("-0.25"))


def test_reload_overwrites_rows_and_widens_types(warehouse, folder):
    table = warehouse.table("t")
    for price in ("1.5", "1234.125", "2.5", "123456.5", "7"):
        load_csv_folders(
            warehouse, {"t": (folder(f"price\n{price}\n"), DEFAULT_CSV_FORMAT)}
        )
        assert bag(table.read()) == bag([(Decimal(price),)])


def test_reload_preserves_compatible_column_types(warehouse, folder):
    table = warehouse.table("t")
    header = "code,n,share,ok\n"
    for line, expected in [
        ("A1,1,0.5,true\n", [("A1", 1, 0.5, True)]),
        ("007,,2,\n", [("007", None, 2.0, None)]),
        ("", []),
        ("true,3,,false\n", [("true", 3, None, False)]),
    ]:
        CsvFiles(folder(header + line)).load_into(table)
        assert [
            dtype for _, dtype in table.read().dtypes
        ] == "string bigint double boolean".split()
        assert bag(table.read()) == bag(expected)
    with pytest.raises(SchemaError, match="n from bigint to string"):
        CsvFiles(folder(header + "A1,many,0.5,true\n")).load_into(table)
    assert bag(table.read()) == bag(expected)
