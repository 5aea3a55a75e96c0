import csv as python_csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id
from tablewright.errors import SchemaError
from tablewright.session import session_settings
from tablewright.sources import csv, loader
from tablewright.sources.csv import CsvFormat
from tablewright.sources.csv_files import scan_csv
from tablewright.sources.external import ExternalTable
from tests.support import at, bag, day, values


@pytest.fixture
def lines(frame):
    def make_lines_df(**files):
        numbered_lines = [
            (name, *line)
            for name, file_lines in files.items()
            for line in enumerate(file_lines, 1)
        ]
        return frame("file_name STRING, line_no INT, line_text STRING", *numbered_lines)

    return make_lines_df


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ({}, {}),
        ({"delimiter": "|", "quote": "'"}, {"delimiter": "|", "quotechar": "'"}),
        (
            {"double_quote": False, "escape": "\\"},
            {"doublequote": False, "escapechar": "\\"},
        ),
        ({"line_terminator": "~", "encoding": "ISO-8859-1"}, {"lineterminator": "~"}),
    ],
)
def test_read_csv_round_trips_stdlib_writer_output(spark, tmp_path, ours, theirs):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices("aé ,|\"'\\\n", k=rng.randrange(6))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(["long", '""x,' * 50_000, ""])
    buffer = io.StringIO()
    csv_format = CsvFormat(**ours)
    python_csv.writer(buffer, **theirs).writerows([["a", "b", "c"], *records])
    (tmp_path / "file.csv").write_bytes(buffer.getvalue().encode(csv_format.encoding))
    parsed_df = csv.read_csv(
        spark, str(tmp_path), "a STRING, b STRING, c STRING", csv_format
    )
    assert bag(parsed_df) == bag(
        [value or None for value in record] for record in records
    )


def test_uses_per_file_headers_and_pads_short_records_with_nulls(lines):
    lines_df = lines(one=["ID,name,extra", "1,a,x", "2"], two=['name,"id"', "b,3"])
    parsed_df = csv.parse_csv(lines_df, "id INT, name STRING")
    assert bag(parsed_df) == bag([(1, "a"), (2, None), (3, "b")])


def test_parses_null_markers_booleans_and_initial_spaces(lines):
    csv_format = CsvFormat(
        null_markers=["NA"], column_null_markers={"n": ["-"]}, skip_initial_space=True
    )
    lines_df = lines(one=["n,s,b", "-,-,Yes", 'NA, "0,7",NA'])
    parsed_df = csv.parse_csv(lines_df, "n INT, s STRING, b BOOLEAN", csv_format)
    assert bag(parsed_df) == bag([(None, "-", True), (None, "0,7", False)])


def test_infers_schema_from_all_values(lines):
    lines_df = lines(
        one=["i,r,big,b,d,none", "1,1,1,True,2024-01-01,", f",2.5,{10**20},false,,"]
    )
    assert dict(csv.parse_csv(lines_df).dtypes) == {
        "i": "bigint",
        "r": "double",
        "big": "decimal(21,0)",
        "b": "boolean",
        "d": "string",
        "none": "string",
    }


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (["a,b", "1,2,3"], "line 2: there are more fields"),
        (["a,b", "1,2", '1,"open""'], "line 3: a quote is left open"),
        (["a,c", "1,2"], "the header lacks"),
        (["a,b", "x,2"], "Column a holds a value that is no int"),
    ],
)
def test_malformed_input_fails_even_when_one_column_is_selected(
    lines, content, complaint
):
    with pytest.raises(PySparkException, match=complaint):
        csv.parse_csv(lines(one=content), "a INT, b STRING").select("a").collect()


def test_files_are_validated_independently(lines):
    # The second file is intentionally malformed.
    lines_df = lines(
        good=["a,b", '"x,y",in"side', ""], bad=["a", "1", "1,2", '"'], bare=["a"]
    )
    assert bag(csv.validate_files(lines_df).drop("header")) == bag(
        [("good", 2, 0, None), ("bad", 3, 2, 3), ("bare", 0, 0, None)]
    )


def test_external_table_reads_from_path_or_catalog(spark, frame, tmp_path):
    df = frame("b STRING, a INT", ("2024-01-02", 1))
    df.write.json(str(tmp_path / "owned"))
    df.createOrReplaceTempView("owned")
    for source, file_format in ((str(tmp_path / "owned"), "json"), ("owned", None)):
        external_table = ExternalTable(source, "a STRING, b DATE, c INT", file_format)
        assert bag(external_table.read(spark)) == bag([("1", day(2), None)])


def test_load_time_parses_load_ids_to_nearest_millisecond(frame):
    load_ids = [
        "1704067199.9996",
        "1704067200",
        "1704067200.",
        "-1",
        "1e9",
        "9" * 30,
        "manual",
        None,
    ]
    load_times_df = frame("id STRING", *zip(load_ids)).select(loader.load_time("id"))
    assert [row[0] for row in load_times_df.collect()] == [at(1), at(1), *[None] * 6]


def test_large_file_is_split_across_partitions(spark, tmp_path):
    records = "".join(f'{2**60 + n},"a ""b"", \\",{n}.5\n' for n in range(2_000))
    (tmp_path / "large.csv").write_text(f"id,note,price\n{records}7\n\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        df = scan_csv(spark, str(tmp_path))
        assert df.select(spark_partition_id()).distinct().count() > 3
        expected = [(2**60 + n, 'a "b", \\', n + 0.5) for n in range(2_000)]
        assert bag(df) == bag([*expected, (7, None, None), (None, None, None)])


# These lines are intentionally malformed.
@pytest.mark.parametrize("line", ["1,2,3", '1,"open'])
def test_scan_csv_rejects_malformed_lines(spark, tmp_path, line):
    (tmp_path / "bad.csv").write_text(f"a,b\n1,2\n{line}\n")
    with pytest.raises(SchemaError, match="bad.csv"):
        scan_csv(spark, str(tmp_path))
