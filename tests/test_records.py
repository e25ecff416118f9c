"""Tests for reading raw files. Synthetic malformed files check that bad input is tolerated."""

import csv
import io
import json
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from reelhouse.jobs.ingest import discover_raw_table, ingest_titles
from reelhouse.schema import UPLOAD_SCHEMA
from reelhouse.sources.datasets import load_table
from reelhouse.sources.folder import read_folder
from reelhouse.sources.landing import get_current_files
from reelhouse.sources.records import read_deliveries, read_records
from tests.builders import at, collect_multiset, get_final_plan, make_df, collect_tuples


def make_files_df(spark, bodies: dict[str, str | None]):
    return make_df(spark, bodies.items(), "object_key string, body string")


def parse_file(spark, name: str, body: str) -> tuple[list[dict], list[str]]:
    """Return the parsed records and the raw text of malformed records, both in file order."""
    rows = (
        read_records(make_files_df(spark, {name: body}), [])
        .orderBy("line_no")
        .collect()
    )
    return (
        [row.fields for row in rows if row.fields is not None],
        [row.malformed_text for row in rows if row.fields is None],
    )


def test_csv_quoting_line_endings_and_headers(spark):
    body = (
        '\ufeff\r\n"ID", Name \r\n1,"a, ""b""\r\n\nc"\r\n\r\n2,\\\n"",5" disk\n3,x\ry'
    )
    assert parse_file(spark, "a.csv", body) == (
        [
            {"id": "1", "name": 'a, "b"\r\n\nc'},
            {"id": "2", "name": "\\"},
            {"id": "", "name": '5" disk'},
            {"id": "3", "name": "x\ry"},
        ],
        [],
    )


def test_csv_records_with_wrong_field_count_are_malformed(spark):
    valid, malformed = parse_file(
        spark, "a.csv", 'a,b\n1\n1,2,\n \n,\n"never closed\n3,4\n'
    )
    assert valid == [{"a": "", "b": ""}, {"a": "3", "b": "4"}]
    assert malformed == ["1", "1,2,", " ", '"never closed']


def test_duplicate_header_name_marks_all_records_malformed(spark):
    assert parse_file(spark, "a.csv", "a,A\n1,2\n") == ([], ["1,2"])


def test_large_field_is_not_truncated(spark):
    value = 'a "quoted" line, and more\n' * 50_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a"], [value]])
    assert parse_file(spark, "a.csv", buffer.getvalue()) == ([{"a": value}], [])


def test_only_complete_json_objects_are_parsed(spark):
    malformed = [
        '{"a": "cut',
        "plain text",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a":1},{"a":2}',
        "[{}]",
        "null",
        "{'a': 1}",
    ]
    body = "\n".join(
        [
            '{"A": 12, "b": null, "a": 1}',
            *malformed,
            " \t",
            "",
            ' {"a": "\\u00e9\\n"}\r',
            "{}",
        ]
    )
    assert parse_file(spark, "a.jsonl", body) == (
        [{"a": "12", "b": None}, {"a": "é\n"}, {}],
        malformed,
    )


field_values = st.text(st.sampled_from('ab,"\\ \n\r\té😀'), max_size=6)


@settings(max_examples=5, deadline=None, database=None)
@given(
    table=st.lists(
        st.fixed_dictionaries({"x": field_values, "y": field_values}),
        min_size=20,
        max_size=40,
    )
)
def test_stdlib_csv_and_json_output_round_trips(spark, table):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, ["y", "x"])
    writer.writeheader()
    writer.writerows(table)
    assert parse_file(spark, "a.csv", buffer.getvalue()) == (table, [])
    assert parse_file(spark, "a.jsonl", "\n".join(map(json.dumps, table))) == (
        table,
        [],
    )


def test_ingest_matches_columns_by_name_and_keeps_malformed_records(spark, lake):
    files_df = make_files_df(
        spark,
        {
            "a.csv": "title,show_id\nA,s1\ntoo,many,fields\n",
            "b.csv": 'show_id,extra,title\ns2,x,""\n',
            "c.jsonl": '{"show_id": 3}\noops',
            "empty.csv": "",
            "gone.csv": None,
            "upper.CSV": "show_id\ns4\n",
        },
    )
    titles_df = ingest_titles(lake, files_df, ["object_key"])
    assert collect_multiset(titles_df, "show_id", "title") == {
        ("s1", "A"): 1,
        ("s2", None): 1,
        ("3", None): 1,
    }
    malformed_df = lake.malformed.read()
    assert sorted(collect_tuples(malformed_df, "object_key", "malformed_text")) == [
        ("a.csv", "too,many,fields"),
        ("c.jsonl", "oops"),
    ]


def test_discovery_infers_types_and_keeps_columns_removed_from_source(spark, lake):
    first_batch = {
        "a.csv": "n,x,big,odd name.v2,\n-1,1,99999999999999999999, 1,z\n",
        "b.jsonl": '{"n": 2, "x": "1.5"}',
        "c.csv": "unused\n",
    }
    assert sorted(
        collect_tuples(
            discover_raw_table(lake, read_deliveries(make_files_df(spark, first_batch)))
        )
    ) == [
        ("", "string", 1, 1),
        ("big", "double", 1, 1),
        ("n", "bigint", 2, 2),
        ("odd name.v2", "string", 1, 1),
        ("unused", "string", 1, 0),
        ("x", "double", 2, 2),
    ]
    table_name = lake.raw.catalog_name
    assert collect_multiset(spark.table(table_name), "n", "x") == {
        (-1, 1.0): 1,
        (2, 1.5): 1,
    }

    second_batch = {"d.csv": "added,n\nnew,text\n"}
    discover_raw_table(lake, read_deliveries(make_files_df(spark, second_batch)))
    assert collect_tuples(spark.table(table_name), "n", "x", "added") == [
        ("text", None, "new")
    ]


def test_get_current_files_uses_latest_upload_per_key(spark):
    history = [
        (1, "replaced", "p", at(hours=2), "new"),
        (2, "replaced", "p", at(hours=1), "old"),
        (3, "deleted", "p", at(hours=1), "old"),
        (4, "deleted", "p", at(hours=1), None),
    ]
    assert collect_tuples(
        get_current_files(make_df(spark, history, UPLOAD_SCHEMA)), "body"
    ) == [("new",)]


def test_read_folder_is_recursive(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "a.csv").write_text("\ufeffa\n1\n", encoding="utf-8")
    (tmp_path / "b.jsonl").write_text('{"a": 2}\n')
    (tmp_path / "notes.txt").write_text("a\n3\n")
    records_df = read_folder(spark, str(tmp_path)).filter("line_no > 0")
    assert sorted(row.fields["a"] for row in records_df.collect()) == ["1", "2"]


def test_records_and_keys_are_independent_of_split_size(spark, data_root, tmp_path):
    uploads_df = load_table(spark, f"{data_root}/sf0.01", "landing_files").filter(
        "body IS NOT NULL"
    )
    bodies = {
        f"{row.file_id}-{Path(row.object_key).name}": row.body
        for row in uploads_df.collect()
    }
    bodies["odd [1] +%20é.csv"] = (
        '\r\n"A", b\r\n1,"x\r\n\ny"\r\n\r\n\r\n"",\r\n# no comment,5" disk\r\n1,2,3'
    )
    bodies["narrow.csv"] = 'a\n"say ""hi"""\n \\ \n'
    # These quoted fields span entire input splits and contain lines that look like records.
    bodies["long.csv"] = "a,b\n" + ('"' + '1,""2""\n\n' * 3000 + '","\n"\n3,4\n') * 3
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8", newline="")

    def collect_records(records_df: DataFrame, *extra_columns: str) -> Counter:
        content_exprs = ("to_json(fields)", "malformed_text", "fault")
        return collect_multiset(
            records_df.selectExpr(
                "object_key", "line_no", *content_exprs, *extra_columns
            )
        )

    unsplit_df = read_folder(spark, str(tmp_path))
    assert collect_records(unsplit_df) == collect_records(
        read_deliveries(make_files_df(spark, bodies))
    )
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", 9_000)
    split_session.conf.set("spark.sql.files.openCostInBytes", 1)
    assert collect_records(
        read_folder(split_session, str(tmp_path)), "drop_id"
    ) == collect_records(unsplit_df, "drop_id")


def test_unclosed_quote_marks_each_remaining_line_malformed(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'a,b\n1,"two\nlines"\n2,"never closed\n' + "3,4\n" * 500
    )
    records_df = read_folder(spark, str(tmp_path), max_quoted_bytes=1000).filter(
        "line_no > 0"
    )
    assert collect_multiset(
        records_df.selectExpr("line_no", "fields.b", "malformed_text", "fault")
    ) == {
        (1, "two\nlines", None, None): 1,
        (2, None, '2,"never closed', "RECORD_TOO_LONG"): 1,
        (2, None, "3,4", "RECORD_TOO_LONG"): 500,
    }


def test_overwritten_file_gets_new_drop_id(spark, tmp_path):
    drop_ids = set()
    for body in ("a\n1\n", "a\n22\n"):
        (tmp_path / "a.csv").write_text(body)
        for records_df in (
            read_folder(spark, str(tmp_path)),
            read_deliveries(make_files_df(spark, {"a.csv": body})),
        ):
            drop_ids.update(collect_tuples(records_df, "drop_id"))
    assert len(drop_ids) == 4


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_record_numbers_match_whole_file_read_with_random_quoting(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)

    def make_field() -> str:
        tokens = rng.choices(
            ["x", ",", '""', "\n", "\r\n"], k=rng.choice([0, 2, 5, 5, 400])
        )
        return rng.choice(["", "plain", '5" disk', f'"{"".join(tokens)}"'])

    def make_record() -> str:
        return f"{make_field()},{make_field()}" + rng.choice(["\n", "\r\n", "\n\n"])

    bodies = {
        f"{n}.csv": "a,b\n" + "".join(make_record() for _ in range(n))
        for n in range(0, 200, 9)
    }
    bodies |= {f"plain{n}.csv": "a,b\n" + "1,2\n" * n for n in (62, 63, 64, 65, 128)}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8", newline="")
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    split_session.conf.set("spark.sql.files.maxPartitionNum", 5)
    columns = ("object_key", "line_no", "to_json(fields)", "malformed_text")
    expected = collect_multiset(
        read_deliveries(make_files_df(spark, bodies)).selectExpr(*columns)
    )
    assert (
        collect_multiset(read_folder(split_session, str(tmp_path)).selectExpr(*columns))
        == expected
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"two\nlines"\n' + "3,4\n" * 500)
    shuffles = re.findall(
        r"- Exchange (.*)", get_final_plan(read_folder(spark, str(tmp_path)))
    )
    assert len(shuffles) == 1 and "line_no" in shuffles[0]
