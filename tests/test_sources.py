"""Test reading and writing shards, feed lines and CSV files."""

import csv
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import event, events, fact, facts, make_df, lines
from tillbook.sources.csv_files import read_csv, read_numbered_csv, write_csv
from tillbook.sources.feed import parse_lines, read_line_files
from tillbook.sources.shards import read_shards, write_shards
from tillbook.warehouse.specs import FACTS

SUFFIXES = [
    "",
    "00000007",
    "20241101",
    "20241102",
    "20241102/b%",
    "20241102[*],{",
    "20241103",
]


def test_shards_round_trip_and_suffix_ranges_are_lexicographic(spark, tmp_path):
    source = events(*(event(shard_suffix=suffix, items=None) for suffix in SUFFIXES))
    write_shards(source, str(tmp_path))
    assert_same_rows(read_shards(spark, str(tmp_path)), source)

    filtered_df = read_shards(spark, str(tmp_path), "20241101", "20241102/b%")
    assert sorted(row.shard_suffix for row in filtered_df.collect()) == SUFFIXES[2:5]
    assert len(filtered_df.inputFiles()) == 3
    assert read_shards(spark, str(tmp_path), "20250101").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_shards(spark, str(tmp_path / "mistyped"))


@pytest.mark.parametrize("suffix, files", [("id DIV 200", 4), ("id % 2", 2)])
def test_write_shards_shuffles_only_when_shards_are_interleaved(
    spark, tmp_path, suffix, files
):
    columns = (
        f"string({suffix}) AS shard_suffix",
        "'scroll' AS event_name",
        "'' AS event_date",
    )
    df = spark.range(400, numPartitions=4).selectExpr(*columns)
    write_shards(df, str(tmp_path), min_file_rows=100)
    assert len(list(tmp_path.glob("*/*.parquet"))) == files
    assert read_shards(spark, str(tmp_path)).count() == 400


def test_fields_missing_from_old_shards_are_read_as_null(spark, tmp_path):
    source = events(
        event(device={"category": "mobile", "browser": "b"}, geo={"country": "Peru"})
    )
    write_shards(
        source.drop("geo").withColumn("device", F.struct("device.category")),
        str(tmp_path),
    )
    write_shards(source, str(tmp_path))
    result = read_shards(spark, str(tmp_path))
    assert_same_rows(
        result.select("device.category", "device.browser", "geo.country"),
        [("mobile", None, None), ("mobile", "b", "Peru")],
    )


def test_each_feed_line_parses_to_event_or_defect(spark):
    # The malformed lines are synthetic test data.
    by_defect = {
        None: [
            "{}",
            ' {"x": [1], "event_name": "caf\\u00e9"}\t',
            '{"event_value_in_usd": 3}',
        ],
        "blank": [None, "", "  "],
        "not_json": [
            "\t",
            "null",
            "7",
            '"{}"',
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            "{}]",
            "{}}",
        ]
        + [
            '{"a": 1',
            "{'a': 1}",
            '{"a": NaN}',
            '{}, "x": 1',
            '{"event_timestamp": "x", "a"',
        ],
        "wrong_type": [
            '{"event_timestamp": "1"}',
            '{"items": [{"quantity": 1}, {"quantity": ""}]}',
        ]
        + [
            '{"event_params": [{"value": {"double_value": "Infinity"}}], "event_name": "purchase"}'
        ],
    }
    expected = [
        (text, defect, not defect) for defect in by_defect for text in by_defect[defect]
    ]
    parsed = parse_lines(lines(*(text for text, _, _ in expected)))
    assert_same_rows(
        parsed.select("json_text", "defect", F.isnotnull("event")), expected
    )


def test_integers_are_parsed_exactly_in_any_notation(spark):
    valid_numbers = {
        "2.0": 2,
        "1.7e15": 17 * 10**14,
        "-3E0": -3,
        "9223372036854775807.0": 2**63 - 1,
    }
    numbers = valid_numbers | dict.fromkeys(["2.5", "1e19", "1e400", '"2"', '"2.0"'])
    template = '{"event_timestamp": %s, "items": [{"quantity": 1.0}, {}], "event_value_in_usd": 0.1}'
    parsed = (
        parse_lines(lines(*(template % number for number in numbers)))
        .orderBy("line_id")
        .collect()
    )
    assert [row.event and row.event.event_timestamp for row in parsed] == list(
        numbers.values()
    )
    assert [row.defect for row in parsed] == [None] * 4 + ["wrong_type"] * 5
    assert [item.quantity for item in parsed[0].event["items"]] == [1, None]


def test_read_line_files_preserves_file_names_and_blank_lines(spark, tmp_path):
    (tmp_path / "09.jsonl").write_text("{}\n\n{}\n")
    (tmp_path / "10.jsonl").write_text("{}")
    result = read_line_files(spark, str(tmp_path)).collect()
    assert len({line.line_id for line in result}) == 4
    assert sorted(line.file_name for line in result) == ["09.jsonl"] * 3 + ["10.jsonl"]


def test_csv_round_trip_preserves_strings_and_numeric_precision(spark, tmp_path):
    tokens = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é🔔",
        "null",
    ]
    texts = {"".join(parts) for parts in product(tokens, repeat=3)}
    rows = [fact(medium=text, user=text[::-1]) for text in texts]
    rows += [
        fact("00010101", value=0.1 + 0.2, instant=2**63 - 1),
        fact(value=5e-324),
        (None,) * 7,
    ]
    write_csv(facts(*rows), str(tmp_path))
    result = read_csv(spark, str(tmp_path), FACTS.schema).collect()
    assert len(result) == len(rows) and set(map(tuple, result)) == set(rows)


def test_sorted_export_preserves_order_across_files_and_overwrites_previous_export(
    spark, tmp_path
):
    write_csv(spark.range(5), str(tmp_path))
    df = make_df(
        "n INT, note STRING", [(n * 37 % 100, 'say "a",\nb') for n in range(100)]
    )
    write_csv(df, str(tmp_path), [F.desc("n")], records_per_file=8)

    numbers = []
    files = sorted(tmp_path.glob("*.csv"))
    for file in files:
        with file.open(newline="") as csv_file:
            records = list(csv.DictReader(csv_file))
        assert {record["note"] for record in records} == {'say "a",\nb'}
        numbers += [int(record["n"]) for record in records]
    assert len(files) > 10 and numbers == list(reversed(range(100)))
    numbered_df = read_numbered_csv(spark, str(tmp_path), df.schema).drop("note")
    assert_same_rows(numbered_df, enumerate(numbers, start=1))


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
