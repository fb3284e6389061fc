"""All records and malformed lines in these tests are synthetic."""

import json

import pytest

from tests import samples
from tests.support import count_in_plan, collect_sorted_tuples
from yearmark.plans import ingest
from yearmark.sources.lines import read_json_lines
from yearmark.sources.outputs import published
from yearmark.sources.tables import read_test, read_train

EDGE_CASE_LINES = {
    '{"title": "Caf\\u00e9 語 🙂", "year": "2014", "author": ["A", null], "editor": "E"}\r': "ok",
    ' {"title":\r12, "note": {"year": "n.d."}} ': "ok",
    "{}": "ok",
    '{"year": "2019a"}': "bad_year",
    '{"year": 2011.5}': "bad_year",
    "": "invalid",
    "null": "invalid",
    '{"title":': "invalid",
    '[{"title": "listed"}]': "invalid",
    '{"title": "one"},{"title": "two"}': "invalid",
    '{"title": "one"} junk': "invalid",
    '{"title": "one"}],[{"title": "two"}': "invalid",
    "{'title': 'single quotes'}": "invalid",
}


def session_with_split_bytes(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_every_line_is_accepted_or_quarantined(either_spark, tmp_path):
    (tmp_path / "train.jsonl").write_bytes(
        ("\ufeff" + "\n".join(EDGE_CASE_LINES)).encode()
    )
    (tmp_path / "other.txt").write_text('{"year": "x"}\n{"title": "t", "year": 1999}\n')
    lines = ingest.import_json_lines(
        either_spark, str(tmp_path), f"{tmp_path}/out", test=f"{tmp_path}/other.txt"
    )
    expected = [
        ("train", n, status, n if status == "ok" else None)
        for n, status in enumerate(EDGE_CASE_LINES.values())
    ]
    assert [row[:4] for row in collect_sorted_tuples(lines)] == [
        ("test", 0, "bad_year", None),
        ("test", 1, "ok", 0),
        *expected,
    ]
    assert lines.filter("year is not null").count() == 1

    output = published(either_spark, f"{tmp_path}/out")
    assert collect_sorted_tuples(read_train(either_spark, output.folder))[:2] == [
        (0, None, "Café 語 🙂", None, 2014, None, ["A", None], None),
        (1, None, "12", None, None, None, None, None),
    ]
    assert collect_sorted_tuples(read_test(either_spark, output.folder)) == [
        (0, None, "t", None, None, None, None)
    ]
    quarantined = (
        output.read("quarantine")
        .filter("origin = 'train'")
        .select("line_no", "text", "reason")
    )
    assert (
        collect_sorted_tuples(quarantined)
        == [(n, *line) for n, line in enumerate(EDGE_CASE_LINES.items())][3:]
    )


@pytest.mark.parametrize("split_bytes", [257, 1500, 1 << 20])
def test_split_json_lines_import_matches_json_array_import(
    spark, tmp_path, split_bytes
):
    records = [
        {"title": "é" * (n % 9), "year": "n.d." if n % 7 == 3 else 1900 + n}
        for n in range(99)
    ]
    records[50]["title"] = "longer than a part " * 60
    (tmp_path / "arrays").mkdir()
    for origin, origin_records in {"train": records, "test": records[:5]}.items():
        (tmp_path / "arrays" / f"{origin}.json").write_text(json.dumps(origin_records))
        (tmp_path / f"{origin}.jsonl").write_text(
            "".join(json.dumps(r, ensure_ascii=False) + "\n" for r in origin_records)
        )
    session = session_with_split_bytes(spark, split_bytes)
    accepted, _ = read_json_lines(session, {"train": f"{tmp_path}/train.jsonl"})
    assert (
        accepted.rdd.getNumPartitions()
        >= (tmp_path / "train.jsonl").stat().st_size // split_bytes
    )
    assert count_in_plan("(?<!Broadcast)Exchange", accepted) == 0

    lines = ingest.import_json_lines(session, str(tmp_path))
    papers = ingest.import_json_files(spark, f"{tmp_path}/arrays")
    assert collect_sorted_tuples(
        lines.filter("status = 'ok'").select(papers.columns)
    ) == collect_sorted_tuples(papers)
    assert collect_sorted_tuples(
        lines.filter("origin = 'train' and status != 'ok'").select("line_no")
    ) == list(zip(range(3, 99, 7)))


def test_empty_files_produce_empty_tables(spark, tmp_path):
    for name in "train.jsonl", "test.jsonl":
        (tmp_path / name).touch()
    assert ingest.import_json_lines(spark, str(tmp_path)).collect() == []


def test_hidden_files_skipped_by_spark_are_quarantined(spark, tmp_path):
    names = ["train-1.json", "_train-2.json", ".train-3.json", "_old é/train-4.json"]
    (tmp_path / "in" / "_old é").mkdir(parents=True)
    for name in names:
        (tmp_path / "in" / name).write_text(samples.JSON_FILE_CONTENTS[0])
    assert (
        ingest.import_json_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").count()
        == 2
    )
    assert (
        collect_sorted_tuples(
            published(spark, f"{tmp_path}/out").read("quarantine").select("reason")
        )
        == [("hidden_file",)] * 3
    )
