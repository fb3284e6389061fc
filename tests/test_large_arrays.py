"""All records and malformed files in these tests are synthetic."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import count_in_plan, collect_sorted_tuples
from tests.test_imports import session_with_split_bytes
from yearmark.plans import ingest
from yearmark.sources.arrays import classify_large_files
from yearmark.sources.outputs import published

EDGE_CASE_CONTENTS = [
    " [ ] \n",
    " \t\r\n",
    " }",
    "[{}]",
    "[{}]}",
    "[{}]} ]",
    "[{}] junk",
    "[{},]",
    "[,{}]",
    "[{}{}]",
    "[{}[{}]",
    "[{},null,{}]",
    '[{},"}",{}]',
    "[[{}]]",
    "[{}],[{}]",
    "[],[{}]",
    "[{}]},{{}]",
    '{"papers": [{}, {}]}\n',
    '[{"title": "never closed}, {}]',
    '[{"title": "a\\\\"}, {"title": "b\\"}"}, {"title": "\\u007d\\u0022"}]',
    "\ufeff[{}]",
]
SPECIAL_FRAGMENTS = [
    "{",
    "}",
    '"',
    "\\",
    "[",
    "]",
    ",",
    '"},{"title":"',
    "é語🙂",
    "\n",
    " plain ",
]


def random_records(rng: random.Random, n: int) -> list[dict]:
    def make_text() -> str:
        return "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.randrange(7)))

    def make_record() -> dict:
        nested = rng.choice(
            [{}, {"note": {"year": 1, make_text(): [{}, {"title": make_text()}]}}]
        )
        return nested | {
            "title": make_text(),
            "year": rng.choice([1999, "2004", None, "n.d."]),
            "author": [make_text()],
        }

    return [make_record() for _ in range(n)]


def session_with_split_limits(spark, split_bytes: int, batch_rows: int):
    session = session_with_split_bytes(spark, split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    return session


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows", "indent"),
    [(401, 3, None), (3000, 1, 1), (1 << 20, 999, None)],
)
def test_records_are_parsed_across_split_boundaries(
    spark, tmp_path, split_bytes, batch_rows, indent
):
    records = random_records(random.Random(split_bytes), 120)
    records[60]["title"] = 'longer than a stretch }{"' * 60
    (tmp_path / "train.json").write_text(
        json.dumps(records, indent=indent, ensure_ascii=False)
    )
    classified = classify_large_files(
        session_with_split_limits(spark, split_bytes, batch_rows),
        str(tmp_path),
        F.lit(True),
    )
    expected = [
        (n, record["title"], record["author"], record["year"] != "n.d.")
        for n, record in enumerate(records)
    ]
    assert (
        collect_sorted_tuples(
            classified.select("record_no", "title", "author", "accepted")
        )
        == expected
    )
    assert (
        classified.rdd.getNumPartitions()
        >= (tmp_path / "train.json").stat().st_size // split_bytes
    )
    assert count_in_plan("(?<!Broadcast)Exchange", classified) == 0


def test_split_and_whole_file_reads_produce_same_papers_and_quarantine(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    contents = [
        *EDGE_CASE_CONTENTS,
        *(content or "" for content in samples.JSON_FILE_CONTENTS),
    ]
    for _ in range(100):
        content = json.dumps(random_records(rng, 4), ensure_ascii=False)
        offset = rng.randrange(len(content))
        contents.append(
            content[:offset]
            + rng.choice(["", *SPECIAL_FRAGMENTS])
            + content[offset + rng.randrange(2) :]
        )
    (tmp_path / "in").mkdir()
    for index, content in enumerate(contents):
        (
            tmp_path / "in" / f"{'train' if index % 3 else 'test'}-{index}.json"
        ).write_bytes(content.encode())
    for name in "other.json", "_train.json":
        (tmp_path / "in" / name).write_text("[{}]")
    (tmp_path / "in" / "train.json.gz").write_bytes(
        gzip.compress(b'[{"title": "packed"}]')
    )

    def run_import(session, name: str, **options) -> tuple[list, list]:
        papers = ingest.import_json_files(
            session, f"{tmp_path}/in", f"{tmp_path}/{name}", **options
        )
        return collect_sorted_tuples(papers), collect_sorted_tuples(
            published(session, f"{tmp_path}/{name}").read("quarantine")
        )

    papers, quarantine = run_import(spark, "whole")
    assert len(papers) > 50 and len(quarantine) > 50
    monkeypatch.setattr(ingest, "RECORDS_PER_SEGMENT", 2)
    assert run_import(
        session_with_split_limits(spark, 2000, 4), "parts", whole_file_bytes=0
    ) == (papers, quarantine)
    assert run_import(spark, "mixed", whole_file_bytes=400) == (papers, quarantine)


def test_malformed_record_invalidates_only_its_own_file(either_spark, tmp_path):
    (tmp_path / "sound.json").write_text('[{"title": "a"}, {"title": "b"}]')
    (tmp_path / "broken.json").write_text(
        '[{"title": "a"}, {"title" "b"}, {"title": "c"}]'
    )
    classified = classify_large_files(either_spark, str(tmp_path), F.lit(True))
    assert set(collect_sorted_tuples(classified.select("title", "reason"))) == {
        ("a", None),
        ("b", None),
        (None, "invalid_file"),
    }
    assert (
        classify_large_files(
            either_spark, str(tmp_path), F.col("file_size") < 0
        ).collect()
        == []
    )
