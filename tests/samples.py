"""Small input tables covering edge cases. All records, including the malformed exports, are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from yearmark.sources.tables import COLUMN_TYPES, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
}

BIG_ID = 2**40
LONG_ABSTRACT = "graph parse " * 3000 + "lastword 1987"

TRAIN_ROWS = [
    (
        1,
        "article",
        "Parsing in 1999",
        None,
        1999,
        "P",
        ["A, a", "B, b"],
        "Trees of the forest, the trees",
    ),
    (2, "inproceedings", "Été 2020: a x_y", None, 2020, "P", ["A, a", "A, a"], None),
    (3, "proceedings", "Volume 12022", ["E", "F", None], 2022, None, None, ""),
    (5, "article", "A", [], 2001, "Q", [], "In 2022"),
    (8, "Article", None, ["Unknown"], 2001, "Unknown", [None, ""], "no_abstract"),
    (
        9,
        None,
        'PARSING {T}rees\\&\t"graphs"\n',
        None,
        None,
        "",
        ["others"] * 60,
        "run_2018 1990s 2023",
    ),
    (
        11,
        "article",
        "été ﬁne 語語 ２４ 🙂",
        None,
        1952,
        "p",
        ["𝒦, k", "ﬁ, f"] * 30,
        "𝒦1999 1999𝒦 é2001",
    ),
    (12, "article", "the of", None, 2019, "P ", ["others", "B, b"], LONG_ABSTRACT),
    (
        13,
        "inproceedings",
        "Parsing graphs (2009)",
        None,
        2018,
        "P",
        ["A, a"],
        "2011-2014 graph trees",
    ),
    (
        14,
        "inproceedings",
        "Parsing graphs (2009)",
        None,
        2018,
        "P",
        ["A, a"],
        "2011-2014 graph trees",
    ),
    (
        15,
        "inproceedings",
        "Parsing graphs (2009)",
        None,
        1960,
        "P",
        ["A, a"],
        "2011-2014 graph trees",
    ),
    (
        16,
        "article",
        "trees trees graphs",
        None,
        2019,
        "P",
        ["A, a", "C, c", "D, d"],
        "forest graph",
    ),
    (17, "article", "   ", None, 2021, "𝒦", ["Undated, u"], "🙂2005"),
    (18, "article", "Preface", None, None, "ﬁ", ["Never dated, n"], None),
    (BIG_ID, "inproceedings", "Preface", None, 2023, None, ["B, b"], "parse the graph"),
]

TEST_ROWS = [
    (1, "article", "Parsing unseen words", None, "Z", ["A, a", "Z, z"], "graph unseen"),
    (2, None, None, None, None, None, None),
    (4, "misc", "", [], "", [], ""),
    (
        7,
        "proceedings",
        'Trees "quoted" \\ 🙂\n',
        ["E", None, "E", "E", "E"],
        "P",
        ["A, a"] * 99,
        LONG_ABSTRACT * 2,
    ),
    (
        2**62 + 1,
        "article",
        "Parsing unseen words",
        None,
        "Z",
        ["Z, z", "A, a"],
        "graph unseen",
    ),
]


def utc_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


ARRIVALS = [
    (10, 1, utc_timestamp(20), "article", "Parsing graphs", None, "P", ["A, a"], None),
    (10, 1, utc_timestamp(20), "article", "Parsing graphs", None, "P", ["A, a"], None),
    (11, 50, utc_timestamp(19, 23, 59), None, "trees", [], "", [None], ""),
    (
        13,
        1,
        utc_timestamp(1),
        "article",
        "late and outdated trees",
        None,
        "Q",
        None,
        "text",
    ),
    (12, 50, utc_timestamp(19, 23, 59), "article", "Preface", None, "Q", None, None),
    (10, 1, utc_timestamp(20), "article", "Parsing graphs", None, "P", ["A, a"], None),
    (14, 2, utc_timestamp(1), None, None, None, None, None, None),
]

JSON_FILE_CONTENTS = [
    '[{"ENTRYTYPE": "article", "title": "Caf\\u00e9 graphs", "year": "2014", "author": ["A", null, "A"]},'
    ' {"title": "old trees", "year": 1970, "editor": "E", "author": "[\\"A\\"]", "note": {"year": "n.d."}}]',
    '[{"title": "graphs", "year": null}, {"year": "2019a"}, {"year": ""}, {"year": " 2007"}, {"year": 2011.5},'
    ' {"year": true}, {"year": "２０１４"}, {"year": "2014\\n"}, {"year": 2014.0}, {"note": {"year": 1999}}]',
    ' \n[ {"title": 12, "publisher": false, "abstract": 1.5, "editor": {"a": 1}, "author": [], "year": "0099"} ]\n',
    "[]",
    "[{}]",
    "[{}]",
    None,
    "",
    " \t\r\n",
    '[{"title": "whole", "year": "2001"}, {"title": "cut',
    '{"title": "lone", "year": "2001"}',
    "<html>502</html>",
    '[{"title": "trailing"}] junk',
    '[{"title": "twice"}],[{"title": "twice"}]',
    '[{"title": "mixed"}, 3]',
    '[{"title": "hole"}, null]',
    "[{'title': 'single quotes'}]",
]

EDGE_CASE_TABLES = {
    "papers_train": TRAIN_ROWS,
    "papers_test": TEST_ROWS,
    "paper_arrivals": ARRIVALS,
    "record_files": [
        (file_id, "input/export.json", body)
        for file_id, body in enumerate(JSON_FILE_CONTENTS)
    ],
    "stop_words": [("the",), ("of",), ("in",)],
}

DATASETS = {
    "awkward": EDGE_CASE_TABLES,
    "single": {name: rows[:1] for name, rows in EDGE_CASE_TABLES.items()},
    "empty": {name: [] for name in EDGE_CASE_TABLES},
}


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(column, ARROW_TYPES[COLUMN_TYPES[column]]) for column in TABLES[table_name]]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_parquet_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
