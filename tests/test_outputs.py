import json
from pathlib import Path

import pytest

from tests import samples
from tests.support import collect_sorted_tuples
from yearmark import cli
from yearmark.plans import errors, ingest, matrices
from yearmark.runtime import create_local_dataframe
from yearmark.sources.outputs import publish, published
from yearmark.sources.tables import read_stop_words, read_test, read_train


def test_rerun_replaces_output_and_interrupted_run_is_not_published(spark, tmp_path):
    location = str(tmp_path)
    assert published(spark, location) is None
    with publish(spark, location) as output:
        output.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), publish(spark, location) as output:
        output.write("numbers", spark.range(2))
        raise InterruptedError
    assert published(spark, location).read("numbers").count() == 1
    with publish(spark, location) as output:
        output.write("numbers", spark.range(3))
        output.report(rows=3)
    assert (
        published(spark, location).read("numbers").count()
        == published(spark, location).figures["rows"]
        == 3
    )


def test_json_part_files_are_sorted_by_id_with_explicit_nulls(
    tight_spark, folders, tmp_path
):
    ingest.write_scored_records(tight_spark, folders["awkward"], str(tmp_path))
    part_files = sorted(
        Path(published(tight_spark, str(tmp_path)).path("scored_records")).glob(
            "part-*"
        )
    )
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert len(part_files) > 1
    assert [tuple(record.values())[:-1] for record in records] == samples.TEST_ROWS


def test_standard_features_are_written_with_split_assignments(spark, folders, tmp_path):
    matrices.prepare_standard_features(spark, folders["awkward"], str(tmp_path))
    output = published(spark, str(tmp_path))
    assert collect_sorted_tuples(output.read("features").groupBy("part").count()) == [
        ("fit", 10),
        ("undated", 2),
        ("validate", 3),
    ]
    used_slots = {
        slot for row in output.read("features").collect() for slot in row.slots
    }
    assert (
        used_slots
        == {row.slot for row in output.read("feature_names").collect()}
        == set(range(len(used_slots)))
    )


def test_json_files_are_imported_as_input_tables(spark, tmp_path):
    sample_index_by_file = {
        "a/train-2": 0,
        "a/train-1": 1,
        "train 3.json": 9,
        "test.json": 2,
        "test-0": 7,
        "train/Train.json": 0,
    }
    for name, sample_index in sample_index_by_file.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(samples.JSON_FILE_CONTENTS[sample_index])
    papers = ingest.import_json_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        ("test", 0, None),
        ("train", 0, None),
        ("train", 1, None),
        ("train", 2, 2014),
        ("train", 3, 1970),
    ]
    assert (
        collect_sorted_tuples(papers.select("origin", "paper_id", "year")) == expected
    )

    output = published(spark, f"{tmp_path}/out")
    reason_counts = dict(output.read("quarantine").groupBy("reason").count().collect())
    assert reason_counts == {
        "bad_year": 8,
        "empty_file": 1,
        "invalid_file": 1,
        "unknown_origin": 1,
    }
    assert read_train(spark, output.folder).count() == 4
    assert read_test(
        spark, output.folder
    ).first().title == "12" and "the" in read_stop_words(spark, output.folder)


def test_error_analysis_accepts_external_predictions(spark, folders, tmp_path):
    predictions_df = create_local_dataframe(
        spark, [(1, 2000.0), (2, 2017.0), (9, 1.0)], "paper_id bigint, predicted double"
    )
    predictions_df.write.parquet(f"{tmp_path}/given")
    summary = errors.residual_summary(
        spark, folders["awkward"], predictions=f"{tmp_path}/given"
    ).first()
    assert (summary.n, summary.mae, summary.min_error, summary.max_error) == (
        2,
        2,
        -1,
        3,
    )


def test_cli_runs_job_by_name(spark, folders, tmp_path):
    cli.main(
        [
            "year_histogram",
            "--input",
            folders["awkward"],
            "--output",
            str(tmp_path),
            "--set",
            "bins=4",
        ]
    )
    assert published(spark, f"{tmp_path}/result").read("result").count() == 4
