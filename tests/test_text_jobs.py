"""End-to-end CLI tests from text files to JSON reports. The malformed lines are synthetic test data."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tastemate.cli import main
from tastemate.plans import deliveries, deliveries_sql, evaluation, predictions
from tastemate.sources.intake import BatchValidationError, BatchValidator
from tastemate.sources.text import parse_profile_lines, parse_rating_lines, read_lines
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.dense import DenseModel
from tests.samples import generate_random_ratings, write_tables


@pytest.fixture(scope="module")
def files(small_dir, tmp_path_factory) -> Path:
    """Export the raw line tables as text files, one per table and dataset."""
    folder = tmp_path_factory.mktemp("text files")
    for table in ("rating_lines", "export_lines", "profile_lines"):
        for line in (
            pq.read_table(f"{small_dir}/{table}.parquet").sort_by("line_id").to_pylist()
        ):
            for set_name in {"all", line.get("set_name", "all")}:
                with open(
                    folder / f"{table}.{set_name}", "a", encoding="utf-8", newline=""
                ) as text_file:
                    text_file.write((line["raw_line"] or "") + "\n")
    return folder


@pytest.fixture
def report_of(spark, tmp_path):
    def run_command(command: str, **options) -> dict:
        flags = [f"--{name}={value}" for name, value in options.items()]
        assert main([command, *flags, f"--json={tmp_path}/report.json"]) == 0
        return json.loads((tmp_path / "report.json").read_text(encoding="utf-8"))

    return run_command


def write_and_read_lines(spark, tmp_path, *lines: str):
    (tmp_path / "lines.txt").write_bytes("\n".join(lines).encode())
    return read_lines(spark, str(tmp_path / "lines.txt"), root=str(tmp_path))


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    plain_lines = [f"line {n}\r" for n in range(400)]
    (tmp_path / "a b+c.txt").write_bytes("\n".join(plain_lines).encode())
    (tmp_path / "z.txt.gz").write_bytes(gzip.compress(b"packed\n\nlast\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines_df = read_lines(spark, str(tmp_path), root=str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("a b+c.txt", line) for line in plain_lines] + [
        ("z.txt.gz", line) for line in ("packed", "", "last")
    ]
    assert_rows_equal(
        lines_df, [(line_id, *line) for line_id, line in enumerate(expected, start=1)]
    )


def test_empty_file_has_no_lines(spark, tmp_path):
    assert_rows_equal(write_and_read_lines(spark, tmp_path), [])


def test_separator_is_a_regular_expression(spark, tmp_path):
    lines_df = write_and_read_lines(
        spark,
        tmp_path,
        "1;;2|4.5;x",
        " +03 |-4; 5 \r",
        "1;2",
        "x;2;3",
        "1;2.0;3",
        "1;2;3,5",
        "1;2;0",
    )
    parsed_df = parse_rating_lines(lines_df, separator="[;|]+")
    assert_rows_equal(
        parsed_df.filter("reason IS NULL").select("user_id", "movie_id", "rating"),
        [(1, 2, 4.5), (3, -4, 5.0)],
    )
    reasons = [
        None,
        None,
        "too_few_fields",
        "bad_user",
        "bad_movie",
        "bad_rating",
        "out_of_range",
    ]
    assert_rows_equal(
        parsed_df.select("line_id", "reason"), enumerate(reasons, start=1)
    )


def test_titles_with_commas_must_be_quoted(spark, tmp_path):
    parsed_df = parse_profile_lines(
        write_and_read_lines(
            spark, tmp_path, '1,"Sea, The ""Red""",4', "2,,0", "3,Sea, The,4"
        )
    )
    expected = [(1, 'Sea, The "Red"', None), (2, "", None), (3, None, "bad_title")]
    assert_rows_equal(parsed_df.select("movie_id", "title", "reason"), expected)


def test_strict_validation_quarantines_bad_lines_and_raises(spark, tmp_path):
    validator = BatchValidator(strict=True, quarantine=str(tmp_path / "quarantine"))
    assert (
        validator.ratings(write_and_read_lines(spark, tmp_path, "1\t2\t3")).count() == 1
    )
    with pytest.raises(BatchValidationError, match="1 bad"):
        validator.ratings(
            write_and_read_lines(spark, tmp_path, "1\t2\t3", "oops"), "train"
        )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "bad_train_lines")
    )
    assert_rows_equal(
        quarantined_df, [(2, "lines.txt", "too_few_fields", "oops", validator.run)]
    )


def test_each_run_appends_to_the_same_quarantine(spark, tmp_path):
    lines_df = write_and_read_lines(spark, tmp_path, "oops")
    validators = [
        BatchValidator(quarantine=str(tmp_path / "quarantine")) for _ in range(2)
    ]
    for validator in validators:
        validator.ratings(lines_df)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "bad_ratings_lines")
    )
    assert_rows_equal(
        quarantined_df.select("raw_line", "run"),
        [("oops", validator.run) for validator in validators],
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.read_tab_ratings,
        deliveries.read_profile_sheet,
        deliveries.line_count_check,
        deliveries.dataset_count_check,
        deliveries.scaled_knn_job,
        deliveries.declared_matrix_job,
    ],
)
def test_strict_queries_raise_on_invalid_tables(spark, awkward_dir, query):
    with pytest.raises(BatchValidationError):
        query(spark, awkward_dir, strict=True)


@pytest.mark.parametrize(
    "job",
    [
        deliveries.similarity_report_job,
        deliveries.knn_sweep_job,
        deliveries.personal_recommendation_job,
    ],
)
def test_missing_folder_is_reported_and_fails_strict_job(spark, tmp_path, job):
    manifest = [
        ("train/a.tsv", 1),
        ("test/a.tsv", 1),
        ("export/for-another-job.dat", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        rating_lines=[(1, "train/a.tsv", "train", "1\t1\t5")],
        file_manifest=manifest,
    )
    with pytest.raises(BatchValidationError, match="1 miscounted files"):
        job(spark, data_dir, strict=True)
    job(spark, data_dir, report=str(tmp_path / "report.json"))
    assert (
        json.loads((tmp_path / "report.json").read_text())["input_faults"][
            "miscounted_files"
        ]
        == 1
    )


def test_dataset_line_counts_are_validated_without_a_manifest(spark, tmp_path, capsys):
    lines = [
        (1, "a", "train", "1\t1\t5"),
        (2, "b", "train", "1\t2\t1"),
        (3, "c", "Test", None),
        (4, "c", "x", ""),
    ]
    expected = {"train": 2, "test": 1, "Test": 1, "x": 2, "all_ratings": 3}
    counts_df = deliveries.dataset_count_check(
        spark, write_tables(tmp_path, rating_lines=lines), expected_lines=expected
    )
    statuses = {
        "train": "ok",
        "test": "missing",
        "Test": "bad_lines",
        "x": "too_few",
        "all_ratings": "too_many",
    }
    assert_rows_equal(counts_df.select("data_set", "status"), statuses.items())

    (tmp_path / "train").write_text("1\t1\t5\n1\t2\t1\n")
    path_flags = [f"--train={tmp_path}/train", f"--test={tmp_path}/never-delivered"]
    assert (
        main(
            ["knn-sweep", "--strict", *path_flags, "--train-lines=2", "--test-lines=1"]
        )
        == 1
    )
    assert "miscounted test set" in capsys.readouterr().err
    assert (
        main(
            [
                "check-sets",
                "--ratings",
                "a",
                f"{tmp_path}/train",
                "3",
                "--sheet",
                "b",
                f"{tmp_path}/no",
                "1",
            ]
        )
        == 0
    )
    assert re.search(r"too_few.*missing", capsys.readouterr().out, re.DOTALL)


def test_predictor_accepts_vote_thresholds_and_declared_dimensions(spark, tmp_path):
    ratings = generate_random_ratings(3, 30, 15, 8)
    train = [rating for i, rating in enumerate(ratings) if i % 4]
    test = ratings[::4]
    labelled_ratings = [("train", rating) for rating in train] + [
        ("test", rating) for rating in test
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[(*rating, None) for rating in train],
        holdout_ratings=[(*rating, None) for rating in test],
        export_lines=[
            (n, "export", name, "::".join(map(str, rating)))
            for n, (name, rating) in enumerate(labelled_ratings)
        ],
    )
    options = {"k": 200, "min_deviation": 0.00001, "min_weight": 0.0}
    mae_df = predictions.predict_knn(spark, data_dir, **options).selectExpr(
        "avg(abs(rating - prediction)) AS mae"
    )
    assert_tables_equal(
        deliveries.scaled_knn_job(spark, data_dir).select("mae"), mae_df
    )

    # With this many declared users, no neighbour with negative similarity ranks in the top k.
    dense = DenseModel(train)
    weights = dense.nearest(dense.cosine(), 200).clip(0)
    dense.rated &= abs(dense.deviations) > 0.00001
    expected = [(*rating, dense.predict(weights, *rating[:2])) for rating in test]
    assert_rows_equal(
        predictions.predict_knn(spark, data_dir, users=300, **options).drop(
            "n_support"
        ),
        expected,
    )
    assert_rows_equal(
        deliveries.declared_matrix_job(spark, data_dir, users=300).drop("n_voters"),
        expected,
    )
    with pytest.raises(BatchValidationError, match="bad"):
        deliveries.declared_matrix_job(spark, data_dir, movies=14, strict=True)


def test_line_count_mismatch_is_reported_and_fails_strict_job(
    spark, tmp_path, report_of, capsys
):
    for name in ("train", "test"):
        (tmp_path / name).write_text("1\t1\t5\n1\t2\t1\n")
    (tmp_path / "manifest").write_text("file_name,expected_lines\ntrain,2\ntest,3\n")
    paths = {name: tmp_path / name for name in ("train", "test", "manifest")}
    faults = report_of("knn-error", **paths)["input_faults"]
    assert faults == {"bad_train_lines": 0, "bad_test_lines": 0, "miscounted_files": 1}
    assert (
        main(
            [
                "knn-error",
                "--strict",
                *(f"--{name}={path}" for name, path in paths.items()),
            ]
        )
        == 1
    )
    assert "1 miscounted files" in capsys.readouterr().err


def test_loading_text_files_matches_loading_line_table(
    spark, files, small_dir, tmp_path, report_of
):
    report = report_of(
        "load", data=files / "rating_lines.all", output=tmp_path / "table"
    )
    expected = run_sql(deliveries_sql.READ_TAB_RATINGS, small_dir).drop_columns(
        "set_name"
    )
    assert_tables_equal(spark.read.parquet(str(tmp_path / "table")), expected)
    assert report["rows"] == len(expected)


def test_similarity_report(files, small_dir, report_of):
    report = report_of(
        "similarity-report",
        train=files / "rating_lines.train",
        test=files / "rating_lines.test",
    )
    (expected,) = run_sql(deliveries_sql.SIMILARITY_REPORT_JOB, small_dir).to_pylist()
    assert report["cosine"]["minus_baseline"] == pytest.approx(
        expected["cosine_minus_baseline"]
    )
    assert report["jaccard"]["mae"] == pytest.approx(expected["jaccard_mae"])
    assert report["overlap"]["stddev"] == pytest.approx(expected["overlap_stddev"])
    assert report["similarities"] == {
        "computations": expected["n_computations"],
        "bytes": expected["similarity_bytes"],
    }


def test_sweep_report(files, small_dir, report_of):
    paths = {"train": files / "rating_lines.train", "test": files / "rating_lines.test"}
    report = report_of(
        "knn-sweep", **paths, **{"baseline-mae": 4, "budget-bytes": 1650}
    )
    for row in run_sql(deliveries_sql.KNN_SWEEP_JOB, small_dir).to_pylist():
        metrics = report["sizes"][str(row["k"])]
        assert metrics == {
            "mae": pytest.approx(row["mae"]),
            "storage_bytes": row["storage_bytes"],
        }
    assert report["lowest_adequate"]["k"] == 10
    assert report["memory"] == {"budget_bytes": 1650, "max_users": 10}


def test_error_report(files, small_dir, report_of):
    paths = {"train": files / "export_lines.train", "test": files / "export_lines.test"}
    report = report_of("knn-error", **paths, separator="::", movies=10**18)
    (expected,) = run_sql(deliveries_sql.SCALED_KNN_JOB, small_dir).to_pylist()
    assert report["test"] == {
        "pairs": expected["n_test"],
        "mae": pytest.approx(expected["mae"]),
    }


def test_recommendation_report(files, small_dir, report_of):
    report = report_of(
        "recommend",
        data=files / "rating_lines.all",
        personal=files / "profile_lines.all",
    )
    recommendations = report["recommendations"]
    assert [len(recommendations[k]) for k in ("30", "300")] == [5, 5]
    for row in run_sql(
        deliveries_sql.PERSONAL_RECOMMENDATION_JOB, small_dir
    ).to_pylist():
        entry = recommendations[str(row.pop("k"))][row.pop("place") - 1]
        assert entry == row | {"prediction": pytest.approx(row["prediction"])}


def test_model_comparison_report(spark, small_dir, tmp_path):
    rows = evaluation.model_comparison(
        spark, small_dir, report=str(tmp_path / "models.json")
    ).collect()
    report = json.loads((tmp_path / "models.json").read_text())
    assert {name: metrics["mae"] for name, metrics in report["models"].items()} == {
        row.model: row.mae for row in rows
    }
