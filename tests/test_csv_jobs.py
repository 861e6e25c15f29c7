"""End-to-end tests for CSV ingestion, training and scoring, using synthetic and partly malformed files."""

import gzip
import json
import shutil
from unittest import mock

import pytest

from tabclass import Classifier, Field, Versions, cli
from tabclass.plans.csv_jobs import score_from_csv, train_from_csv
from tabclass.plans.ingest import infer_fields, load_csv, load_records
from tests.helpers import assert_rows, crash_before_commit

FIELDS = [
    Field("n", "bigint"),
    Field("rate", "double", "var.rate"),
    Field("shop", "string"),
    Field("y", "string"),
]
HEADER = "n,var.rate,shop,y"
FILE_NAME_EXPR = "substring_index(file, '/', -1)"


def write_files(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_bytes("\n".join(lines).encode())
    return str(directory)


def make_rule_based_lines(numbers):
    lines = (
        f"{n % 10},0.5,{'web' if n % 2 else 'shop'},{'yes' if n % 10 > 6 else 'no'}"
        for n in numbers
    )
    return [HEADER, *lines]


@pytest.fixture
def exports(tmp_path):
    lines_with_errors = [*make_rule_based_lines(range(31)), "1,NA,,no", "x"]
    return write_files(
        tmp_path / "in put", a=make_rule_based_lines(range(70)), b=lines_with_errors
    )


def test_every_line_is_loaded_or_quarantined_with_reason(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        good=[
            HEADER,
            '1,.5,"a,""b""",no',
            "",
            "NA,,NA, no",
            "x,y,web,no",
            "1,2",
            '1,2,"web,no',
            HEADER,
        ],
        windows=["\ufeffy,extra,shop,var.rate,n\r", "yes,?,web,1e1, 7.0 \r", ""],
        lacking=["n,shop,y", "1,web,no"],
        headless=["", "1,2,web,no"],
    )
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n3,4,web,no\n".encode())
    )
    version = load_csv(spark, input_dir, FIELDS, f"{tmp_path}/out")
    expected_records = [
        ("good.csv", 1, 1, 0.5, 'a,"b"', "no"),
        ("good.csv", 3, None, None, None, " no"),
        ("windows.csv", 1, 7, 10.0, "web", "yes"),
        ("packed.csv.gz", 1, 3, 4.0, "web", "no"),
    ]
    assert_rows(
        version.read("records").selectExpr(FILE_NAME_EXPR, "* EXCEPT (file)"),
        expected_records,
    )
    expected_quarantine = [
        ("good.csv", 4, "x,y,web,no", "bad_number", ["n", "rate"]),
        ("good.csv", 5, "1,2", "bad_length", []),
        ("good.csv", 6, '1,2,"web,no', "bad_quoting", []),
        ("good.csv", 7, HEADER, "repeated_header", []),
        ("lacking.csv", 0, "n,shop,y", "bad_header", []),
        ("lacking.csv", 1, "1,web,no", "bad_header", []),
        ("headless.csv", 1, "1,2,web,no", "no_header", []),
    ]
    assert_rows(
        version.read("quarantine").selectExpr(FILE_NAME_EXPR, "* EXCEPT (file)"),
        expected_quarantine,
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, as_if_huge):
    input_dir = write_files(
        tmp_path / "in", large=[HEADER, *(f"{i},0,web,no" for i in range(1, 501))]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    records_df = load_csv(session, input_dir, FIELDS, f"{tmp_path}/out").read("records")
    assert_rows(records_df.select("line_no", "n"), [(i, i) for i in range(1, 501)])


def test_fields_are_inferred_across_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, a=["n,rate,y,gap,note", "1,2,3,,x"], b=["n,rate,y,gap", "NA,2.5,no,"]
    )
    expected = [
        Field("n", "bigint"),
        Field("rate", "double"),
        Field("y", "string"),
        Field("gap", "string"),
    ]
    assert infer_fields(spark, input_dir) == expected


def test_positional_records_are_published_with_types_and_quarantine(spark, tmp_path):
    rows = [(1, ["5", "", "NA", "no"]), (2, ["5", "x", "web", "no"]), (3, None)]
    records_df = spark.createDataFrame(rows * 2, "record_id LONG, cells ARRAY<STRING>")
    version = load_records(records_df, FIELDS, str(tmp_path))
    assert_rows(version.read("records"), [(1, 5, None, "NA", "no")])
    expected_quarantine = [
        (*rows[1], "bad_number", ["rate"]),
        (*rows[2], "bad_length", []),
    ]
    assert_rows(version.read("quarantine"), expected_quarantine)
    assert_rows(
        version.read("column_types").drop("position"), version.read("records").dtypes
    )


def test_training_resumes_after_crash_at_any_step(spark, exports, tmp_path):
    def run_training():
        return train_from_csv(spark, exports, f"{tmp_path}/out", FIELDS, "y", ["shop"])

    for step in ("records", "model", "results"):
        with crash_before_commit(step):
            run_training()
    with mock.patch(
        "tabclass.plans.csv_jobs.fit_on_split",
        side_effect=AssertionError("fitted again"),
    ):
        completed_run = run_training()
        assert run_training() == completed_run
    assert (
        completed_run.records.number,
        completed_run.model.number,
        completed_run.results.number,
    ) == (1, 1, 1)
    assert_rows(
        completed_run.results.read("accuracy").select("n", "accuracy"), [(21, 1.0)]
    )
    reasons_df = completed_run.records.read("quarantine").select("reason", "offending")
    assert_rows(reasons_df, [("incomplete", ["rate", "shop"]), ("bad_length", [])])


def test_training_results_depend_on_files_and_settings_but_not_input_directory(
    spark, exports, tmp_path
):
    def read_holdout_keys(run):
        return run.results.read("predictions").selectExpr(FILE_NAME_EXPR, "line_no")

    output_dir = f"{tmp_path}/out"
    copied_dir = shutil.copytree(exports, tmp_path / "elsewhere")
    first_run = train_from_csv(spark, exports, output_dir, FIELDS, "y", ["shop"])
    copied_run = train_from_csv(
        spark, str(copied_dir), output_dir, FIELDS, "y", ["shop"]
    )
    assert copied_run.records.number == 2
    assert_rows(read_holdout_keys(copied_run), read_holdout_keys(first_run))

    half_split_run = train_from_csv(
        spark, str(copied_dir), output_dir, FIELDS, "y", ["shop"], fraction=0.5
    )
    assert (
        half_split_run.records.number,
        half_split_run.model.number,
        read_holdout_keys(half_split_run).count(),
    ) == (2, 3, 51)


def test_cli_trains_and_resumes_interrupted_scoring(spark, exports, tmp_path, capsys):
    (tmp_path / "fields.json").write_text(json.dumps([vars(field) for field in FIELDS]))
    fields_args = ["--fields", f"{tmp_path}/fields.json"]
    scoring_input_dir = write_files(
        tmp_path / "new", calls=["shop,var.rate,n", "mail,1,9", ",1,2", "web,,2"]
    )
    score_args = [
        "score",
        "--input",
        scoring_input_dir,
        "--model",
        f"{tmp_path}/out/model",
        "--output",
        f"{tmp_path}/scores",
    ]

    cli.main(
        [
            "train",
            "--input",
            exports,
            "--output",
            f"{tmp_path}/out",
            "--max-depth",
            "none",
            *fields_args,
        ]
    )
    assert "Hold-out accuracy: 1.00" in capsys.readouterr().out
    with crash_before_commit("scores"):
        cli.main(score_args)
    cli.main(score_args)
    cli.main(["locate", f"{tmp_path}/scores"])
    assert capsys.readouterr().out.count("no longer used") == 1

    version = Versions(spark, f"{tmp_path}/scores").current()
    assert_rows(
        version.read("predictions").select("line_no", "predicted"),
        [(1, "yes"), (2, "no")],
    )
    assert_rows(
        version.read("quarantine").select("text", "offending"), [("web,,2", ["rate"])]
    )
    tree = Classifier.load(spark, f"{tmp_path}/out/model").tree
    assert (
        score_from_csv(spark, scoring_input_dir, tree, f"{tmp_path}/scores", FIELDS)
        == version
    )
